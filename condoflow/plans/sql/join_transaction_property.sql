-- Current transactions with their property.
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
im AS (SELECT DISTINCT imovel_id, tipo, condominio_id, valor FROM imoveis)
SELECT tx.transacao_id, tx.imovel_id, tx.morador_id, tx.data_transacao, tx.valor_transacao,
       im.tipo, im.condominio_id, im.valor
FROM tx JOIN im ON tx.imovel_id = im.imovel_id
