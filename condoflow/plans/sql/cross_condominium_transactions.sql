-- Transactions whose property and resident sit in different condominiums.
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
im AS (SELECT DISTINCT imovel_id, condominio_id FROM imoveis),
mo AS (SELECT DISTINCT morador_id, condominio_id FROM moradores)
SELECT tx.transacao_id, im.condominio_id AS condominio_imovel, mo.condominio_id AS condominio_morador,
       tx.valor_transacao
FROM tx JOIN im ON tx.imovel_id = im.imovel_id JOIN mo ON tx.morador_id = mo.morador_id
WHERE im.condominio_id <> mo.condominio_id
