-- Current transactions with the condominium of their property.
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
im AS (SELECT DISTINCT imovel_id, condominio_id FROM imoveis),
co AS (SELECT DISTINCT condominio_id, nome FROM condominios)
SELECT tx.transacao_id, tx.imovel_id, tx.data_transacao, tx.valor_transacao, co.condominio_id, co.nome
FROM tx JOIN im ON tx.imovel_id = im.imovel_id JOIN co ON co.condominio_id = im.condominio_id
