-- Current transactions with their resident.
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
mo AS (SELECT DISTINCT morador_id, nome, condominio_id, data_registro FROM moradores)
SELECT tx.transacao_id, tx.morador_id, tx.data_transacao, tx.valor_transacao,
       mo.nome, mo.condominio_id, mo.data_registro
FROM tx JOIN mo ON tx.morador_id = mo.morador_id
