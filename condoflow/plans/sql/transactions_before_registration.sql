-- Current transactions dated before their resident's registration.
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
mo AS (SELECT DISTINCT morador_id, data_registro FROM moradores)
SELECT tx.transacao_id, tx.morador_id, tx.data_transacao, mo.data_registro,
       CAST(date_diff('day', tx.data_transacao, mo.data_registro) AS INTEGER) AS dias_antes, tx.valor_transacao
FROM tx JOIN mo ON tx.morador_id = mo.morador_id
WHERE tx.data_transacao < mo.data_registro
