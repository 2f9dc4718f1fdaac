-- Current version of each transaction with its version and delivery counts.
WITH counts AS (
  SELECT transacao_id, count(*) AS entregas,
         count(DISTINCT (imovel_id, morador_id, data_transacao, valor_transacao, arquivo, recebido_em)) AS versoes
  FROM transacoes GROUP BY transacao_id),
latest AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1)
SELECT l.transacao_id, l.imovel_id, l.morador_id, l.data_transacao, l.valor_transacao, l.arquivo,
       l.recebido_em, c.versoes, c.entregas
FROM latest l JOIN counts c USING (transacao_id)
