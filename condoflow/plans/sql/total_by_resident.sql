-- Total per resident name; namesakes merge.
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
mo AS (SELECT DISTINCT morador_id, nome FROM moradores)
SELECT mo.nome, CAST(SUM(tx.valor_transacao) AS DECIMAL(25,2)) AS vl_transacoes
FROM tx JOIN mo ON tx.morador_id = mo.morador_id
WHERE tx.valor_transacao IS NOT NULL
GROUP BY mo.nome
ORDER BY vl_transacoes DESC, mo.nome NULLS LAST
