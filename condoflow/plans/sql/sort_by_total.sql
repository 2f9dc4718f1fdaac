-- The by-property-type report ranked by total, ties by type (nulls last).
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
im AS (SELECT DISTINCT imovel_id, tipo FROM imoveis),
r AS (
  SELECT im.tipo, CAST(SUM(tx.valor_transacao) AS DECIMAL(25,2)) AS vl_transacoes
  FROM tx JOIN im ON tx.imovel_id = im.imovel_id
  WHERE tx.valor_transacao IS NOT NULL GROUP BY im.tipo)
SELECT CAST(row_number() OVER (ORDER BY vl_transacoes DESC, tipo ASC NULLS LAST) AS INTEGER) AS posicao,
       tipo, vl_transacoes
FROM r ORDER BY posicao
