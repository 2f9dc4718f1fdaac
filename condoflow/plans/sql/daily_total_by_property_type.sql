-- Total per day and property type.
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
im AS (SELECT DISTINCT imovel_id, tipo FROM imoveis)
SELECT tx.data_transacao, im.tipo, CAST(SUM(tx.valor_transacao) AS DECIMAL(25,2)) AS vl_transacoes
FROM tx JOIN im ON tx.imovel_id = im.imovel_id
WHERE tx.valor_transacao IS NOT NULL
GROUP BY tx.data_transacao, im.tipo
