-- Delivery files of the transactions with row counts and arrival span.
SELECT arquivo, count(*) AS linhas, min(recebido_em) AS primeiro, max(recebido_em) AS ultimo
FROM transacoes GROUP BY arquivo
