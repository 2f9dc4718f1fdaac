WITH versions AS (
    SELECT DISTINCT transacao_id, recebido_em, arquivo, valor_transacao FROM transacoes
), ordered AS (
    SELECT *,
           min(recebido_em) OVER (PARTITION BY transacao_id) AS primeira_entrega,
           lag(valor_transacao) OVER w AS valor_anterior,
           row_number() OVER w AS n
    FROM versions
    WINDOW w AS (PARTITION BY transacao_id ORDER BY recebido_em)
)
SELECT transacao_id, primeira_entrega, recebido_em, arquivo, valor_anterior, valor_transacao AS valor_corrigido
FROM ordered
WHERE n > 1
  AND valor_anterior IS DISTINCT FROM valor_transacao
  AND recebido_em > primeira_entrega + INTERVAL 480 HOUR
