-- Names held by two or more resident keys.
WITH mo AS (SELECT DISTINCT morador_id, nome FROM moradores)
SELECT nome, count(*) AS moradores, min(morador_id) AS primeiro_id
FROM mo WHERE nome IS NOT NULL
GROUP BY nome HAVING count(*) >= 2
