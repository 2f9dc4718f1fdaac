-- Files whose content equals that of an earlier file (by chegada, then arquivo).
WITH f AS (
  SELECT arquivo, chegada, conteudo,
         first_value(arquivo) OVER w AS primeiro_arquivo,
         first_value(chegada) OVER w AS primeira_chegada
  FROM arquivos_csv
  WINDOW w AS (PARTITION BY conteudo ORDER BY chegada, arquivo
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT arquivo, chegada, primeiro_arquivo, primeira_chegada FROM f
WHERE NOT (arquivo = primeiro_arquivo AND chegada = primeira_chegada)
