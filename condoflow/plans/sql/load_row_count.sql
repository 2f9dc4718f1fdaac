-- Rows and distinct first-column values of each table as delivered.
SELECT 'condominios' AS tabela, count(*) AS linhas, count(DISTINCT condominio_id) AS chaves FROM condominios
UNION ALL SELECT 'imoveis', count(*), count(DISTINCT imovel_id) FROM imoveis
UNION ALL SELECT 'moradores', count(*), count(DISTINCT morador_id) FROM moradores
UNION ALL SELECT 'transacoes', count(*), count(DISTINCT transacao_id) FROM transacoes
UNION ALL SELECT 'arquivos_csv', count(*), count(DISTINCT arquivo) FROM arquivos_csv
