-- Names over 255 and property types over 50 characters, trailing spaces ignored.
SELECT DISTINCT 'condominios' AS tabela, condominio_id AS id, 'nome' AS coluna,
       CAST(length(rtrim(nome, ' ')) AS INTEGER) AS comprimento
FROM condominios WHERE length(rtrim(nome, ' ')) > 255
UNION ALL
SELECT DISTINCT 'imoveis', imovel_id, 'tipo', CAST(length(rtrim(tipo, ' ')) AS INTEGER)
FROM imoveis WHERE length(rtrim(tipo, ' ')) > 50
UNION ALL
SELECT DISTINCT 'moradores', morador_id, 'nome', CAST(length(rtrim(nome, ' ')) AS INTEGER)
FROM moradores WHERE length(rtrim(nome, ' ')) > 255
