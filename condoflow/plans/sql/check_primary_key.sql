-- Keys on more than one row: occurrences and distinct versions (nulls equal).
SELECT 'condominios' AS tabela, condominio_id AS id, count(*) AS ocorrencias,
       count(DISTINCT (nome, endereco)) AS versoes
FROM condominios GROUP BY condominio_id HAVING count(*) > 1
UNION ALL
SELECT 'imoveis', imovel_id, count(*), count(DISTINCT (tipo, condominio_id, valor))
FROM imoveis GROUP BY imovel_id HAVING count(*) > 1
UNION ALL
SELECT 'moradores', morador_id, count(*), count(DISTINCT (nome, condominio_id, data_registro))
FROM moradores GROUP BY morador_id HAVING count(*) > 1
UNION ALL
SELECT 'transacoes', transacao_id, count(*),
       count(DISTINCT (imovel_id, morador_id, data_transacao, valor_transacao, arquivo, recebido_em))
FROM transacoes GROUP BY transacao_id HAVING count(*) > 1
