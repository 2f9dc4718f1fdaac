-- Every failing row of the four tables with its sorted reasons.
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
co AS (SELECT DISTINCT * FROM condominios),
im AS (SELECT DISTINCT * FROM imoveis),
mo AS (SELECT DISTINCT * FROM moradores),
reasons AS (
  SELECT 'condominios' AS tabela, condominio_id AS id, 'null:nome' AS motivo FROM co WHERE nome IS NULL
  UNION ALL SELECT 'condominios', condominio_id, 'null:endereco' FROM co WHERE endereco IS NULL
  UNION ALL SELECT 'condominios', condominio_id, 'too_long:nome' FROM co WHERE length(rtrim(nome, ' ')) > 255
  UNION ALL SELECT 'imoveis', imovel_id, 'null:tipo' FROM im WHERE tipo IS NULL
  UNION ALL SELECT 'imoveis', imovel_id, 'null:condominio_id' FROM im WHERE condominio_id IS NULL
  UNION ALL SELECT 'imoveis', imovel_id, 'null:valor' FROM im WHERE valor IS NULL
  UNION ALL SELECT 'imoveis', imovel_id, 'too_long:tipo' FROM im WHERE length(rtrim(tipo, ' ')) > 50
  UNION ALL SELECT 'imoveis', imovel_id, 'orphan:condominio_id' FROM im
    WHERE condominio_id IS NOT NULL AND condominio_id NOT IN (SELECT condominio_id FROM condominios)
  UNION ALL SELECT 'moradores', morador_id, 'null:nome' FROM mo WHERE nome IS NULL
  UNION ALL SELECT 'moradores', morador_id, 'null:condominio_id' FROM mo WHERE condominio_id IS NULL
  UNION ALL SELECT 'moradores', morador_id, 'null:data_registro' FROM mo WHERE data_registro IS NULL
  UNION ALL SELECT 'moradores', morador_id, 'too_long:nome' FROM mo WHERE length(rtrim(nome, ' ')) > 255
  UNION ALL SELECT 'moradores', morador_id, 'orphan:condominio_id' FROM mo
    WHERE condominio_id IS NOT NULL AND condominio_id NOT IN (SELECT condominio_id FROM condominios)
  UNION ALL SELECT 'transacoes', transacao_id, 'null:imovel_id' FROM tx WHERE imovel_id IS NULL
  UNION ALL SELECT 'transacoes', transacao_id, 'null:morador_id' FROM tx WHERE morador_id IS NULL
  UNION ALL SELECT 'transacoes', transacao_id, 'null:data_transacao' FROM tx WHERE data_transacao IS NULL
  UNION ALL SELECT 'transacoes', transacao_id, 'null:valor_transacao' FROM tx WHERE valor_transacao IS NULL
  UNION ALL SELECT 'transacoes', transacao_id, 'orphan:imovel_id' FROM tx
    WHERE imovel_id IS NOT NULL AND imovel_id NOT IN (SELECT imovel_id FROM imoveis)
  UNION ALL SELECT 'transacoes', transacao_id, 'orphan:morador_id' FROM tx
    WHERE morador_id IS NOT NULL AND morador_id NOT IN (SELECT morador_id FROM moradores)
  UNION ALL SELECT 'condominios', condominio_id, 'duplicate' FROM condominios GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'imoveis', imovel_id, 'duplicate' FROM imoveis GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'moradores', morador_id, 'duplicate' FROM moradores GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'transacoes', transacao_id, 'duplicate' FROM transacoes GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'condominios', condominio_id, 'conflict' FROM condominios GROUP BY 2
    HAVING count(DISTINCT (nome, endereco)) > 1
  UNION ALL SELECT 'imoveis', imovel_id, 'conflict' FROM imoveis GROUP BY 2
    HAVING count(DISTINCT (tipo, condominio_id, valor)) > 1
  UNION ALL SELECT 'moradores', morador_id, 'conflict' FROM moradores GROUP BY 2
    HAVING count(DISTINCT (nome, condominio_id, data_registro)) > 1
  UNION ALL SELECT 'transacoes', transacao_id, 'conflict' FROM transacoes GROUP BY 2
    HAVING count(DISTINCT (imovel_id, morador_id, data_transacao, valor_transacao, arquivo, recebido_em)) > 1)
SELECT tabela, id, list_sort(list_distinct(list(motivo))) AS motivos FROM reasons GROUP BY tabela, id
