-- Current rows with a null required column, columns in table order.
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
r AS (
  SELECT DISTINCT 'condominios' AS tabela, condominio_id AS id,
    list_filter([CASE WHEN condominio_id IS NULL THEN 'condominio_id' END,
                 CASE WHEN nome IS NULL THEN 'nome' END,
                 CASE WHEN endereco IS NULL THEN 'endereco' END], lambda x: x IS NOT NULL) AS nulos
  FROM condominios
  UNION ALL
  SELECT DISTINCT 'imoveis', imovel_id,
    list_filter([CASE WHEN imovel_id IS NULL THEN 'imovel_id' END,
                 CASE WHEN tipo IS NULL THEN 'tipo' END,
                 CASE WHEN condominio_id IS NULL THEN 'condominio_id' END,
                 CASE WHEN valor IS NULL THEN 'valor' END], lambda x: x IS NOT NULL)
  FROM imoveis
  UNION ALL
  SELECT DISTINCT 'moradores', morador_id,
    list_filter([CASE WHEN morador_id IS NULL THEN 'morador_id' END,
                 CASE WHEN nome IS NULL THEN 'nome' END,
                 CASE WHEN condominio_id IS NULL THEN 'condominio_id' END,
                 CASE WHEN data_registro IS NULL THEN 'data_registro' END], lambda x: x IS NOT NULL)
  FROM moradores
  UNION ALL
  SELECT 'transacoes', transacao_id,
    list_filter([CASE WHEN transacao_id IS NULL THEN 'transacao_id' END,
                 CASE WHEN imovel_id IS NULL THEN 'imovel_id' END,
                 CASE WHEN morador_id IS NULL THEN 'morador_id' END,
                 CASE WHEN data_transacao IS NULL THEN 'data_transacao' END,
                 CASE WHEN valor_transacao IS NULL THEN 'valor_transacao' END], lambda x: x IS NOT NULL)
  FROM tx)
SELECT tabela, id, nulos FROM r WHERE len(nulos) > 0
