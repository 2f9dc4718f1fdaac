-- References that name no parent row, one row per orphan reference.
WITH tx AS (
  SELECT * FROM transacoes
  QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1),
im AS (SELECT DISTINCT imovel_id, condominio_id FROM imoveis),
mo AS (SELECT DISTINCT morador_id, condominio_id FROM moradores)
SELECT 'imoveis.condominio_id' AS relacao, imovel_id AS id, condominio_id AS ref FROM im
WHERE condominio_id IS NOT NULL AND condominio_id NOT IN (SELECT condominio_id FROM condominios)
UNION ALL
SELECT 'moradores.condominio_id', morador_id, condominio_id FROM mo
WHERE condominio_id IS NOT NULL AND condominio_id NOT IN (SELECT condominio_id FROM condominios)
UNION ALL
SELECT 'transacoes.imovel_id', transacao_id, imovel_id FROM tx
WHERE imovel_id IS NOT NULL AND imovel_id NOT IN (SELECT imovel_id FROM imoveis)
UNION ALL
SELECT 'transacoes.morador_id', transacao_id, morador_id FROM tx
WHERE morador_id IS NOT NULL AND morador_id NOT IN (SELECT morador_id FROM moradores)
