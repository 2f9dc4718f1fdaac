WITH co AS (
    SELECT DISTINCT condominio_id, nome, endereco FROM condominios
    WHERE nome IS NOT NULL AND endereco IS NOT NULL AND length(rtrim(nome, ' ')) <= 255
), mo AS (
    SELECT DISTINCT morador_id, nome, condominio_id, data_registro FROM moradores
    WHERE nome IS NOT NULL AND data_registro IS NOT NULL AND length(rtrim(nome, ' ')) <= 255
      AND condominio_id IN (SELECT condominio_id FROM co)
), im AS (
    SELECT DISTINCT imovel_id, tipo, condominio_id, valor FROM imoveis
    WHERE tipo IS NOT NULL AND valor IS NOT NULL AND length(rtrim(tipo, ' ')) <= 50
      AND condominio_id IN (SELECT condominio_id FROM co)
), latest AS (
    SELECT * FROM transacoes
    QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC) = 1
), tx AS (
    SELECT * FROM latest
    WHERE data_transacao IS NOT NULL AND valor_transacao IS NOT NULL
      AND imovel_id IN (SELECT imovel_id FROM im) AND morador_id IN (SELECT morador_id FROM mo)
)
SELECT 'condominios' AS tabela, condominio_id AS id, substr(nome, 1, 255) AS nome, endereco, NULL AS tipo,
       NULL AS condominio_id, NULL AS valor, NULL AS data_registro, NULL AS imovel_id, NULL AS morador_id,
       NULL AS data_transacao, NULL AS valor_transacao FROM co
UNION ALL
SELECT 'moradores', morador_id, substr(nome, 1, 255), NULL, NULL, condominio_id, NULL, data_registro, NULL, NULL, NULL, NULL FROM mo
UNION ALL
SELECT 'imoveis', imovel_id, NULL, NULL, substr(tipo, 1, 50), condominio_id, valor, NULL, NULL, NULL, NULL, NULL FROM im
UNION ALL
SELECT 'transacoes', transacao_id, NULL, NULL, NULL, NULL, NULL, NULL, imovel_id, morador_id, data_transacao, valor_transacao FROM tx
