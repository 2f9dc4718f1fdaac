WITH im AS (SELECT DISTINCT imovel_id, condominio_id, valor FROM imoveis),
     mo AS (SELECT DISTINCT morador_id, condominio_id FROM moradores),
     tx AS (
         SELECT imovel_id, valor_transacao FROM transacoes
         QUALIFY row_number() OVER (PARTITION BY transacao_id ORDER BY recebido_em DESC NULLS LAST) = 1
     )
SELECT c.condominio_id, c.nome,
       (SELECT count(*) FROM im WHERE im.condominio_id = c.condominio_id) AS imoveis,
       (SELECT coalesce(sum(valor), 0) FROM im WHERE im.condominio_id = c.condominio_id)::DECIMAL(25, 2) AS valor_imoveis,
       (SELECT count(*) FROM mo WHERE mo.condominio_id = c.condominio_id) AS moradores,
       (SELECT count(valor_transacao) FROM tx JOIN im USING (imovel_id) WHERE im.condominio_id = c.condominio_id) AS transacoes,
       (SELECT coalesce(sum(valor_transacao), 0) FROM tx JOIN im USING (imovel_id)
        WHERE im.condominio_id = c.condominio_id)::DECIMAL(25, 2) AS vl_transacoes
FROM (SELECT DISTINCT condominio_id, nome FROM condominios) c
