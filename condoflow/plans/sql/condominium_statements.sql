-- Every condominium's transactions in order, with a running balance.
WITH tx AS (
    SELECT transacao_id, arg_max(struct_pack(i := imovel_id, d := data_transacao, v := valor_transacao), recebido_em) AS r
    FROM transacoes GROUP BY transacao_id
), im AS (
    SELECT DISTINCT imovel_id, condominio_id FROM imoveis
), co AS (
    SELECT DISTINCT condominio_id, nome FROM condominios
)
SELECT condominio_id, nome,
       row_number() OVER statement AS posicao,
       transacao_id, imovel_id, r.d AS data_transacao, r.v AS valor_transacao,
       (sum(r.v) OVER statement)::DECIMAL(25,2) AS saldo
FROM tx JOIN im ON tx.r.i = im.imovel_id JOIN co USING (condominio_id)
WHERE r.v IS NOT NULL
WINDOW statement AS (PARTITION BY condominio_id ORDER BY r.d NULLS LAST, transacao_id ROWS UNBOUNDED PRECEDING)
