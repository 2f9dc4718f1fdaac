-- Transaction figures at every level of month, condominium and property type.
WITH tx AS (
    SELECT transacao_id, arg_max(struct_pack(i := imovel_id, m := morador_id, d := data_transacao, v := valor_transacao), recebido_em) AS r
    FROM transacoes GROUP BY transacao_id
), im AS (
    SELECT DISTINCT imovel_id, condominio_id, tipo FROM imoveis
), sold AS (
    SELECT date_trunc('month', r.d)::DATE AS mes, condominio_id, tipo, imovel_id, r.m AS morador_id, r.v AS valor
    FROM tx JOIN im ON tx.r.i = im.imovel_id
    WHERE r.v IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(mes) = 0 THEN 'mes' END, CASE WHEN grouping(condominio_id) = 0 THEN 'condominio_id' END,
                 CASE WHEN grouping(tipo) = 0 THEN 'tipo' END) AS nivel,
       mes, condominio_id, tipo, count(*) AS transacoes, sum(valor)::DECIMAL(25,2) AS vl_transacoes,
       count(DISTINCT imovel_id) AS imoveis, count(DISTINCT morador_id) AS moradores
FROM sold
GROUP BY CUBE (mes, condominio_id, tipo)
HAVING count(*) > 0
