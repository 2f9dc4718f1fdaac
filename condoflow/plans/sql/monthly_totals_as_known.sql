WITH ends AS (SELECT DISTINCT last_day(recebido_em) AS fechamento FROM transacoes WHERE recebido_em IS NOT NULL),
     known AS (
         SELECT fechamento, date_trunc('month', data_transacao)::DATE AS mes, valor_transacao
         FROM ends JOIN transacoes ON last_day(recebido_em) <= fechamento
         QUALIFY row_number() OVER (PARTITION BY fechamento, transacao_id ORDER BY recebido_em DESC) = 1
     ),
     months AS (SELECT DISTINCT date_trunc('month', data_transacao)::DATE AS mes FROM transacoes),
     figures AS (
         SELECT m.mes, e.fechamento, count(k.valor_transacao) AS transacoes,
                coalesce(sum(k.valor_transacao), 0)::DECIMAL(25, 2) AS vl_transacoes
         FROM months m CROSS JOIN ends e
         LEFT JOIN known k ON k.mes IS NOT DISTINCT FROM m.mes AND k.fechamento = e.fechamento
         GROUP BY ALL
     )
SELECT mes, fechamento, transacoes, vl_transacoes FROM figures
QUALIFY transacoes <> lag(transacoes, 1, 0) OVER (PARTITION BY mes ORDER BY fechamento)
     OR vl_transacoes <> lag(vl_transacoes, 1, 0) OVER (PARTITION BY mes ORDER BY fechamento)
