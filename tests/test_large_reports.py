"""Reports over large tables shuffle their rows few times."""

import pytest

from condoflow.operators import statements
from helpers import CO_SCHEMA, IM_SCHEMA, MO_SCHEMA, TX_SCHEMA, d, m, ts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(spark):
    # Made-up rows: resident 5 buys in two condominiums within a month, and again later.
    tx = [
        (1, 10, 5, d("2024-01-01"), m("5.00"), "a", ts("2024-01-01 00:00:00")),
        (2, 11, 5, d("2024-01-09"), m("7.00"), "a", ts("2024-01-09 00:00:00")),
        (3, 10, 5, d("2024-02-01"), m("-2.00"), "a", ts("2024-02-01 00:00:00")),
        (4, 10, None, None, m("1.00"), "a", ts("2024-02-01 00:00:00")),
    ]
    return {
        "transacoes": spark.createDataFrame(tx, TX_SCHEMA),
        "imoveis": spark.createDataFrame([(10, "Casa", 1, m("1")), (11, "Casa", 2, m("1"))], IM_SCHEMA),
        "moradores": spark.createDataFrame([(5, "Ana", 1, d("2020-01-01"))], MO_SCHEMA),
        "condominios": spark.createDataFrame([(1, "Sol", "A"), (2, "Lua", "B")], CO_SCHEMA),
    }


def test_dashboard_repeats_sums_for_its_levels_not_rows(tables):
    totals = statements.dashboard_totals(tables["transacoes"], tables["imoveis"])
    found = {(r.nivel, r.mes, r.condominio_id, r.tipo): (r.transacoes, r.vl_transacoes, r.imoveis, r.moradores) for r in totals.collect()}
    assert found["", None, None, None] == (4, m("11.00"), 2, 1)
    assert found["mes", d("2024-01-01"), None, None] == (2, m("12.00"), 2, 1)
    assert found["mes", None, None, None] == (1, m("1.00"), 1, 0)
    assert found["condominio_id", None, 1, None] == (3, m("4.00"), 1, 1)
    assert found["tipo", None, None, "Casa"] == (4, m("11.00"), 2, 1)
    assert _plan(statements.dashboard_totals(tables["transacoes"], tables["imoveis"])).count("Exchange") == 1


def test_statements_deal_out_their_rows_once(tables):
    found = statements.condominium_statements(*[tables[name] for name in ("transacoes", "imoveis", "condominios")])
    assert _plan(found).count("Exchange") == 3  # the rows, and twice the sums of days
    got = sorted((r.condominio_id, r.posicao, r.nome, r.transacao_id, r.saldo) for r in found.collect())
    assert got == [(1, 1, "Sol", 1, m("5.00")), (1, 2, "Sol", 3, m("3.00")), (1, 3, "Sol", 4, m("4.00")), (2, 1, "Lua", 2, m("7.00"))]
