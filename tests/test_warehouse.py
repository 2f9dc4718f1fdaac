import pytest
from pyspark.sql import functions as F

from condoflow.plans import keyed_tables, table_jobs
from condoflow.plans.warehouse import Warehouse
from helpers import CO_SCHEMA, IM_SCHEMA, MO_SCHEMA, TX_SCHEMA, d, m, ts

ALL = ["condominios", "imoveis", "moradores", "transacoes"]


@pytest.fixture()
def wh(spark, scratch):
    # Made-up rows for the four tables.
    w = Warehouse(spark, scratch + "/wh")
    w.seed({
        "condominios": spark.createDataFrame([(1, "Sol", "Rua A"), (4, "Lua", None)], CO_SCHEMA),
        "imoveis": spark.createDataFrame(
            [(10, "Casa", 1, m("5.00")), (20, "Duplex", 4, None), (30, "Duplex", 1, m("7.00"))], IM_SCHEMA),
        "moradores": spark.createDataFrame(
            [(100, "Ana", 1, d("2020-05-01")), (101, "Bia", 4, d("2022-01-01")), (102, "Caio", 1, None)], MO_SCHEMA),
        "transacoes": spark.createDataFrame(
            [(7, 10, 100, d("2024-01-01"), m("1.00"), "t.csv", ts("2024-01-01 00:00:00"))], TX_SCHEMA),
    })
    return w


def _status(df):
    return {r.tabela: tuple(r)[1:] for r in df.collect()}


def test_create_keeps_existing_tables_and_survives_a_new_handle(spark, wh):
    wh.drop(["moradores", "transacoes"])
    got = _status(table_jobs.create_tables(wh, ALL))
    assert got == {"condominios": (True, 2, 5), "imoveis": (True, 3, 31), "moradores": (True, 0, 1),
                   "transacoes": (True, 0, 1)}
    again = Warehouse(spark, wh.root)  # state lives in storage, not in the session
    assert _status(again.status(ALL)) == got
    with pytest.raises(ValueError):
        table_jobs.create_tables(wh, ["condominios", "alugueis"])


def test_drop_tolerates_missing_and_children_keep_rows(wh):
    got = _status(table_jobs.drop_tables(wh, ["condominios", "alugueis"]))
    assert got["condominios"] == (False, 0, None)
    assert got["imoveis"] == (True, 3, 31)
    wh.create(["condominios"])
    assert wh.last_issued("condominios") == 0 and wh.read("condominios").count() == 0


def test_recreate_and_truncate(wh):
    assert _status(table_jobs.truncate_cascade(wh, "transacoes"))["imoveis"] == (True, 3, 31)
    got = _status(table_jobs.truncate_cascade(wh, "condominios"))
    assert set(got.values()) == {(True, 0, 1)}
    with pytest.raises(ValueError):
        table_jobs.recreate_tables(wh, ["condominios", "nada"])
    got = {r.tabela: (r.linhas, r.proximo_id) for r in table_jobs.recreate_tables(wh, ALL).collect()}
    assert set(got.values()) == {(0, 1)}


def test_insert_update_delete(spark, wh):
    new = spark.createDataFrame([(2, "Duplex", 1, m("9.00")), (1, "Duplex", 1, m("9.00"))],
                                "_ordem long, tipo string, condominio_id long, valor decimal(15,2)")
    ins = sorted(tuple(r) for r in keyed_tables.insert_rows(wh, "imoveis", new, [F.col("_ordem")]).collect())
    assert ins == [(31, "Duplex", 1, m("9.00")), (32, "Duplex", 1, m("9.00"))]
    assert wh.last_issued("imoveis") == 32

    upd = spark.createDataFrame([(10, m("1000.00")), (-10, m("1000.00"))], "imovel_id long, valor decimal(15,2)")
    after = {r.imovel_id: r.valor for r in keyed_tables.update_rows(wh, "imoveis", upd, ["valor"]).collect()}
    assert after == {10: m("1000.00"), 20: None, 30: m("7.00"), 31: m("9.00"), 32: m("9.00")}

    req = spark.createDataFrame([(100,), (102,), (999,)], "morador_id long")
    remaining, blocked = keyed_tables.delete_rows(wh, "moradores", req)
    assert [tuple(r) for r in blocked.select("morador_id", "referencias").collect()] == [(100, 1)]
    assert sorted(r.morador_id for r in remaining.collect()) == [100, 101]


def test_a_change_rewrites_only_the_loads_it_touches(spark, wh):
    # Made-up loads: one is updated, one loses all its rows, one is left alone.
    for load, rows in {"a": [(40, "Loft", 1, None)], "b": [(50, "Loft", 1, None)], "c": [(60, "Loft", 1, None)]}.items():
        wh.write_load("imoveis", spark.createDataFrame(rows, IM_SCHEMA), load)

    def files():
        found = wh.read("imoveis").select("_load_id", F.input_file_name().alias("file")).distinct().collect()
        return {r[0]: r[1] for r in found if r[0] in "abc"}

    before = files()
    keyed_tables.update_rows(wh, "imoveis", spark.createDataFrame([(40, "Flat")], "imovel_id long, tipo string"), ["tipo"])
    keyed_tables.delete_rows(wh, "imoveis", spark.createDataFrame([(50,)], "imovel_id long"))
    after = files()
    assert after["c"] == before["c"] and after["a"] != before["a"] and "b" not in after
    kept = sorted((r.imovel_id, r.tipo) for r in wh.table("imoveis").collect())
    assert kept == [(10, "Casa"), (20, "Duplex"), (30, "Duplex"), (40, "Flat"), (60, "Loft")]


def test_loads_are_stored_with_zstd(wh):
    files = wh.read("transacoes").inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
