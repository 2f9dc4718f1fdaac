"""The inbox loader on small made-up deliveries and on the given inbox register."""

import os

import duckdb
import pytest

import inbox_model as R
from condoflow.model import TABLE_ORDER
from condoflow.plans.warehouse import Warehouse
from condoflow.streaming import inbox_reports
from condoflow.streaming.inbox_loader import InboxLoader, audit_table
from helpers import CO_SCHEMA, INBOX_SCHEMA, d, ts


def _audit(wh):
    return {(r.arquivo, r.chegada.day): (r.tabela, r.status, r.registros, r.carregados)
            for r in audit_table(wh).collect()}


@pytest.fixture()
def warehouse(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    wh.seed({"condominios": spark.createDataFrame([(5, "Solar", "Rua A")], CO_SCHEMA)})
    wh.create([e.name for e in TABLE_ORDER])
    return wh


def test_one_batch_parents_first_and_whole_file_verdicts(spark, warehouse):
    # Made-up deliveries: a child file arriving before its parent file in the same batch
    # is an orphan; a parent followed by its child loads both.
    batch = spark.createDataFrame(
        [
            ("imoveis_a.csv", ts("2024-01-01 00:00:00"), "tipo,condominio_id,valor\nCasa,6,10.00\n"),
            ("condominios_b.csv", ts("2024-01-02 00:00:00"), 'nome,endereco\nLua,"Rua B, 2"\nMar,Rua C\n'),
            ("imoveis_c.csv", ts("2024-01-03 00:00:00"), "valor,tipo,condominio_id\n1.005,Casa,7\n2,Apto,5\n"),
            ("moradores_d.csv", ts("2024-01-04 00:00:00"), "nome,condominio_id,data_registro\n"),
            ("transacoes_e.csv", ts("2024-01-05 00:00:00"),
             "imovel_id,morador_id,data_transacao,valor_transacao\n1,1,2024-01-01,5\n"),
            ("moradores_transacoes_f.csv", ts("2024-01-06 00:00:00"), "x\n1\n"),
            ("notas_g.txt", ts("2024-01-07 00:00:00"), "a\n"),
            ("imoveis_c.csv", ts("2024-01-08 00:00:00"), "tipo,condominio_id,valor\nCasa,5,1\n"),
        ],
        INBOX_SCHEMA,
    )
    loader = InboxLoader(warehouse, stream_id="t")
    loader.process(batch, loader.load_id(0))
    assert _audit(warehouse) == {
        ("imoveis_a.csv", 1): ("imoveis", "quarantined", 1, 0),
        ("condominios_b.csv", 2): ("condominios", "loaded", 2, 2),
        ("imoveis_c.csv", 3): ("imoveis", "loaded", 2, 2),
        ("moradores_d.csv", 4): ("moradores", "loaded", 0, 0),
        ("transacoes_e.csv", 5): ("transacoes", "quarantined", 1, 0),
        ("moradores_transacoes_f.csv", 6): (None, "quarantined", 1, 0),
        ("notas_g.txt", 7): (None, "ignored", 0, 0),
        ("imoveis_c.csv", 8): ("imoveis", "ignored", 1, 0),
    }
    condos = sorted(tuple(r) for r in inbox_reports.appended_rows(warehouse, "condominios").collect())
    assert condos == [(6, "Lua", "Rua B, 2", "condominios_b.csv", 2), (7, "Mar", "Rua C", "condominios_b.csv", 3)]
    props = sorted(tuple(r)[:4] for r in inbox_reports.appended_rows(warehouse, "imoveis").collect())
    from decimal import Decimal
    assert props == [(1, "Casa", 7, Decimal("1.01")), (2, "Apto", 5, Decimal("2.00"))]
    reasons = {(r.arquivo, r.linha): list(r.motivos) for r in inbox_reports.quarantined_lines(warehouse).collect()}
    assert reasons[("imoveis_a.csv", 2)] == ["orphan:condominio_id"]
    assert reasons[("transacoes_e.csv", 2)] == ["orphan:morador_id"]
    assert reasons[("moradores_transacoes_f.csv", 1)] == ["ambiguous_name"]
    done = sorted((r.arquivo, r.tabela, r.carregados) for r in inbox_reports.processed_files(warehouse).collect())
    assert done == [("condominios_b.csv", "condominios", 2), ("imoveis_c.csv", "imoveis", 2), ("moradores_d.csv", "moradores", 0)]

    # Running the same batch id again changes nothing and issues no keys.
    before = sorted(tuple(r) for r in warehouse.read("imoveis").collect())
    loader.process(batch, loader.load_id(0))
    assert sorted(tuple(r) for r in warehouse.read("imoveis").collect()) == before
    assert warehouse.last_issued("imoveis") == 2


def test_same_content_under_new_name_loads_again(spark, warehouse):
    text = "nome,endereco\nSol,Rua A\n"
    batch = spark.createDataFrame(
        [("condominios_1.csv", ts("2024-01-01 00:00:00"), text), ("condominios_2.csv", ts("2024-01-02 00:00:00"), text)],
        INBOX_SCHEMA,
    )
    loader = InboxLoader(warehouse, stream_id="t")
    loader.process(batch, loader.load_id(0))
    keys = sorted(r[0] for r in inbox_reports.appended_rows(warehouse, "condominios").collect())
    assert keys == [6, 7]


def test_replay_after_an_update_and_a_delete_changes_nothing(spark, warehouse):
    from condoflow.plans import keyed_tables

    batch = spark.createDataFrame(
        [("condominios_a.csv", ts("2024-01-01 00:00:00"), "nome,endereco\nSol,Rua A\nLua,Rua B\n")], INBOX_SCHEMA
    )
    loader = InboxLoader(warehouse)
    loader.process(batch, loader.load_id(0))
    new = spark.createDataFrame([(6, "Novo")], "condominio_id long, nome string")
    keyed_tables.update_rows(warehouse, "condominios", new, ["nome"])
    keyed_tables.delete_rows(warehouse, "condominios", spark.createDataFrame([(7,)], "condominio_id long"))
    before = sorted(tuple(r) for r in warehouse.table("condominios").collect())
    loader.process(batch, loader.load_id(0))
    assert sorted(tuple(r) for r in warehouse.table("condominios").collect()) == before
    assert [r[:2] for r in before] == [(5, "Solar"), (6, "Novo")]
    with pytest.raises(ValueError):
        keyed_tables.update_rows(warehouse, "condominios", new.union(new), ["nome"])


def test_quarantine_summary_counts_lines_and_files_once_per_reason(spark):
    # Made-up quarantine: a line may repeat a reason, and two arrivals of one name are two files.
    day = ts("2024-01-01 00:00:00")
    rows = [("a.csv", day, "imoveis", 2, ["null:tipo", "null:tipo", "invalid:valor"]), ("a.csv", day, "imoveis", 3, ["null:tipo"]),
            ("a.csv", ts("2024-01-02 00:00:00"), "imoveis", 2, ["null:tipo"]), ("b.csv", day, None, 1, ["ambiguous_name"]), ("b.csv", day, None, 2, [])]
    lines = spark.createDataFrame(rows, "arquivo string, chegada timestamp_ntz, tabela string, linha int, motivos array<string>")
    assert sorted(map(tuple, inbox_reports.quarantine_reasons_summary(lines).collect()), key=str) == [
        ("imoveis", "invalid:valor", 1, 1), ("imoveis", "null:tipo", 3, 2), (None, "ambiguous_name", 1, 1)]
