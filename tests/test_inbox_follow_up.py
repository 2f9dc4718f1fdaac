"""What happens around an inbox load: moved files, batch counts, retried lines, new reports."""

import os

import pytest
from pyspark.sql import functions as F

from condoflow.model import TABLE_ORDER
from condoflow.plans.warehouse import Warehouse
from condoflow.streaming import clearing
from condoflow.sources.folders import folder_files, hadoop_path
from condoflow.streaming.clearing import ClearingInboxLoader
from condoflow.streaming.inbox_loader import AUDIT, write_aux
from helpers import CO_SCHEMA, INBOX_SCHEMA, ts


@pytest.fixture()
def warehouse(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create([e.name for e in TABLE_ORDER])
    wh.seed({"condominios": spark.createDataFrame([(5, "Solar", "Rua A")], CO_SCHEMA)})
    return wh


def _deliveries(spark):
    # Made-up deliveries: each file set aside has good lines too.
    return spark.createDataFrame(
        [
            ("imoveis_a.csv", ts("2024-01-01 00:00:00"), "tipo,condominio_id,valor\nCasa,6,10\nCasa,5,x\nApto,5,2\nApto,5,2\n"),
            ("condominios_b.csv", ts("2024-01-02 00:00:00"), "nome,endereco\nLua,Rua B\n,Rua C\n"),
            ("moradores_c.csv", ts("2024-01-03 00:00:00"), "nome,condominio_id,data_registro\nAna,5,2024-01-01\n"),
            ("transacoes_d.csv", ts("2024-01-04 00:00:00"),
             "imovel_id,morador_id,data_transacao,valor_transacao\n1,1,2024-01-01,5\n9,1,2024-01-01,5\n"),
            ("imoveis_e.csv", ts("2024-01-05 00:00:00"), "tipo,valor\nCasa,1\n"),
            ("imoveis_moradores_f.csv", ts("2024-01-06 00:00:00"), "tipo\nCasa\n"),
            ("notas.txt", ts("2024-01-07 00:00:00"), "a\nb\n"),
        ],
        INBOX_SCHEMA,
    )


def test_clearing_looks_up_the_file_system_once_for_all_files(spark, warehouse, scratch, monkeypatch):
    folders = [f"{scratch}/{name}" for name in ("inbox", "output", "error")]
    os.makedirs(folders[0])
    for i in range(20):
        with open(f"{folders[0]}/imoveis ç{i}.csv", "w") as file:
            file.write("tipo\n")
    loader = ClearingInboxLoader(warehouse, *folders)
    status = F.when(F.col("arquivo").contains("1"), "loaded").otherwise("quarantined").alias("status")
    settled = folder_files(spark, folders[0]).select("arquivo", "chegada", F.lit("imoveis").alias("tabela"), status)
    write_aux(warehouse, AUDIT, settled, "earlier")
    calls = []
    monkeypatch.setattr(clearing, "hadoop_path", lambda *parts: calls.append(parts) or hadoop_path(*parts))
    loader.finish()
    assert [len(os.listdir(folder)) for folder in folders] == [0, 11, 9]
    assert len(calls) < 20
