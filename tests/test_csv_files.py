import os

from condoflow.sources import csv_files


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_lineage_gives_decoded_base_names(spark, scratch):
    folder = scratch + "/inbox"
    _write(folder, "condominios lote 1.csv", "nome,endereco\na,b\r\nc,d\r\n")
    _write(folder, "transacoes+extra%20.csv", "h\n")
    _write(folder, "moradores_ç.csv", "h\n1\n\n2")
    _write(folder, "vazio.csv", "")
    got = {r.arquivo: r.linhas for r in csv_files.lines_per_file(spark, folder).collect()}
    assert got == {"condominios lote 1.csv": 2, "transacoes+extra%20.csv": 0, "moradores_ç.csv": 3, "vazio.csv": 0}


def test_inferred_scan_binds_every_file_by_its_own_header(spark, scratch):
    # Made-up files: other column orders, a missing column, and values of other types.
    folder = scratch + "/in"
    _write(folder, "a 1.csv", "imovel_id,valor,data,codigo\n1,2,2024-01-01,007\n")
    _write(folder, "b+2.csv", "valor,imovel_id,data,codigo\r\n3.5,4,2024-01-02,x9\r\n")
    _write(folder, "ç.csv", "imovel_id\n3000000000\n")
    got = csv_files.csv_scan_inferred(spark, folder)
    assert {c: t for c, t in got.dtypes} == {"imovel_id": "bigint", "valor": "double", "data": "date", "codigo": "string", "arquivo": "string"}
    rows = {r.arquivo: (r.imovel_id, r.valor, str(r.data), r.codigo) for r in got.collect()}
    assert rows == {"a 1.csv": (1, 2.0, "2024-01-01", "007"), "b+2.csv": (4, 3.5, "2024-01-02", "x9"), "ç.csv": (3000000000, None, "None", None)}


def test_positional_stream_source(spark, scratch):
    folder = scratch + "/inbox"
    # Made-up deliveries: a reordered header is still bound by position.
    _write(folder, "transacoes_1.csv", "valor_transacao,imovel_id\n1,2,2024-01-01,3.005,extra\n4\n")
    _write(folder, "moradores_transacoes_2.csv", "x\n7,8\n")
    _write(folder, "imoveis_3.csv", "a\n1,2,3\n")
    q = (csv_files.transaction_stream(spark, folder, 1).writeStream.format("parquet")
         .option("path", scratch + "/out").option("checkpointLocation", scratch + "/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    rows = sorted(tuple(r) for r in spark.read.parquet(scratch + "/out").collect())
    import datetime
    from decimal import Decimal
    assert rows == [
        ("moradores_transacoes_2.csv", 7, 8, None, None),
        ("transacoes_1.csv", 1, 2, datetime.date(2024, 1, 1), Decimal("3.01")),
        ("transacoes_1.csv", 4, None, None, None),
    ]


def test_a_stream_lists_its_files_in_few_tasks(spark, scratch):
    folder = scratch + "/many"
    for i in range(60):
        _write(folder, f"transacoes_{i}.csv", "imovel_id,morador_id,data_transacao,valor_transacao\n1,2,2024-01-01,3\n")
    stream = csv_files.transaction_stream(spark, folder, 60)
    q = stream.writeStream.format("parquet").option("path", scratch + "/out").option("checkpointLocation", scratch + "/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(q.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) < 60
    assert spark.read.parquet(scratch + "/out").count() == 60
