"""Running totals over a transaction stream: corrections retract, redeliveries count once."""

import os

from condoflow.operators import reports
from condoflow.streaming import running_totals as rt
from condoflow.streaming import versions
from helpers import CO_SCHEMA, IM_SCHEMA, TX_SCHEMA, d, m, ts


def test_stream_totals_equal_batch_totals(spark, scratch):
    # Made-up deliveries arriving in three micro-batches.
    co = spark.createDataFrame([(1, "Sol", "A"), (2, "Sol", "B")], CO_SCHEMA)
    im = spark.createDataFrame([(10, "Casa", 1, m("1")), (11, "Apto", 2, m("1")), (12, "Apto", None, m("1"))], IM_SCHEMA)
    batches = [
        [(1, 10, 5, d("2024-01-01"), m("100.00"), "a", ts("2024-01-01 00:00:00")),
         (2, 11, 5, d("2024-01-02"), m("50.00"), "a", ts("2024-01-02 00:00:00")),
         (3, 12, 5, d("2024-01-02"), m("9.00"), "a", ts("2024-01-02 00:00:00"))],
        # a redelivery, a correction moving 2 to another property, a late row for an old day
        [(1, 10, 5, d("2024-01-01"), m("100.00"), "a", ts("2024-01-01 00:00:00")),
         (2, 10, 5, d("2024-01-02"), m("70.00"), "b", ts("2024-03-01 00:00:00")),
         (4, 11, 5, d("2020-01-01"), m("-5.00"), "b", ts("2024-03-01 00:00:00"))],
        # an older version arriving after the correction changes nothing; a null amount counts nowhere
        [(2, 11, 5, d("2024-01-02"), m("1.00"), "c", ts("2024-02-01 00:00:00")),
         (5, 11, 5, d("2024-01-05"), None, "c", ts("2024-03-02 00:00:00"))],
    ]
    landing = scratch + "/landing"
    for rows in batches:
        spark.createDataFrame(rows, TX_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(TX_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    sink = rt.TotalsSink(spark, scratch + "/totals", ["condominio_id", "nome"],
                         lambda deltas: rt.condominium_deltas(deltas, im, co))
    q = rt.start_running_totals(stream, sink, scratch + "/ck")
    q.awaitTermination()
    assert q.exception() is None
    got = sorted(map(tuple, sink.current().collect()))
    everything = spark.createDataFrame([r for b in batches for r in b], TX_SCHEMA)
    expected = sorted(map(tuple, reports.total_by_condominium(everything, im, co).collect()))
    assert got == expected == [(1, "Sol", m("170.00")), (2, "Sol", m("-5.00"))]
    assert sink.done == [0, 1, 2]
    assert not q.lastProgress["stateOperators"]

    # A batch that ran but was not recorded as done runs again on restart and counts once.
    for name in ("2", ".2.crc"):
        os.remove(f"{scratch}/ck/commits/{name}")
    q = rt.start_running_totals(stream, sink, scratch + "/ck")
    q.awaitTermination()
    assert q.exception() is None
    assert sink.done == [0, 1, 2, 2]
    assert sorted(map(tuple, sink.current().collect())) == expected


def test_daily_totals_keep_no_entry_per_transaction_in_memory(spark, scratch):
    # Made-up deliveries: the second one moves transaction 1 to another day.
    im = spark.createDataFrame([(10, "Casa", 1, m("1"))], IM_SCHEMA)
    for day, amount, arrival in (("2024-01-01", "5.00", "2024-01-01 00:00:00"), ("2024-01-02", "7.00", "2024-02-01 00:00:00")):
        row = (1, 10, 5, d(day), m(amount), "a", ts(arrival))
        spark.createDataFrame([row], TX_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(TX_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
    sink = rt.TotalsSink(spark, f"{scratch}/totals", ["data_transacao", "tipo"], lambda deltas: rt.daily_type_deltas(deltas, im))
    q = rt.start_running_totals(stream, sink, f"{scratch}/ck")
    q.awaitTermination()
    assert list(map(tuple, sink.current().collect())) == [(d("2024-01-02"), "Casa", m("7.00"))]
    assert not q.lastProgress["stateOperators"]


def test_large_batches_leave_versions_of_other_transactions_alone(spark, scratch, monkeypatch):
    # Made-up deliveries: the second one corrects transaction 2 only.
    monkeypatch.setattr(versions, "BROADCAST_KEYS", 0)
    log = versions.VersionLog(spark, scratch + "/log", *rt.VERSION, "recebido_em")
    first = [(i, 10, 5, d("2024-01-01"), m("5.00"), "a", ts("2024-01-01 00:00:00")) for i in (1, 2, 3)]
    second = [(2, 11, 5, d("2024-01-01"), m("7.00"), "b", ts("2024-02-01 00:00:00"))]
    assert log.add(spark.createDataFrame(first, TX_SCHEMA), 0).count() == 3
    found = log.add(spark.createDataFrame(second, TX_SCHEMA), 1)
    assert sorted((r.transacao_id, r.novo) for r in found.collect()) == [(2, False), (2, True)]


def test_deltas_follow_the_current_version(spark):
    # Made-up versions (key, amount, arrival, new): corrected twice at once, late, a copy, without a time, first seen.
    rows = [
        (1, "1.00", "2024-01-01 00:00:00", False), (1, "2.00", "2024-01-02 00:00:00", False),
        (1, "3.00", "2024-01-03 00:00:00", True), (1, "4.00", "2024-01-04 00:00:00", True),
        (2, "1.00", "2024-01-03 00:00:00", False), (2, "2.00", "2024-01-02 00:00:00", True),
        (3, "1.00", "2024-01-01 00:00:00", False), (3, "1.00", "2024-01-01 00:00:00", True),
        (4, "1.00", None, False), (4, "2.00", "2024-01-01 00:00:00", True),
        (5, "1.00", None, True), (5, "1.00", None, True),
    ]
    schema = "transacao_id long, imovel_id long, data_transacao date, valor_transacao decimal(15,2), recebido_em timestamp_ntz, novo boolean"
    versions_seen = spark.createDataFrame([(k, 10, d("2024-01-01"), m(v), t and ts(t), new) for k, v, t, new in rows], schema)
    found = sorted((r.transacao_id, r.sinal, r.valor_transacao) for r in rt.transaction_deltas(versions_seen).collect())
    assert found == [(1, -1, m("2.00")), (1, 1, m("4.00")), (4, -1, m("1.00")), (4, 1, m("2.00")), (5, 1, m("1.00"))]
