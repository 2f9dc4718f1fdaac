"""Corrections that arrive long after the first delivery, from a stream in any order."""

import os

from condoflow.streaming.late_corrections import audit_late_corrections
from helpers import TX_SCHEMA, d, m, ts


def _version(key, amount, arrival, file):
    return (key, 10, 5, d("2024-01-01"), m(amount) if amount else None, file, ts(arrival))


def test_late_versions_add_change_and_take_back_findings(spark, scratch):
    # Made-up versions; the second batch brings some that belong between those of the first.
    batches = [
        [
            _version(1, "10", "2024-01-01 00:00:00", "a"),
            _version(1, "12", "2024-01-21 00:00:00", "b"),  # exactly 20 days: not late
            _version(2, "10", "2024-01-01 00:00:00", "a"),
            _version(2, "20", "2024-03-01 00:00:00", "c"),
            _version(3, None, "2024-01-01 00:00:00", "a"),
            _version(3, None, "2024-02-01 00:00:00", "b"),  # still no amount
            _version(3, "5", "2024-02-02 00:00:00", "b"),
        ],
        [
            _version(2, "20", "2024-01-05 00:00:00", "b"),  # the amount changed early after all
            _version(1, "12", "2024-01-21 00:00:00", "b"),  # a redelivery
            _version(1, None, "2024-01-21 00:00:01", "c"),
        ],
    ]
    landing = f"{scratch}/landing"
    for rows in batches:
        spark.createDataFrame(rows, TX_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(TX_SCHEMA).parquet(landing)
        found = audit_late_corrections(stream, f"{scratch}/found", f"{scratch}/checkpoint")
        if rows is batches[0]:
            assert {r.transacao_id for r in found.collect()} == {2, 3}
    expected = [
        (1, ts("2024-01-01 00:00:00"), ts("2024-01-21 00:00:01"), "c", m("12.00"), None),
        (3, ts("2024-01-01 00:00:00"), ts("2024-02-02 00:00:00"), "b", None, m("5.00")),
    ]
    assert sorted(tuple(r) for r in found.collect()) == expected

    # The last batch runs again when the stream stopped before recording it.
    for name in ("1", ".1.crc"):
        os.remove(f"{scratch}/checkpoint/commits/{name}")
    found = audit_late_corrections(stream, f"{scratch}/found", f"{scratch}/checkpoint")
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert not os.path.exists(f"{scratch}/checkpoint/state")  # no entry per transaction in memory
