"""Running transaction totals over a stream of deliveries, corrections included.

Deliveries repeat rows (same key, same arrival) and correct them (same key, a
later ``recebido_em``).  A total must follow the *current* version of each
transaction, so a correction has to take back what the earlier version
added.  The work is split:

1. Each micro-batch stores its versions and reads the earlier ones of its transactions
   (``VersionLog``).  For each transaction this tells the current version before and
   after the batch.  Where they differ, the old one is emitted with sign -1 and
   the new one with sign +1.  Late rows are never dropped, because a correction may
   come any number of days later.
2. The sink joins the deltas to the static dimension tables, sums
   ``sign * amount`` and ``sign`` per report group, and folds them into the
   previous totals snapshot.  The totals table has one row per group (a few
   thousand condominiums, or days x types), so each batch reads and writes a
   totals table bounded by the group count.  Each
   batch writes its own snapshot, so a replayed batch overwrites the same
   snapshot and cannot count twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from condoflow.model import TOTAL
from condoflow.operators.current import one_row_per_key
from condoflow.streaming.versions import VersionLog

VERSION = ("imovel_id", "data_transacao", "valor_transacao")


def transaction_deltas(rows: DataFrame) -> DataFrame:
    """Signed deltas of the current version of each transaction, before and after the ``novo`` rows."""
    # Latest first.  A row without a time counts as the oldest.  Rows with equal times are copies,
    # and of those the earlier delivery stays current.
    versions = Window.partitionBy("transacao_id").orderBy(F.col("recebido_em").desc_nulls_last(), "novo")
    # Whether all later versions are new; null for the latest version.
    ahead = F.min("novo").over(versions.rowsBetween(Window.unboundedPreceding, -1))
    added = F.col("_ahead").isNull() & F.col("novo")
    taken_back = F.col("_ahead") & ~F.col("novo")
    sign = F.when(added, 1).when(taken_back, -1)
    signed = rows.withColumn("_ahead", ahead).select("transacao_id", sign.alias("sinal"), *VERSION)
    return signed.where(F.col("sinal").isNotNull())


# ---------------------------------------------------------------- group definitions


def condominium_deltas(deltas: DataFrame, imoveis: DataFrame, condominios: DataFrame) -> DataFrame:
    """Delta rows per condominium of the property: (condominio_id, nome, _s, _n)."""
    props = one_row_per_key(imoveis.select("imovel_id", "condominio_id"), "imovel_id")
    condos = one_row_per_key(condominios.select("condominio_id", "nome"), "condominio_id")
    return (
        deltas.where(F.col("valor_transacao").isNotNull())
        .join(props, "imovel_id")
        .join(condos, "condominio_id")
        .groupBy("condominio_id", "nome")
        .agg(
            F.sum(F.col("sinal") * F.col("valor_transacao")).alias("_s"),
            F.sum("sinal").cast("bigint").alias("_n"),
        )
    )


def daily_type_deltas(deltas: DataFrame, imoveis: DataFrame) -> DataFrame:
    """Delta rows per (data_transacao, tipo)."""
    props = one_row_per_key(imoveis.select("imovel_id", "tipo"), "imovel_id")
    return (
        deltas.where(F.col("valor_transacao").isNotNull())
        .join(props, "imovel_id")
        .groupBy("data_transacao", "tipo")
        .agg(
            F.sum(F.col("sinal") * F.col("valor_transacao")).alias("_s"),
            F.sum("sinal").cast("bigint").alias("_n"),
        )
    )


class TotalsSink:
    """``foreachBatch`` sink folding the changes of each micro-batch into totals snapshots.

    Versions are kept under ``root/_versions``, snapshots under ``root/batch=<id>``; the current totals are the
    snapshot of the highest batch id.  Group columns are null-safe keys.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: list[str], to_groups: Callable[[DataFrame], DataFrame]
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.to_groups = to_groups
        self.log = VersionLog(spark, f"{self.root}/_versions", *VERSION, "recebido_em")
        self.done: list[int] = []

    def _snapshot(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def _previous(self, batch_id: int) -> DataFrame | None:
        earlier = [b for b in self._list_batches() if b < batch_id]
        if not earlier:
            return None
        return self.spark.read.parquet(self._snapshot(max(earlier)))

    def _list_batches(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        groups = self.to_groups(transaction_deltas(self.log.add(batch, batch_id)))
        prev = self._previous(batch_id)
        merged = groups if prev is None else prev.unionByName(groups)
        total = merged.groupBy(*self.keys).agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
        total.select(*self.keys, F.col("_s").cast(TOTAL).alias("_s"), "_n").write.mode("overwrite").parquet(
            self._snapshot(batch_id)
        )
        self.done.append(batch_id)

    def current(self) -> DataFrame | None:
        batches = self._list_batches()
        if not batches:
            return None
        snap = self.spark.read.parquet(self._snapshot(max(batches)))
        return snap.where(F.col("_n") > 0).select(*self.keys, F.col("_s").cast(TOTAL).alias("vl_transacoes"))


def start_running_totals(stream: DataFrame, sink: TotalsSink, checkpoint: str, available_now: bool = True):
    """Start the transaction stream into ``sink`` with a durable checkpoint."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
