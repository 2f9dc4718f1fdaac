"""The versions of transactions that a stream has delivered, kept as Parquet files.

Totals and audits compare what a micro-batch brings with what was there before, however old.
Spark's own state would hold an entry per transaction for ever, and look each of them up
on its own.  Here every micro-batch stores its versions in a folder of its own and reads the
earlier ones of its transactions in one join, so memory does not grow with the history.  A
replayed micro-batch replaces its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from condoflow.model import TRANSACOES

#: Transactions of a micro-batch up to this number are sent to all tasks that read the history.
BROADCAST_KEYS = 1_000_000


class VersionLog:
    """The columns ``columns`` of all versions delivered so far, below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, *columns: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = [TRANSACOES.key, *columns]

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch and return the versions so far of its transactions.

        ``novo`` tells the versions of this micro-batch from earlier ones.
        """
        rows = batch.select(*self.columns)
        rows.write.mode("overwrite").parquet(f"{self.root}/lote={batch_id}")
        schema = T.StructType([*rows.schema.fields, T.StructField("lote", T.LongType())])
        log = self.spark.read.schema(schema).parquet(self.root).where(F.col("lote") <= batch_id)
        if not log.where(F.col("lote") < batch_id).isEmpty():
            # Most earlier versions belong to other transactions and go no further than this join.
            own = log.where(F.col("lote") == batch_id).select(TRANSACOES.key)
            own = F.broadcast(own) if own.count() <= BROADCAST_KEYS else own.hint("shuffle_hash")
            log = log.join(own, TRANSACOES.key, "left_semi")
        return log.withColumn("novo", F.col("lote") == batch_id).drop("lote")
