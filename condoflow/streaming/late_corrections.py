"""Late restatements: amounts corrected long after a transaction's first delivery.

Published totals move when a transaction is corrected.  This job names the
corrections that came so late that the totals were long in use.  All versions of a
transaction are kept, so rows may arrive in any order: a version that turns up late can
add, change or take back an earlier finding.  Every micro-batch therefore stores the
whole list of findings of the transactions it touched, and the list of the latest batch
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condoflow.session import settle
from condoflow.streaming.versions import VersionLog

GRACE_DAYS = 20

_MONEY = "decimal(15,2)"
_FINDING = (
    f"array<struct<primeira_entrega:timestamp_ntz,recebido_em:timestamp_ntz,arquivo:string,"
    f"valor_anterior:{_MONEY},valor_corrigido:{_MONEY}>>"
)
FINDINGS_SCHEMA = f"transacao_id bigint, achados {_FINDING}, lote bigint"


def late_corrections(transacoes: DataFrame, days: int = GRACE_DAYS) -> DataFrame:
    """(transacao_id, achados) for each transaction with a version more than ``days`` after its first.

    ``achados`` lists the versions whose amount differs from the version just before and
    that arrived more than ``days`` after the first one.  It may be empty.  Copies of a
    version count once; a null amount differs from every amount but not from null.
    """
    version = F.struct("recebido_em", "valor_transacao", "arquivo")
    rows = transacoes.where(F.col("recebido_em").isNotNull())
    # Few transactions come again so late; only their versions are gathered.
    span = rows.groupBy("transacao_id").agg(F.min("recebido_em").alias("a"), F.max("recebido_em").alias("b"))
    late_keys = settle(span.where(F.col("b") > F.col("a") + F.make_dt_interval(F.lit(days))).select("transacao_id"), "late-keys")
    seen = rows.join(late_keys, "transacao_id", "left_semi").groupBy("transacao_id")
    seen = seen.agg(F.array_sort(F.collect_set(version)).alias("v"))
    first = F.col("v")[0].recebido_em
    pairs = F.zip_with(
        F.slice("v", 2, F.size("v") - 1),
        F.slice("v", 1, F.size("v") - 1),
        lambda now, before: F.struct(
            first.alias("primeira_entrega"),
            now.recebido_em.alias("recebido_em"),
            now.arquivo.alias("arquivo"),
            before.valor_transacao.alias("valor_anterior"),
            now.valor_transacao.alias("valor_corrigido"),
        ),
    )
    late = F.filter(
        pairs,
        lambda c: ~c.valor_anterior.eqNullSafe(c.valor_corrigido)
        & (c.recebido_em > c.primeira_entrega + F.make_dt_interval(F.lit(days))),
    )
    return seen.select("transacao_id", late.alias("achados"))


def audit_late_corrections(stream: DataFrame, out: str, checkpoint: str, days: int = GRACE_DAYS) -> DataFrame:
    """Take in what ``stream`` holds now and return all late corrections known so far.

    A replayed micro-batch replaces what it stored before.
    """
    log = VersionLog(stream.sparkSession, f"{out}/_versions", "recebido_em", "valor_transacao", "arquivo")

    def store(batch: DataFrame, batch_id: int) -> None:
        found = late_corrections(log.add(batch, batch_id), days)
        found.write.mode("overwrite").parquet(f"{out}/lote={batch_id}")

    writer = stream.writeStream.foreachBatch(store)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_late_corrections(stream.sparkSession, out)


def read_late_corrections(spark: SparkSession, out: str) -> DataFrame:
    """One row per late correction, from the latest findings stored for each transaction."""
    found = spark.read.schema(FINDINGS_SCHEMA).parquet(out)
    latest = found.groupBy("transacao_id").agg(F.max_by("achados", "lote").alias("achados"))
    return latest.select("transacao_id", F.inline("achados"))
