"""Current versions of stored rows.

Producers redeliver rows.  Entity rows that repeat a key are exact copies, so
one row per key is kept.  Transactions can also be corrected: the version with
the latest ``recebido_em`` is the current one.  Both reductions work by key, and
no single key can overload a task (a key has at most a handful of versions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condoflow.model import TRANSACOES, Entity


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``; repeats of a key are identical copies."""
    return df.dropDuplicates([key])


def _latest(df: DataFrame, key: str, order_col: str) -> Column:
    """The row with the greatest ``order_col``; a row without one still counts (as the oldest)."""
    others = [c for c in df.columns if c != key]
    order = F.struct(F.col(order_col).isNotNull(), F.col(order_col))
    return F.max_by(F.struct(*[F.col(c) for c in others]), order)


def latest_versions(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``; a row without one counts as the oldest.

    Nearly every key has one row.  Sorted rows take a fraction of the memory of a hash table with an
    entry for each, and a task that runs short of it spills them.
    """
    versions = Window.partitionBy(key).orderBy(F.col(order_col).asc_nulls_first())
    newer = F.lead(F.lit(True)).over(versions)
    return df.withColumn("_newer", newer).where(F.col("_newer").isNull()).drop("_newer")


def current_transactions(transacoes: DataFrame, *columns: str) -> DataFrame:
    """The current version of every transaction (latest ``recebido_em``).

    Name the ``columns`` a caller needs: only they (with the key and
    ``recebido_em``) are read and carried through the shuffle.  A table without
    ``recebido_em``, such as one read from a database, has one version per key.
    """
    if "recebido_em" not in transacoes.columns:
        return transacoes.select(TRANSACOES.key, *[c for c in columns if c != TRANSACOES.key]) if columns else transacoes
    if columns:
        keep = [TRANSACOES.key, *[c for c in columns if c not in (TRANSACOES.key, "recebido_em")], "recebido_em"]
        latest = latest_versions(transacoes.select(*keep), TRANSACOES.key, "recebido_em")
        return latest.select(TRANSACOES.key, *[c for c in columns if c != TRANSACOES.key])
    return latest_versions(transacoes, TRANSACOES.key, "recebido_em")


def current_rows(df: DataFrame, ent: Entity) -> DataFrame:
    """One current row per key of an entity table."""
    if ent.name == TRANSACOES.name:
        return current_transactions(df)
    return one_row_per_key(df, ent.key)


def latest_transaction_versions(transacoes: DataFrame) -> DataFrame:
    """Current transactions with how many versions and deliveries each key had.

    ``versoes`` counts distinct rows with the key, ``entregas`` all rows.
    """
    cols = [c for c in transacoes.columns]
    others = [c for c in cols if c != TRANSACOES.key]
    return (
        transacoes.groupBy(TRANSACOES.key)
        .agg(
            _latest(transacoes, TRANSACOES.key, "recebido_em").alias("_v"),
            F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("versoes"),
            F.count(F.lit(1)).alias("entregas"),
        )
        .select(
            TRANSACOES.key,
            *[F.col(f"_v.{c}").alias(c) for c in others],
            "versoes",
            "entregas",
        )
    )
