"""Keyed row operations on entity tables, as DataFrame transformations.

Each verb takes a table and a DataFrame of rows or keys -- never one key at a
time -- and returns the new table (or the rows it concerns).  Storing the
result is left to the caller (``condoflow.plans.keyed_tables``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoflow.operators.ordering import number_rows


def public_columns(df: DataFrame) -> DataFrame:
    """Drop bookkeeping columns (names starting with an underscore)."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def get_by_ids(table: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``key`` is among ``keys`` (a semi-join; repeats ask once)."""
    wanted = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull())
    return table.join(wanted, key, "left_semi")


def with_new_keys(rows: DataFrame, key: str, order: list[Column], last_issued: int) -> DataFrame:
    """Give ``rows`` keys last_issued + 1, + 2, ... in ``order``; identical rows get separate keys."""
    return number_rows(rows, order, key, start=last_issued)


def update_rows(table: DataFrame, key: str, updates: DataFrame, columns: list[str]) -> DataFrame:
    """Set ``columns`` from ``updates`` on rows whose key matches; unknown keys change nothing."""
    upd = updates.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn(
        "_matched", F.lit(True)
    )
    joined = table.join(upd, key, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
        if c in columns
        else F.col(c)
        for c in table.columns
    ]
    return joined.select(*out)


def delete_blockers(keys: DataFrame, key: str, children: list[tuple[DataFrame, str]]) -> DataFrame:
    """Requested keys still referenced by child rows, with how many child rows name them."""
    wanted = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    refs = None
    for child, fk in children:
        part = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias(key)).agg(F.count(F.lit(1)).alias("_n"))
        refs = part if refs is None else refs.unionByName(part)
    counts = refs.groupBy(key).agg(F.sum("_n").alias("referencias"))
    return wanted.join(counts, key, "inner")


def delete_rows(table: DataFrame, key: str, keys: DataFrame, blockers: DataFrame) -> DataFrame:
    """``table`` without the requested keys, except those that are blocked."""
    wanted = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    deletable = wanted.join(blockers.select(key), key, "left_anti")
    return table.join(deletable, key, "left_anti")
