"""Global ordering: dense row numbers, ranking and previews.

``row_number()`` over an unpartitioned window pulls every row into one task.
``number_rows`` numbers rows in a global order without that bottleneck:

1. a range-partitioned sort spreads the rows over many ordered partitions;
2. ``monotonically_increasing_id`` records each row's partition and its place
   inside it, and the result is checkpointed so the layout is fixed once and
   survives lost executors;
3. rows are counted per partition -- a table with one row per partition,
   bounded by the partition count, so it is safe to broadcast;
4. a running sum over those counts gives each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condoflow.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame, order: list[Column], name: str, start: int | Column = 0
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order`` (ties must not occur)."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mono"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(
            name,
            (start_col + F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint"),
        )
        .drop("_mono", "_part", "_offset")
    )


def prefix_sum(df: DataFrame, order: list[Column], weight: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows strictly before each row in ``order``.

    Same layout as ``number_rows``: running sums inside each ordered partition
    (a window per partition, never the whole table) plus a broadcast offset per
    partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True).withColumn("_part", F.shiftright(F.col("_mono"), 33))
    before = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("_part").agg(F.sum(weight).alias("_w"))
    offsets = totals.select(
        "_part", (F.sum("_w").over(Window.orderBy("_part")) - F.col("_w")).alias("_offset")
    )
    return (
        ordered.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_mono", "_part", "_local", "_offset")
    )


def total_order(total_col: str, *keys: str) -> list[Column]:
    """Largest total first, then group keys ascending by code point with nulls last."""
    return [F.col(total_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def sort_by_total(report: DataFrame, key: str, total_col: str = "vl_transacoes") -> DataFrame:
    """Rank a report: ``posicao`` 1..n by total descending, ties by ``key`` ascending."""
    order = total_order(total_col, key)
    ranked = number_rows(report, order, "posicao")
    return ranked.select(F.col("posicao").cast("int").alias("posicao"), key, total_col).orderBy("posicao")


def preview_top_rows(
    report: DataFrame, key: str, n: int = 20, total_col: str = "vl_transacoes"
) -> DataFrame:
    """The first ``n`` rows of a report in total order, numbered 1..n.

    The limit is planned as a per-partition top-k merged once
    (``TakeOrderedAndProject``); only ``n`` rows ever meet in one place.
    """
    order = total_order(total_col, key)
    top = report.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicao"), key, total_col
    ).orderBy("posicao")
