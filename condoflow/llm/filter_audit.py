"""What each filter of a cleaning pipeline removes, alone and after the others, in every order.

A document is reduced to the set of filters that it fails, so a source is 32 counts.
A walk over all subsets of filters in Gray-code order switches one filter at a time
and keeps the number of documents that survive; any order of filters is then a path
through the 32 stored states, and each of its steps a difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The filters, in the order of their bits: few words, few different words, many capitals, symbols, copies.
FILTERS = "ABCDE"
COPY_BIT = 1 << FILTERS.index("E")
SUBSETS = 1 << len(FILTERS)
MEASURES = ["n", "good", "toxic"]
_RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, as bits."""
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    counts = F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))
    few = F.transform(F.array(counts), lambda c: F.when(c["words"] < 200, 1).otherwise(0) + F.when(100 * c["distinct"] < 50 * c["words"], 2).otherwise(0))[0]
    return few + F.when(100 * capitals > 2 * F.length(text), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones for each ``part`` and set of failed filters (``mask``).

    Copies are told by the digest of the whole text.  Equal texts fail the same other
    filters, so counts per text and part are enough to find how many are not the first:
    a text that a third of the corpus repeats is a few rows once each task has counted.
    """
    flags = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        failed_filters(text).alias("mask"),
        F.when(F.col("doc_id").isNotNull(), F.sha2(text, 256)).alias("digest"),
    )
    rows = rows.join(flags, "doc_id", "left").select(*rows.columns, F.lit(1).cast("long").alias("n"), *[F.coalesce(name, F.lit(0)).alias(name) for name in MEASURES[1:]])
    sums = [F.sum(name).alias(name) for name in MEASURES]
    by_id = rows.groupBy("digest", "mask", "part", "doc_id").agg(*sums)
    by_part = by_id.groupBy("digest", "mask", "part").agg(*sums, F.min(F.struct("doc_id", *MEASURES)).alias("first"))
    least = F.min("first.doc_id").over(Window.partitionBy("digest", "mask"))
    by_part = by_part.withColumn("holds_first", F.col("first.doc_id").eqNullSafe(least))
    firsts = [F.when(F.col("holds_first"), F.col("first")[name]).otherwise(0).alias(name) for name in MEASURES]
    cells = F.array(
        F.struct(F.col("mask"), *firsts),
        F.struct((F.col("mask") + COPY_BIT).alias("mask"), *[(F.col(name) - first).alias(name) for name, first in zip(MEASURES, firsts, strict=True)]),
    )
    return by_part.select("part", F.inline(cells)).groupBy("part", "mask").agg(*sums)


def surviving(cells: np.ndarray) -> np.ndarray:
    """What is left with each subset of filters switched on.

    ``cells`` holds what fails exactly the filters of each subset, on its first axis, and so does the result.
    """
    failing = np.zeros(SUBSETS, np.int64)
    masks = np.arange(SUBSETS)
    left = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0] = left
    active = 0
    for turn in range(1, SUBSETS):
        switched = turn & -turn
        active ^= switched
        fails = (masks & switched) > 0
        if active & switched:
            left = left - cells[fails & (failing == 0)].sum(axis=0)
            failing[fails] += 1
        else:
            failing[fails] -= 1
            left = left + cells[fails & (failing == 0)].sum(axis=0)
        states[active] = left
    return states


def _steps(cells: np.ndarray) -> np.ndarray:
    """For every order of filters and every step the counts of the result, ``kept`` to ``shapley``."""
    states = surviving(cells)
    order = np.array(list(permutations(range(len(FILTERS)))))
    after = np.cumsum(1 << order, axis=1)
    lost = states[after - (1 << order)] - states[after]
    removed = lost[:, :, 0]
    fails = states[0, 0] - states[1 << order, 0]
    unique = states[SUBSETS - 1 - (1 << order), 0] - states[SUBSETS - 1, 0]
    shares = np.zeros(len(FILTERS), np.int64)
    np.add.at(shares, order, removed)
    return np.stack([states[after, 0], removed, fails - removed, unique, lost[:, :, 1], lost[:, :, 2], shares[order]], axis=-1)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of each order of the five filters does to the documents of each source.

    One row per ``part`` (source), ``filter_order`` and ``step``: documents kept after the
    step, removed by it, failing its filter but removed earlier (``redundant``), failing
    nothing but its filter, good and toxic documents removed, and ``shapley``, what the
    filter removes summed over all orders.

    A null text counts as empty, a null source as the empty one, a missing label as neither
    good nor toxic.  A copy is a text that a smaller id has too: rows that share their
    smallest id are no copies of each other, and a row without id is none.  Without
    documents there are no rows.
    """
    orders = ["".join(own) for own in permutations(FILTERS)]
    size = len(FILTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column(0), batch.column(1), strict=True):
                cells = np.zeros((SUBSETS, len(MEASURES)), np.int64)
                for cell in found.as_py():
                    cells[cell["mask"]] = [cell[name] for name in MEASURES]
                counts = _steps(cells).reshape(len(orders) * size, -1)
                names = [[part.as_py()] * len(counts), np.repeat(orders, size), np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders))]
                columns = [pa.array(names[0], pa.string()), pa.array(names[1].tolist()), pa.array(names[2]), *map(pa.array, counts.T.copy())]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _RESULT.split(", ")])

    parts = failure_cells(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    return parts.mapInArrow(run, _RESULT)
