"""Benchmark decontamination: which documents hold passages of benchmark items.

Every window of ten consecutive item words is a pattern; an item of fewer words
is one pattern.  Documents are searched for all patterns at once in the manner of
Wu and Manber, with words as the alphabet: a table over blocks of two words tells
how far the search may jump, buckets of equal pattern endings select the patterns
to try, and comparing the words themselves confirms an occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoflow.llm.texts import SpanHashes, buffer, byte_set, covered, map_texts, mix, spans
from condoflow.session import settle

WINDOW_WORDS = 10
#: Benchmark text sent to the executors at a time; more items take more passes over the texts.
BLOCK_BYTES = 4 << 20
SHIFT_BITS = 20
#: Words between the places where the search of a batch starts, side by side.
LANE_WORDS = 256

NOT_WORD = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class _Words:
    """The words of a batch of texts, in lower case, with their hashes."""

    def __init__(self, column: pa.Array):
        data, offsets = buffer(column)
        self.data = LOWER[data]
        self.starts, self.ends, self.text = spans(self.data, offsets, NOT_WORD)
        self.hashes = SpanHashes(self.data).of(self.starts, self.ends)
        self.edges = np.searchsorted(self.text, np.arange(len(column) + 1))

    def joined(self, first: int, length: int) -> bytes:
        places = slice(first, first + length)
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[places], self.ends[places], strict=True))

    def hashed(self, places: np.ndarray, length: int) -> np.ndarray:
        """Hash of ``length`` words from each place on."""
        total = np.zeros(len(places), np.uint64)
        for step in range(length):
            total = (total + self.hashes[places + step]) * np.uint64(0xD6E8FEB86659FD93)
        return mix(total)


class _Patterns:
    """All patterns of one length in words, ready to be searched for."""

    def __init__(self, length: int, words: _Words, places: np.ndarray):
        self.length, self.block, self.ending = length, min(2, length), min(4, length)
        self._shifts = np.full(1 << SHIFT_BITS, length - self.block + 1, np.uint8)
        for last in range(self.block, length + 1):
            slots = self._slots(words, places + last - self.block)
            np.minimum.at(self._shifts, slots, length - last)
        endings = words.hashed(places + length - self.ending, self.ending)
        order = np.argsort(endings, kind="stable")
        self._endings = endings[order]
        self._texts = [words.joined(place, length) for place in places[order]]
        self._items = words.text[places[order]]

    def _slots(self, words: _Words, places: np.ndarray) -> np.ndarray:
        return (words.hashed(places, self.block) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def find(self, words: _Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and item number of every occurrence."""
        total, found = len(words.hashes), []
        last = np.arange(0, total, LANE_WORDS)
        until = np.minimum(last + LANE_WORDS, total)
        last = np.maximum(last, self.length - 1)
        while len(last := last[(open_lanes := last < until)]):
            until = until[open_lanes]
            shifts = self._shifts[self._slots(words, last - self.block + 1)]
            found.append(last[shifts == 0])
            last = last + np.maximum(shifts, 1)
        places = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64) - self.length + 1
        places = places[words.text[places] == words.text[places + self.length - 1]]
        endings = words.hashed(places + self.length - self.ending, self.ending)
        low, high = (np.searchsorted(self._endings, endings, side=side) for side in ("left", "right"))
        hits = [
            (place, self._items[k])
            for place, a, b in zip(places[high > low], low[high > low], high[high > low], strict=True)
            for text in (words.joined(place, self.length),)
            for k in range(a, b)
            if self._texts[k] == text
        ]
        hits = np.array(hits, np.int64).reshape(-1, 2)
        return hits[:, 0], hits[:, 1]


class BenchmarkSearch:
    """Finds the passages that texts share with a block of benchmark items."""

    def __init__(self, ids: list, texts: list[str | None]):
        self._ids = ids
        words = _Words(pa.array(texts, pa.string()))
        counts = np.diff(words.edges)
        self._patterns = []
        for length in range(1, WINDOW_WORDS + 1):
            chosen = counts >= length if length == WINDOW_WORDS else counts == length
            places = [np.arange(a, b - length + 1) for a, b in zip(words.edges[:-1][chosen], words.edges[1:][chosen], strict=True)]
            if places:
                self._patterns.append(_Patterns(length, words, np.concatenate(places)))

    def find(self, column: pa.Array) -> tuple[_Words, np.ndarray, list[np.ndarray]]:
        """The words of the texts, which of them are hit, and the item numbers by text."""
        words = _Words(column)
        hit = np.zeros(len(words.hashes), bool)
        pairs = [np.zeros((0, 2), np.int64)]
        for patterns in self._patterns:
            places, items = patterns.find(words)
            hit |= covered(places, patterns.length, len(hit))
            pairs.append(np.stack([words.text[places], items], axis=1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        cuts = np.searchsorted(pairs[:, 0], np.arange(1, len(column)))
        return words, hit, np.split(pairs[:, 1], cuts)[: len(column)]

    def report(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words, hit, items = self.find(batch.column(batch.num_columns - 1))
        places = [np.flatnonzero(hit[a:b]).astype(np.int32) for a, b in zip(words.edges[:-1], words.edges[1:], strict=True)]
        ids = [[self._ids[k] for k in own if self._ids[k] is not None] for own in items]
        return pa.RecordBatch.from_arrays(
            [
                *batch.columns[:-1],
                pa.array(np.diff(words.edges)),
                pa.array(places, pa.list_(pa.int32())),
                pa.array(ids, pa.list_(pa.string())),
            ],
            [*batch.schema.names[:-1], "n_words", "places", "items"],
        )

    def clean(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words, hit, _ = self.find(batch.column("text"))
        return batch.filter(pa.array(np.bincount(words.text[hit], minlength=batch.num_rows) == 0))


def _searches(benchmark: DataFrame, id_column: str) -> Iterator:
    """Broadcast searches for blocks of the benchmark, each of a bounded size.

    The caller stores what it found with one block before it asks for the next, and the
    executors then drop the last: they hold one block at a time, however large the benchmark.
    """
    items = benchmark.select(F.col(id_column).cast("string").alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        search = BenchmarkSearch([row.id for row in rows], [row.text for row in rows])
        shared = benchmark.sparkSession.sparkContext.broadcast(search)
        yield shared, blocks
        shared.unpersist()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``places`` and ``items``.

    ``places`` are the numbers of the words inside any occurrence of a pattern,
    ``items`` the ids (as strings, in order) of the items with an occurrence.  Null and
    empty texts have no words and no hits; an item without words matches nothing, one
    with a null id marks words but is not named.  Repeated rows are judged one by one.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = "n_words long, places array<int>, items array<string>"
    texts, passes = docs.select(id_column, "text"), []
    for search, blocks in _searches(benchmark, item_column):
        if blocks == 1:
            found = _report(texts, search, f"`{id_column}` {kind}, {schema}")
            return found.withColumn("items", F.array_sort(F.array_distinct("items")))
        if not passes:
            texts = settle(texts.select(F.monotonically_increasing_id().alias("_row"), id_column, "text"), "numbered-texts")
        passes.append(settle(_report(texts, search, f"_row long, `{id_column}` {kind}, {schema}"), "benchmark-pass"))
    rows = reduce(DataFrame.unionByName, passes).groupBy("_row")
    lists = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("places", "items")]
    return rows.agg(F.first(id_column).alias(id_column), F.first("n_words").alias("n_words"), *lists).drop("_row")


def _report(texts: DataFrame, search, schema: str) -> DataFrame:
    return map_texts(texts, lambda batch: search.value.report(batch), schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, item_column: str = "item_id") -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no pattern of the benchmark.

    Null and empty texts hold none and stay; so do all rows when the benchmark is empty.
    Repeated rows stay or go together.
    """
    for search, blocks in _searches(benchmark, item_column):
        docs = _clean(docs, search)
        if blocks > 1:
            docs = settle(docs, "decontaminated")
    return docs


def _clean(docs: DataFrame, search) -> DataFrame:
    return map_texts(docs, lambda batch: search.value.clean(batch), docs.schema)


def item_digest(items: Column) -> Column:
    """SHA-256 of the item ids, sorted as strings and joined by commas."""
    return F.sha2(F.array_join(items, ","), 256)
