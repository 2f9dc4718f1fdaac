"""Documents linked by the share of word n-grams that they have in common.

All n-grams have one global order, rare ones first by counts over the whole corpus.
Two sets with enough in common share some of their first quarter, which brings them
into one group.  Each group keeps its ordered sets in a prefix tree.  A walk down the
tree counts the overlap of a path with every other set once for all sets below it, and
turns back where what is left of them is too short to reach the limit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoflow.llm.components import connected_components
from condoflow.llm.simhash import shingle_digests
from condoflow.llm.texts import map_texts, slices
from condoflow.session import settle

SHINGLE_WORDS = 5
#: Counters that n-grams share by hash, and the rows in which a task passes its counters on.
CELL_BITS, CHUNKS = 22, 64
#: N-grams of the sets that one task compares; larger groups are split and their parts paired.
GROUP_SIZE = 4_000_000
#: One further n-gram for so many of a set is compared before whole sets are.
SPARE = 20
#: Tables of up to so many short rows are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The distinct word n-grams of a text as sorted hashes."""
    return np.unique(np.frombuffer(b"".join(shingle_digests(text or b"", words)), ">u8").astype(np.uint64))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def frequency_classes(texts: DataFrame, words: int) -> np.ndarray:
    """For each counter the rounded logarithm of how many sets hold its n-grams, over all texts.

    The order of n-grams follows from it.  Every order gives the same links; counts only
    keep common n-grams out of the groups.  The result has ``2 ** CELL_BITS`` bytes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [shingle_set(text.as_py(), words) for text in part.column("text")]
                np.add.at(counts, _cells(np.concatenate(found)), 1)
        rows = [zlib.compress(chunk, 1) for chunk in np.split(counts, CHUNKS)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CHUNKS, dtype=np.int32)), pa.array(rows, pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint32)
                sums[chunk] = sums.get(chunk, 0) + own.astype(np.int64)
        classes = [np.round(4 * np.log2(1 + own)).astype(np.uint8).tobytes() for own in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(classes, pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    found = dict(texts.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect())
    return np.frombuffer(b"".join(found.get(chunk, bytes((1 << CELL_BITS) // CHUNKS)) for chunk in range(CHUNKS)), np.uint8)


def _in_order(shingles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return shingles[np.argsort(classes[_cells(shingles)], kind="stable")]


class PrefixTree:
    """Ordered sets of a group, as a prefix tree laid out in their sorted order."""

    def __init__(self, ids: list, sets: list[np.ndarray], classes: np.ndarray):
        values = _in_order(np.unique(np.concatenate(sets)), classes)
        by_value = np.argsort(values)
        ranked = [np.sort(by_value[np.searchsorted(values, own, sorter=by_value)]) for own in sets]
        order = sorted(range(len(sets)), key=lambda i: ranked[i].astype(">u4").tobytes())
        self.ids, self.sets = [ids[i] for i in order], [ranked[i] for i in order]
        self.sizes = np.array([len(own) for own in self.sets])
        self._shared = np.array([0, *map(self._common, self.sets, self.sets[1:])])
        members = np.repeat(np.arange(len(sets)), self.sizes)
        tokens = np.concatenate(self.sets)
        self._holders = members[np.argsort(tokens, kind="stable")]
        self._edges = np.concatenate([[0], np.cumsum(np.bincount(tokens, minlength=len(values)))])

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        size = min(len(a), len(b))
        differ = a[:size] != b[:size]
        return int(differ.argmax()) if differ.any() else size

    def _overlap(self, tokens: np.ndarray) -> np.ndarray:
        """How many of the n-grams each set of the tree holds."""
        starts, counts = self._edges[tokens], self._edges[tokens + 1] - self._edges[tokens]
        places = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        return np.bincount(self._holders[places], minlength=len(self.sets))

    def links(self, percent: int) -> list[tuple]:
        """Pairs of ids that connect all sets sharing ``percent`` of their union or more.

        Sets that are connected already are not compared again, so there are fewer links than sets.
        """
        group = np.arange(len(self.sets))
        found, nodes = [], [(0, len(self.sets), 0, np.zeros(len(self.sets), np.int64))]
        while nodes:
            start, end, depth, overlap = nodes.pop()
            if (group == group[start]).all():
                break
            common = int(self._shared[start + 1 : end].min()) if end - start > 1 else len(self.sets[start])
            sizes = self.sizes[start:end]
            overlap = overlap + self._overlap(self.sets[start][depth:common])
            # an overlap of n is enough for sizes a and b if (100 + percent) * n >= percent * (a + b)
            ahead = sizes.max() - common
            open_ = (100 + percent) * np.minimum(overlap + ahead, self.sizes) >= percent * (self.sizes + np.maximum(sizes.min(), common))
            open_ &= 100 * sizes.max() - (100 + percent) * (common - overlap) >= percent * self.sizes
            open_[:start] = False  # compared with all of these when the walk passed them
            if (group[start:end] == group[start]).all():
                open_ &= group != group[start]
            if not open_.any():
                continue
            if common == sizes[0]:
                linked = np.flatnonzero(open_ & ((100 + percent) * overlap >= percent * (sizes[0] + self.sizes)))
                groups, first = np.unique(group[linked], return_index=True)
                found += [(self.ids[start], self.ids[linked[i]]) for own, i in zip(groups, first, strict=True) if own != group[start]]
                group[np.isin(group, groups)] = group[start]
            if end - start > 1:
                cuts = [start, *(start + 1 + np.flatnonzero(self._shared[start + 1 : end] == common)), end]
                # a set that ends here has been compared; it needs no node below
                below = [(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1 or self.sizes[a] > common]
                nodes += [(int(a), int(b), common, overlap) for a, b in reversed(below)]
        return found


def _group_links(groups: DataFrame, classes, percent: int) -> DataFrame:
    """Links ``a``, ``b`` within each ``hub`` and ``part``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, keys, sets = None, [], []

        def links() -> pa.RecordBatch:
            pairs = PrefixTree(keys, sets, classes.value).links(percent) if len(keys) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            for hub, part, key, shingles in zip(*batch.columns, strict=True):
                group = hub.as_py(), part.as_py()
                if group != own:
                    yield links()
                    own, keys, sets = group, [], []
                keys.append(key.as_py())
                sets.append(np.frombuffer(shingles.as_buffer(), np.uint64))
        yield links()

    ordered = groups.select("hub", "part", "key", "shingles").repartition("hub", "part").sortWithinPartitions("hub", "part")
    return ordered.mapInArrow(compare, "a long, b long")


def _first_size(size: int, percent: int) -> int:
    """How many of its rarest n-grams a set looks for partners with.

    One more than may be missing in a partner would do.  The further ones make any two
    linked sets meet in ``_least_shared`` of them, which tells sets apart that only have
    a passage in common.
    """
    return size - -(-percent * size // 100) + 1 + size // SPARE


def _least_shared(size: Column, percent: int) -> Column:
    """How many of its first n-grams a set shares with any set that it is linked to.

    The partner may be smaller, down to ``percent`` of the size, and have fewer spare ones.
    """
    return 1 + F.floor(F.ceil(size * percent / 100) / SPARE)


def _with_hubs(rows: DataFrame) -> DataFrame:
    """The rows whose n-gram is in several sets, and as ``hub`` the smallest key of these.

    The n-grams in several sets are far too many to broadcast in a large corpus.  The hint
    keeps small tables to the same plan, so that trial runs show what a large one costs.
    """
    ends = rows.groupBy("shingle").agg(F.min("key").alias("hub"), F.max("key").alias("last")).filter("hub < last")
    return rows.join(settle(ends.select("shingle", "hub"), "shared-shingles").hint("merge"), "shingle")


def _small(table: DataFrame) -> DataFrame:
    """The stored table, broadcast in joins if it has few rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _groups(sketches: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``hub``, ``part`` and ``key``: groups of bounded size in which all sets that may be linked meet.

    All sets that share an n-gram join the group of the smallest key among them, so a
    cluster of near copies is a few groups and not one for each n-gram.
    """
    rows = sketches.select("key", F.explode("first").alias("shingle"))
    shared = settle(_with_hubs(rows).drop("hub").distinct(), "shared-rows")
    enough = shared.groupBy("key").agg(F.count("*").alias("n")).join(sizes, "key")
    able = settle(enough.filter(F.col("n") >= _least_shared(F.col("n_shingles"), percent)).select("key", "n_shingles"), "linkable-sets")
    members = settle(_with_hubs(shared.join(able, "key")).select("hub", "key", "n_shingles").distinct(), "group-members")
    parts = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / GROUP_SIZE).alias("parts"))
    own = F.pmod(F.xxhash64("key"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    return members.join(parts, "hub").select("hub", F.explode(pairs).alias("part"), "key")


def jaccard_components(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``.

    Two documents are linked when the word n-grams that they share are ``percent`` or more
    of those that either has.  A text of fewer words is one n-gram.  ``component_id`` is the
    smallest id reachable over links, the document's own included.

    Null, empty and blank texts have no n-grams and no links.  A row without id gets the
    component of an equal set that has one, else null.  Repeated rows land in one
    component.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("node"), F.col("text").cast("binary").alias("text"))
    classes = docs.sparkSession.sparkContext.broadcast(frequency_classes(texts, words))

    def key_of(shingles: np.ndarray) -> int | None:
        return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)) if len(shingles) else None

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
        first = [_in_order(own, classes.value)[: _first_size(len(own), percent)].view(np.int64) for own in sets]
        columns = [
            batch.column("node"),
            pa.array([len(own) for own in sets], pa.int64()),
            pa.array(map(key_of, sets), pa.int64()),
            pa.array(first, pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["node", "n_shingles", "key", "first"])

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
        return pa.RecordBatch.from_arrays([pa.array(map(key_of, sets), pa.int64()), pa.array([own.tobytes() for own in sets], pa.binary())], ["key", "shingles"])

    sketches = settle(map_texts(texts, sketch, "node long, n_shingles long, key long, first array<long>"), "shingle-sketches")
    least = settle(sketches.filter("key IS NOT NULL").groupBy("key").agg(F.min("node").alias("least"), F.first("n_shingles").alias("n_shingles")), "equal-sets")
    groups = settle(_groups(sketches.filter("key IS NOT NULL AND node IS NOT NULL"), least, percent), "jaccard-groups")
    wanted = settle(groups.select("key").distinct().join(least, "key").select(F.col("least").alias("node")), "linkable-documents")
    sets = map_texts(texts.join(_small(wanted), "node", "left_semi"), whole, "key long, shingles binary")
    found = connected_components(_group_links(sets.join(_small(groups), "key"), classes, percent))
    labels = least.join(found, least.key == found.node, "left").select("key", "least", F.coalesce("component", "key").alias("component"))
    labels = settle(labels, "jaccard-labels")
    smallest = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = settle(labels.join(smallest, "component").select("key", "component_id"), "jaccard-components")
    component = F.when(F.col("key").isNull(), F.col("node")).otherwise(F.col("component_id"))
    kind = docs.schema[id_column].dataType
    return sketches.join(labels, "key", "left").select(F.col("node").cast(kind).alias(id_column), "n_shingles", component.cast(kind).alias("component_id"))
