"""Hard negatives: rows of another label that score close to an anchor's positives, not above them.

The largest inner products are found as the nearest points.  A further coordinate
lifts all rows of a tree to one norm, where a larger product is a smaller distance, so
a cover tree can hold them.  A node's covering radius bounds every product below it:
nodes outside a query's window are skipped, the others opened from the highest bound
down, and the rows of each leaf are scored exactly.  Every task holds a few trees and
lets all queries pass by in blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from condoflow.session import settle

#: Components are multiplied by this and rounded down, which makes scores whole numbers.
SCALE = 256
#: Rows chosen by hash to bring rows near each other into the same tree, whatever the size of the table.
PIVOTS = 256
TREE_ROWS, GROUP_TREES, QUERY_ROWS = 8192, 16, 1024
#: By how much the covering radius shrinks from level to level, and rows that are not split further.
SHRINK, LEAF_ROWS = 1.1, 64
_BLOCK = "kind int, payload binary"


@dataclass
class CoverTree:
    """Rows in tree order; a node covers the rows ``start`` to ``end`` within ``radius`` of its centre."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    norm: float
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    children: list[np.ndarray]


def build_tree(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> CoverTree:
    squares = (rows.astype(float) ** 2).sum(axis=1)
    norm = float(np.sqrt(squares.max(initial=0)))
    lifted = np.column_stack([rows, np.sqrt(np.maximum(norm * norm - squares, 0))])
    order, nodes, children = [], [], []

    def add(members: np.ndarray, centre: int, distance: np.ndarray) -> int:
        own, start = len(nodes), sum(map(len, order))
        nodes.append((centre, distance.max(), start, start + len(members)))
        children.append(np.zeros(0, np.int64))
        parts = _cover(lifted, members, centre, distance) if len(members) > LEAF_ROWS else []
        if parts:
            children[own] = np.array([add(*part) for part in parts])
        else:
            order.append(members)
        return own

    everything = np.arange(len(ids))
    add(everything, 0, _distances(lifted, everything, 0))
    places = np.concatenate(order)
    centre, radius, start, end = map(np.array, zip(*nodes, strict=True))
    exact = np.float32 if norm * norm < 1 << 24 else np.float64
    return CoverTree(ids[places], labels[places], rows[places].astype(exact), norm, rows[centre].astype(exact), radius, start, end, children)


def _distances(lifted: np.ndarray, members: np.ndarray, centre: int) -> np.ndarray:
    return np.sqrt(((lifted[members] - lifted[centre]) ** 2).sum(axis=1))


def _cover(lifted: np.ndarray, members: np.ndarray, centre: int, distance: np.ndarray) -> list[tuple[np.ndarray, int, np.ndarray]]:
    """Members dealt to centres of the next level, each within its radius; none if that hardly groups them."""
    radius = distance.max() / SHRINK
    centres, nearest, distance = [centre], np.zeros(len(members), np.int64), distance.copy()
    while distance.max() > radius:
        if 8 * len(centres) > len(members):
            return []
        centres.append(int(members[distance.argmax()]))
        other = _distances(lifted, members, centres[-1])
        closer = other < distance
        nearest[closer], distance[closer] = len(centres) - 1, other[closer]
    own = [np.flatnonzero(nearest == number) for number in range(len(centres))]
    return [(members[part], chosen, distance[part]) for part, chosen in zip(own, centres, strict=True) if len(part)] if radius > 0 else []


class BestMatches:
    """The best ``size`` matches so far of each query of a block, sorted by query, score and id."""

    def __init__(self, queries: dict[str, np.ndarray], size: int):
        self.size, self.least = size, queries["low"].copy()
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(pair) for pair in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        query, score, ids = query[new], score[new], ids[new]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.score, self.id = (column[rank < self.size] for column in (query, score, ids))
        last = rank == self.size - 1
        self.least[query[last]] = score[last]


def search_tree(tree: CoverTree, queries: dict[str, np.ndarray], same_label: bool, best: BestMatches) -> None:
    """Add to ``best`` what the tree holds inside the queries' windows of scores."""
    rows, low, high = queries["rows"], queries["low"], queries["high"]
    norms = np.sqrt((rows.astype(float) ** 2).sum(axis=1))

    def bounds(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        product = np.einsum("ij,ij->i", rows[query].astype(float), tree.centre[node])
        both, radius = norms[query] ** 2 + tree.norm**2, tree.radius[node]
        apart = np.sqrt(np.maximum(both - 2 * product, 0))
        most = np.minimum((both - np.maximum(apart - radius, 0) ** 2) / 2, product + norms[query] * radius)
        least = np.maximum((both - (apart + radius) ** 2) / 2, product - norms[query] * radius)
        return most + 1, least - 1  # a whole point for rounding

    query, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    leaves = []
    while len(query):
        most, least = bounds(query, node)
        open_ = (most >= best.least[query]) & (least <= high[query])
        query, node, most = query[open_], node[open_], most[open_]
        sizes = np.array([len(own) for own in tree.children])[node]
        leaves.append((query[sizes == 0], node[sizes == 0], most[sizes == 0]))
        below = [tree.children[own] for own in node[sizes > 0]]
        query, node = np.repeat(query[sizes > 0], sizes[sizes > 0]), np.concatenate([np.zeros(0, np.int64), *below])
    query, node, most = (np.concatenate(column) for column in zip(*leaves, strict=True))
    order = np.lexsort((-most, query))
    query, node, most = query[order], node[order], most[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    first, width = 0, 1
    while first <= rank.max(initial=-1):
        turn = np.flatnonzero((rank >= first) & (rank < first + width) & (most >= best.least[query]))
        turn = turn[np.argsort(node[turn], kind="stable")]
        found = []
        for visits in np.split(turn, np.flatnonzero(np.diff(node[turn])) + 1) if len(turn) else []:
            asked, leaf = query[visits], node[visits[0]]
            inside = slice(tree.start[leaf], tree.end[leaf])
            scores = rows[asked] @ tree.rows[inside].T
            fits = (scores >= best.least[asked, None]) & (scores <= high[asked, None])
            fits &= (queries["label"][asked, None] == tree.labels[None, inside]) == same_label
            fits &= queries["id"][asked, None] != tree.ids[None, inside]
            i, j = np.nonzero(fits)
            found.append((asked[i], scores[i, j].astype(float), tree.ids[inside][j]))
        if found:
            best.add(*(np.concatenate(column) for column in zip(*found, strict=True)))
        first, width = first + width, 2 * width


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    """The lists as scaled whole numbers, one row each; shorter lists end in zeros."""
    lengths = column.value_lengths().to_numpy()
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = values
    if (rows**2).sum(axis=1).max(initial=0) >= 1 << 53:
        raise ValueError("vectors are too long for exact scores")
    return rows


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of ``size`` rows."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        while sum(own.num_rows for own in waiting) >= size:
            table = pa.Table.from_batches(waiting)
            yield table.slice(0, size)
            waiting = table.slice(size).to_batches()
    if sum(own.num_rows for own in waiting):
        yield pa.Table.from_batches(waiting)


def plant_trees(rows: DataFrame, width: int) -> DataFrame:
    """Cover trees of at most ``TREE_ROWS`` rows (``id``, ``label``, ``vector``), a row each."""
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()
    pivots = _numbers(chosen.column(0).combine_chunks(), width) if chosen.num_rows else np.zeros((1, width))
    half = (pivots**2).sum(axis=1) / 2

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = (_numbers(batch.column("vector"), width) @ pivots.T - half).argmax(axis=1)
            yield batch.append_column("cell", pa.array(cell))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches, TREE_ROWS):
            ids, labels = (table.column(name).to_numpy() for name in ("id", "label"))
            tree = build_tree(ids, labels, _numbers(table.column("vector").combine_chunks(), width))
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([pickle.dumps(tree)], pa.binary())], ["kind", "payload"])

    schema = "id long, label long, vector array<float>, cell long"
    parts = -(-rows.count() // (4 * TREE_ROWS)) or 1
    near = rows.mapInArrow(place, schema).repartitionByRange(parts, "cell", "id").sortWithinPartitions("cell", "id")
    return settle(near.mapInArrow(build, _BLOCK), "cover-trees")


def best_matches(trees: DataFrame, queries: DataFrame, width: int, same_label: bool, size: int) -> DataFrame:
    """The best ``size`` rows in the trees for each query, all if fewer: ``match_id`` and ``score``, by ``rank``.

    A query has ``id``, ``label``, ``vector``, the window ``low`` to ``high`` of its scores and a
    unique ``key``.  It never matches its own id.
    """
    count = trees.count()
    groups = max(1, -(-count // GROUP_TREES), min(count, trees.sparkSession.sparkContext.defaultParallelism))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches, QUERY_ROWS):
            block = {name: table.column(name).to_numpy() for name in ("id", "label", "low", "high")}
            block |= {"rows": _numbers(table.column("vector").combine_chunks(), width), "key": table.column("key").to_pylist()}
            block["rows"] = block["rows"].astype(np.float32 if (block["rows"] ** 2).sum(axis=1).max() < 1 << 24 else float)
            yield pa.RecordBatch.from_arrays([pa.array([1], pa.int32()), pa.array([pickle.dumps(block)], pa.binary())], ["kind", "payload"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown, group = [], None
        for batch in batches:
            for own, kind, payload in zip(*batch.columns, strict=True):
                if own.as_py() != group:
                    grown, group = [], own.as_py()
                block = pickle.loads(payload.as_buffer())
                if kind.as_py() == 0:
                    grown.append(block)
                    continue
                best = BestMatches(block, size)
                for tree in grown:
                    search_tree(tree, block, same_label, best)
                keys = pa.array([block["key"][i] for i in best.query], kind_of_key)
                yield pa.RecordBatch.from_arrays([keys, pa.array(best.id), pa.array(best.score.astype(np.int64))], ["key", "match_id", "score"])

    kind_of_key = pa.struct([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
    everywhere = queries.mapInArrow(pack, _BLOCK).select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "kind", "payload")
    spread = trees.select((F.monotonically_increasing_id() % groups).cast("int").alias("group"), "kind", "payload")
    gathered = spread.union(everywhere).repartition("group").sortWithinPartitions("group", "kind")
    found = gathered.mapInArrow(search, "key struct<anchor_id:long,positive_id:long,positive_score:long>, match_id long, score long")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "match_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives`` of its label, the best ``negatives`` of other labels.

    Both tables have ``id``, ``label`` and ``vector``.  A negative's score lies between
    ``least`` and ``most`` hundredths of the positive's.  Scores are inner products of the
    scaled and rounded vectors; the smaller id comes first among equal ones.

    Rows take no part if their id, label, vector or any component is null or not finite.
    Shorter vectors end in zeros.  A repeated row counts once.  Anchors without a positive,
    or with negative scores only, have no rows, and neither have empty tables.  Products
    of 2^53 or more raise an error.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        df = df.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<float>"))
        return df.dropna().filter(finite)

    rows = usable(vectors)
    asked = settle(usable(anchors).distinct(), "anchors")
    width = rows.select("vector").union(asked.select("vector")).agg(F.max(F.size("vector"))).first()[0] or 1
    trees = plant_trees(rows, width)
    nothing = F.lit(None).cast("long")
    everything = asked.select("*", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.struct(F.col("id").alias("anchor_id"), nothing.alias("positive_id"), nothing.alias("positive_score")).alias("key"))
    near = best_matches(trees, everything, width, True, positives)
    near = near.select("key.anchor_id", F.col("match_id").alias("positive_id"), F.col("score").alias("positive_score")).filter("positive_score >= 0")
    near = settle(near, "positives")
    score = F.col("positive_score")
    windows = near.join(asked, near.anchor_id == asked.id).select(
        *asked.columns, F.ceil(score * least / 100).cast("double").alias("low"), F.floor(score * most / 100).cast("double").alias("high"), F.struct(*near.columns).alias("key")
    )
    found = best_matches(trees, windows, width, False, negatives)
    return found.select("key.anchor_id", "key.positive_id", "rank", F.col("match_id").alias("negative_id"), "key.positive_score", F.col("score").alias("negative_score"))
