"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Candidates come from the generalised pigeonhole principle.  The 64 bits are dealt
into parts, correlated bits together, and each part gets a radius of its own.  If
the radii plus one add up to the largest distance plus one, two fingerprints that
are close overall are within the radius in at least one part.  Parts and radii are
those with the least expected work, by bit statistics over all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoflow.llm.components import connected_components
from condoflow.llm.texts import map_texts
from condoflow.session import settle

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Cost of sending one probe through a shuffle, in comparisons of two fingerprints.
PROBE_COST = 100
#: Rows of the probe table handled at a time, and comparisons made at a time.
BLOCK_ROWS, BLOCK_PAIRS = 200_000, 2_000_000
#: Probes with one key that a task compares; larger groups are split and their slices paired.
GROUP_ROWS = 100_000


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_column: str = "doc_id") -> DataFrame:
    """Id and 64-bit ``fingerprint`` (signed) of each row; texts without words have 0."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests, counts = [], []
        for text in batch.column(1):
            hashes = shingle_digests(text.as_py() or b"", words)
            counts.append(len(hashes))
            digests += hashes
        hashes = np.frombuffer(b"".join(digests), ">u8").astype(np.uint64)
        result = pa.array(_majorities(hashes, np.array(counts)).view(np.int64))
        return pa.RecordBatch.from_arrays([batch.column(0), result], [id_column, "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(id_column, F.col("text").cast("binary").alias("text"))
    return map_texts(texts, run, f"`{id_column}` {kind}, fingerprint long")


def shingle_digests(text: bytes, size: int) -> list[bytes]:
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_digest(joined, SEED)]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_digest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]


def _majorities(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of hashes the bits set in more than half of them."""
    result = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return result
    starts = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
    for bit in range(BITS):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts)
        result[filled] |= (2 * ones > counts[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return result


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have both bits set, for each pair of bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy())
            ones = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (ones.T @ ones).astype(np.int64)
            total += len(values)
        cells = np.append(both.ravel(), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in sums.collect():
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def plan_parts(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bits and radius of each part, for the least expected probes and comparisons."""
    share = both / max(total, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    differ = 2 * ones * (1 - ones)
    best = None
    for count in range(1, distance + 2):
        parts = _group_bits(related, count)
        costs = [[0.0, *_costs(total, differ[part], distance)] for part in parts]
        # least[k]: cheapest way for the parts so far to spend k, a radius r costing r + 1
        least = {0: (0.0, [])}
        for cost in costs:
            least = {
                spent: min((least[spent - own][0] + cost[own], [*least[spent - own][1], own - 1]) for own in range(spent + 1) if spent - own in least)
                for spent in range(distance + 2)
            }
        work, radii = least[distance + 1]
        if best is None or work < best[0]:
            best = work, [(part, radius) for part, radius in zip(parts, radii, strict=True) if radius >= 0]
    return best[1]


def _group_bits(related: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits into ``count`` parts of equal size, each time adding the most related bit."""
    free, parts = set(range(BITS)), []
    for k in range(count):
        size = (BITS * (k + 1)) // count - (BITS * k) // count
        part = [min(free)]
        free.discard(part[0])
        while len(part) < size:
            nearest = max(sorted(free), key=lambda bit: related[bit, part].sum())
            part.append(nearest)
            free.discard(nearest)
        parts.append(sorted(part))
    return parts


def _costs(total: int, differ: np.ndarray, distance: int) -> list[float]:
    """Expected work in a part for each radius: probes sent and fingerprints compared."""
    chance = np.zeros(distance + 1)
    chance[0] = 1.0
    for p in differ:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    probes = np.cumsum([comb(len(differ), r) for r in range(distance + 1)])
    return list(PROBE_COST * total * probes + float(total) ** 2 * np.cumsum(chance))


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``distance`` bits apart.

    Not every close pair is listed: where many are close to each other, each is linked
    to one of them, so the rows grow with the fingerprints and not with their pairs.
    """
    parts = plan_parts(*bit_statistics(prints), distance)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                values = batch.column(0)[start : start + 1000].to_numpy().view(np.uint64)
                for number, (bits, radius) in enumerate(parts):
                    yield from _probes(values, number, bits, radius)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, key, value, stored in _whole_groups(batches):
            a, b = _close_pairs(_group_numbers(part, key), value, stored, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    probes = prints.select("fingerprint").mapInArrow(probe, "part int, key long, fingerprint long, stored boolean")
    grouped = _sliced(probes, len(parts)).repartition("part", "key").sortWithinPartitions("part", "key")
    return grouped.mapInArrow(link, "a long, b long")


def _sliced(probes: DataFrame, parts: int) -> DataFrame:
    """``probes`` with the groups of more than ``GROUP_ROWS`` in slices, each pair of slices a ``part`` of its own."""
    sizes = probes.groupBy("part", "key").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("slices")).filter("slices > 1")
    sizes = settle(sizes, "large-groups")
    if sizes.isEmpty():
        return probes
    count = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), count).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), count - 1), lambda other: F.least(own, other) * count + F.greatest(own, other))
    rows = probes.join(sizes, ["part", "key"], "left").withColumn("pair", F.explode(pairs))
    return rows.select((F.col("part") + parts * F.col("pair")).cast("int").alias("part"), "key", "fingerprint", "stored")


def _probes(values: np.ndarray, number: int, bits: list[int], radius: int) -> Iterator[pa.RecordBatch]:
    mask = np.uint64(sum(1 << bit for bit in bits))
    flips = [sum(1 << bit for bit in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)]
    flips = np.array(flips, np.uint64)
    keys = ((values & mask)[:, None] ^ flips[None, :]).ravel()
    stored = np.tile(flips == 0, len(values))
    columns = [np.full(len(keys), number, np.int32), keys.view(np.int64), np.repeat(values, len(flips)).view(np.int64), stored]
    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "key", "fingerprint", "stored"])


def _group_numbers(part: np.ndarray, key: np.ndarray) -> np.ndarray:
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (part[1:] != part[:-1])
    return np.cumsum(new) - 1


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The sorted rows in blocks that never cut a group."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            columns = [np.concatenate(column) for column in zip(*waiting, strict=True)]
            groups = _group_numbers(columns[0], columns[1])
            cut = int(np.searchsorted(groups, groups[-1]))
            if cut:
                yield [column[:cut] for column in columns]
            waiting, rows = [[column[cut:] for column in columns]], len(groups) - cut
    if rows:
        yield [np.concatenate(column) for column in zip(*waiting, strict=True)]


def _close_pairs(group: np.ndarray, value: np.ndarray, stored: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare every probe with the stored fingerprints of its group; links that connect the close ones."""
    value = value.view(np.uint64)
    members = value[stored]
    edges = np.searchsorted(group[stored], np.arange(group[-1] + 2))
    counts = np.diff(edges)[group]
    probes = np.flatnonzero(counts > stored)
    first = edges[group[probes]]
    counts = counts[probes]
    sums = np.concatenate([[0], np.cumsum(counts)])
    a = b = np.zeros(0, np.uint64)
    start = 0
    while start < len(probes):
        end = max(start + 1, int(np.searchsorted(sums, sums[start] + BLOCK_PAIRS, side="right")) - 1)
        own = np.repeat(np.arange(start, end), counts[start:end])
        places = np.arange(sums[start], sums[end]) - sums[own] + first[own]
        left, right = value[probes[own]], members[places]
        close = (left < right) & (np.bitwise_count(left ^ right) <= distance)
        a, b = spanning_links(np.concatenate([a, left[close]]), np.concatenate([b, right[close]]))
        start = end
    return a, b


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the links ``a``, ``b`` connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    moved = root != np.arange(len(nodes))
    return nodes[root[moved]], nodes[moved]


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits.
    ``component_id`` is the smallest id reachable over links, the document's own
    included; null ids are passed over (null if there is no other).  Null, empty and
    blank texts share fingerprint 0.  Repeated rows land in one component.
    """
    prints = settle(fingerprints(docs, words, id_column), "fingerprints")
    least = settle(prints.groupBy("fingerprint").agg(F.min(id_column).alias("least")), "fingerprint-ids")
    found = connected_components(fingerprint_links(least, distance))
    labelled = least.join(found, least.fingerprint == found.node, "left")
    labelled = settle(labelled.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")), "labels")
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = settle(labelled.join(smallest, "component").select("fingerprint", "component_id"), "components")
    return prints.join(by_print, "fingerprint").select(id_column, "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The first row of every group of near duplicates in ``docs``, with all its columns.

    Rows are told apart by a number of their own, so ids may be null or repeated.  All
    texts without words are one group.
    """
    columns = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    rows = settle(docs.select(F.monotonically_increasing_id().alias("row"), columns.alias("document")), "numbered-documents")
    groups = near_duplicates(rows.select("row", "document.text"), words, distance, id_column="row")
    return rows.join(groups.filter("row = component_id").select("row"), "row", "left_semi").select("document.*")
