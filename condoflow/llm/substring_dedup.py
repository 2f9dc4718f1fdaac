"""Removal of long byte strings that occur more than once, wherever they start.

Equal strings are found through longest-previous-factor arrays: in suffix order, the
previous and next suffixes with smaller positions share the longest prefix with any
earlier text.  Sorting all suffixes of a corpus in one order is out of the question,
so they are first dealt out by content.  Every window of the given length picks its
smallest gram as its anchor.  Equal windows pick equal anchors, so only stretches of
text with a common anchor have to be sorted together, and stretches that are equal as
a whole are sorted once.  Where a common passage still brings very many different
stretches together, their windows are dealt out one by one, by a hash of all they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoflow.llm.texts import SpanHashes, buffer, map_texts
from condoflow.session import settle

MIN_BYTES = 400
#: Bytes of the grams among which a window picks its anchor, as a part of the window.
GRAM_PART = 3
#: Bytes of text whose suffixes are sorted at a time; a single group may be larger.
BLOCK_BYTES = 1 << 20
#: Different stretches with one anchor that are still sorted in one task.
GROUP_STRETCHES = 1000


def stretches(docs: DataFrame, length: int, id_column: str) -> DataFrame:
    """Every maximal run of windows with one anchor.

    ``start`` is the first window's place in the text, ``windows`` their number,
    ``content`` a hash of all bytes they cover.  ``several`` tells that the anchor
    occurs more than once in the run, so that the run may repeat itself.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, *columns = _stretches(*buffer(batch.column(2)), length)
        own = [column.take(pa.array(text)) for column in batch.columns[:2]]
        return pa.RecordBatch.from_arrays([*own, *map(pa.array, columns)], names)

    names = ["id", "text_hash", "start", "windows", "several", "anchor", "content"]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, text_hash long, start int, windows int, several boolean, anchor long, content long"
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    return map_texts(rows.filter(F.octet_length("text") >= length), run, schema)


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    gram = max(1, length // GRAM_PART)
    grams_in_window, windows = length - gram + 1, len(data) - length + 1
    hashes = SpanHashes(data)
    places = np.arange(len(data) - gram + 1)
    grams = hashes.of(places, places + gram)
    # The smallest gram of each window, leftmost first: its hash above, its place below.
    low = np.uint64((1 << max(len(data).bit_length(), 1)) - 1)
    least, width = (grams & ~low) | places.astype(np.uint64), 1
    while 2 * width <= grams_in_window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = grams_in_window - width
    least = np.minimum(least[:windows], least[rest : rest + windows]) & low

    long = np.diff(offsets) >= length
    inside = np.zeros(windows + 1, np.int64)
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - length + 1] -= 1
    start = np.flatnonzero(np.cumsum(inside[:-1]))
    anchor = grams[least[start].astype(np.int64)]
    place = least[start]
    apart = start[1:] != start[:-1] + 1
    first = np.flatnonzero(np.concatenate([[True], apart | (anchor[1:] != anchor[:-1])]))
    moved = np.concatenate([[False], place[1:] != place[:-1]])
    moved[first] = False
    several = np.add.reduceat(moved.astype(np.int64), first) > 0
    count = np.diff(np.append(first, len(start)))
    start, anchor = start[first], anchor[first]
    text = np.searchsorted(offsets, start, side="right") - 1
    content = hashes.of(start, start + count - 1 + length)
    return text, (start - offsets[text]).astype(np.int32), count.astype(np.int32), several, anchor.view(np.int64), content.view(np.int64)


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """For each place the rank of the ``length`` bytes from there on, by prefix doubling."""

    def ahead(values: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])

    ranks, known = data.astype(np.uint64), 1
    while known < length:
        step = min(known, length - known)
        # Eight bytes fit in a number as they are; longer prefixes are numbered in order.
        if 2 * known <= 8 and step == known:
            ranks = (ranks << np.uint64(8 * known)) | ahead(ranks, known)
        else:
            if known <= 8:
                ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
            pairs = (ranks << np.uint64(32)) | ahead(ranks, step)
            ranks = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
        known += step
    return ranks


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each entry the index of the nearest one before it with a smaller value, or -1."""
    nearest = np.arange(-1, len(values) - 1)
    active = np.flatnonzero(nearest >= 0)
    while len(active := active[(nearest[active] >= 0) & (values[nearest[active]] >= values[active])]):
        nearest[active] = nearest[nearest[active]]
    return nearest


def occurs_earlier(ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the prefix at each place has an equal one at a smaller place: its longest
    previous factor, found at the neighbours in suffix order, has the full length."""
    order = np.argsort(ranks, kind="stable")
    ranks, places = ranks[order], places[order]
    before = smaller_before(places)
    after = len(places) - 1 - smaller_before(places[::-1])[::-1]
    found = (before >= 0) & (ranks[before] == ranks)
    found |= (after < len(places)) & (ranks[np.minimum(after, len(places) - 1)] == ranks)
    result = np.zeros(len(order), bool)
    result[order] = found
    return result


def without_repeated_substrings(docs: DataFrame, length: int = MIN_BYTES, keep: str = "first", id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts elsewhere, in
    the same text or another.  With ``keep="first"`` the first occurrence stays, by id,
    text hash and place; with ``keep="none"`` all go.  A cut may fall inside a character,
    so ``kept`` is binary.  Null and shorter texts are kept whole (null as empty).  Rows
    equal in id and text are copies of each other; with ``keep="first"`` all of them stay.
    """
    if keep not in ("first", "none"):
        raise ValueError(f"keep must be 'first' or 'none', not {keep!r}")
    runs = settle(stretches(docs, length, id_column), "stretches")
    place = F.struct("id", "text_hash", "start")
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("n"),
        (F.max("several") | (F.min("content") != F.max("content"))).alias("differ"),
        F.max("several").alias("several"),
        F.min(place).alias("first"),
    )
    anchors = settle(anchors.filter("n > 1 or several").drop("n", "several"), "anchors")
    shared = settle(runs.drop("several").join(anchors, "anchor"), "shared-stretches")

    copies = shared.filter("differ").groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(place).alias("first"), F.first("windows").alias("windows")
    )
    bodies = settle(_bodies(docs, settle(copies, "different-stretches"), length, id_column), "stretch-bodies")
    repeated = _sorted_matches(bodies.filter("not crowded"), length, keep)
    repeated = settle(repeated.union(_window_matches(bodies.filter("crowded"), length, keep)), "repeated-stretches")
    alike = shared.filter("not differ").withColumn("cuts", F.array(_whole(length)))
    partly = shared.filter("differ").drop("first").join(repeated, ["anchor", "content"])
    other = place != F.col("first")
    if keep == "first":
        alike = alike.filter(other)
        whole = other
    else:
        whole = F.col("copies") > 1
    partly = partly.withColumn("cuts", F.when(whole, F.array(_whole(length))).otherwise(F.col("cuts")))
    cuts = alike.select("id", "text_hash", "start", "cuts").union(partly.select("id", "text_hash", "start", "cuts"))
    shifted = F.transform("cuts", lambda cut: F.struct((F.col("start") + cut.begin).alias("begin"), (F.col("start") + cut.end).alias("end")))
    cuts = cuts.select("id", "text_hash", F.explode(shifted).alias("cut")).groupBy("id", "text_hash").agg(F.collect_list("cut").alias("cuts"))
    texts = docs.select(F.col(id_column).alias("own_id"), F.xxhash64("text").alias("own_hash"), "text")
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_texts(texts.join(cuts, same, "left").select("own_id", "text", "cuts"), lambda batch: _cut(batch, id_column), schema)


def _whole(length: int) -> Column:
    return F.struct(F.lit(0).alias("begin"), (F.col("windows") - 1 + length).alias("end"))


def _bodies(docs: DataFrame, copies: DataFrame, length: int, id_column: str) -> DataFrame:
    """The bytes of the first copy of each stretch, and whether its anchor has too many for one task."""
    crowds = copies.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > GROUP_STRETCHES)
    copies = copies.join(crowds.select("anchor", F.lit(True).alias("crowded")), "anchor", "left")
    crowded = F.coalesce("crowded", F.lit(False)).alias("crowded")
    wanted = F.struct("anchor", "content", "copies", F.col("first.start").alias("start"), "windows", crowded)
    wanted = copies.groupBy("first.id", "first.text_hash").agg(F.collect_list(wanted).alias("wanted"))
    texts = docs.select(F.col(id_column).alias("own_id"), F.xxhash64("text").alias("own_hash"), F.col("text").cast("binary").alias("text"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    found = texts.join(wanted, same).select("id", "text_hash", "text", F.explode("wanted").alias("own"))
    body = F.substring(F.col("text"), F.col("own.start") + 1, F.col("own.windows") - 1 + length)
    found = found.select("own.crowded", "own.anchor", "id", "text_hash", "own.start", "own.content", "own.copies", body.alias("body"))
    return found.dropDuplicates(["anchor", "content"])


def _sorted_matches(bodies: DataFrame, length: int, keep: str) -> DataFrame:
    """Cuts in every stretch, found by sorting the suffixes of all that share an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            bodies = [body.as_py() for body in table["body"]]
            cuts = [
                [{"begin": int(a), "end": int(b)} for a, b in own] for own in repeated_spans(bodies, length, first_stays=keep == "first")
            ]
            yield from table.drop_columns(["body"]).append_column("cuts", pa.array(cuts, kind)).to_batches()

    kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
    rows = bodies.drop("crowded").repartition("anchor").sortWithinPartitions("anchor", "id", "text_hash", "start")
    schema = rows.withColumn("body", F.lit(None).cast("array<struct<begin:int,end:int>>")).withColumnRenamed("body", "cuts").schema
    return _matched(rows.mapInArrow(run, schema))


def _matched(stretches: DataFrame) -> DataFrame:
    first = F.struct("id", "text_hash", "start").alias("first")
    return stretches.select("anchor", "content", "copies", first, "cuts").filter("copies > 1 or size(cuts) > 0")


def _window_matches(bodies: DataFrame, length: int, keep: str) -> DataFrame:
    """The same cuts, found by counting equal windows: a row for each, however many share an anchor."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = buffer(batch.column(2))
        counts = np.diff(offsets) - length + 1
        own = np.repeat(np.arange(batch.num_rows), counts)
        offset = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin, hashes = offsets[own] + offset, SpanHashes(data)
        halves = [hashes.of(a, b).view(np.int64) for a, b in ((begin, begin + length // 2), (begin + length // 2, begin + length))]
        columns = [column.take(pa.array(own)) for column in batch.columns[:2]]
        return pa.RecordBatch.from_arrays([*columns, *map(pa.array, [offset.astype(np.int32), *halves])], names)

    names = ["place", "content", "offset", "head", "tail"]
    place = F.struct("id", "text_hash", "start")
    rows = bodies.select(place.alias("place"), "content", "body")
    kind = rows.schema["place"].dataType.simpleString()
    windows = settle(map_texts(rows, run, f"place {kind}, content long, offset int, head long, tail long", "body"), "crowded-windows")
    own = F.struct("place.id", "place.text_hash", (F.col("place.start") + F.col("offset")).alias("start"))
    repeated = windows.groupBy("head", "tail").agg(F.count("*").alias("n"), F.min(own).alias("earliest"))
    repeated = settle(repeated.filter("n > 1"), "repeated-windows")
    found = windows.join(repeated, ["head", "tail"])
    if keep == "first":
        found = found.filter(own != F.col("earliest"))
    cut = F.struct(F.col("offset").alias("begin"), (F.col("offset") + length).alias("end"))
    cuts = found.groupBy("place", "content").agg(F.collect_list(cut).alias("cuts")).withColumnRenamed("content", "own_content")
    same = (F.col("content") == F.col("own_content")) & place.eqNullSafe(F.col("place"))
    stretches = bodies.drop("body").join(cuts, same, "left")
    return _matched(stretches.withColumn("cuts", F.coalesce("cuts", F.array().cast("array<struct<begin:int,end:int>>"))))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, sorted by anchor, in blocks that never cut an anchor's rows apart."""
    waiting, held = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            waiting.append(part)
            held += part.column("body").nbytes
            if held < BLOCK_BYTES:
                continue
            table = pa.Table.from_batches(waiting)
            anchors = table["anchor"].to_numpy()
            cut = int(np.flatnonzero(anchors == anchors[-1])[0])
            if cut:
                yield table.slice(0, cut)
            waiting = table.slice(cut).to_batches()
            held = sum(x.column("body").nbytes for x in waiting)
    if waiting:
        yield pa.Table.from_batches(waiting)


def repeated_spans(texts: list[bytes], length: int, first_stays: bool = True) -> list[np.ndarray]:
    """In each text the spans covered by strings of ``length`` bytes that start earlier too,
    or, if the first occurrence does not stay, anywhere else."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    edges = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    number = np.repeat(np.arange(len(texts)), np.diff(edges))
    places = np.arange(len(data))
    places = places[places + length <= edges[number + 1]]
    ranks = prefix_ranks(data, length)[places]
    found = occurs_earlier(ranks, places)
    if not first_stays:
        found |= occurs_earlier(ranks, -places)
    places = places[found]
    if not len(places):
        return [np.zeros((0, 2), np.int64)] * len(texts)
    own = number[places]
    new = np.concatenate([[True], (own[1:] != own[:-1]) | (places[1:] > places[:-1] + length)])
    begins, ends = places[new], places[np.append(new[1:], True)] + length
    spans = np.stack([begins, ends], axis=1) - edges[own[new]][:, None]
    return np.split(spans, np.searchsorted(own[new], np.arange(1, len(texts))))


def _cut(batch: pa.RecordBatch, id_column: str) -> pa.RecordBatch:
    rows = []
    for text, cuts in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
        data = np.frombuffer(text.as_py() or b"", np.uint8)
        gone = np.zeros(len(data) + 1, np.int64)
        if cuts.is_valid:
            begins, ends = (cuts.values.field(k).to_numpy() for k in (0, 1))
            np.add.at(gone, begins, 1)
            np.add.at(gone, ends, -1)
        gone = np.cumsum(gone[:-1]) > 0
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, "n_bytes", "n_removed", "n_spans", "kept"])
