"""Best-fit packing of documents into training sequences of a fixed size.

Sequences are filled one by one with the largest piece left and the combination of
others that leaves the least slack.  A bitset holds the sums that the lengths at
hand can make.  Pieces of equal length are alike, so the plan needs only how many
there are of each length.  It stays as small for any number of documents, and every
piece finds its place from its length and its number among its equals.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from condoflow.llm.byte_pairs import encode, load_encoding
from condoflow.session import settle

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 0
#: Pieces of one length that are numbered together in one task.
GROUP_ROWS = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, keep_ids: bool = False, id_column: str = "doc_id") -> DataFrame:
    """Each text as token ids with an end id, cut from its end into pieces of ``size`` if longer.

    ``ids`` (little-endian, four bytes each) comes with ``keep_ids``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for place, text in enumerate(batch.column(1)):
                ids = np.append(encode(encoding, text.as_py()), END_ID).astype("<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    content = ids[start:end].tobytes()
                    rows.append((place, piece, start, end - start, zlib.crc32(content), content if keep_ids else b""))
            place, piece, start, length, crc, content = zip(*rows, strict=True) if rows else [()] * 6
            columns = [batch.column(0).take(pa.array(place, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
            columns += [pa.array(content, pa.binary())] * keep_ids
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_column, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(id_column, "text").mapInArrow(run, schema)


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Of the lengths at hand, how many of each to take to fill ``room`` as far as possible."""
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        usable, step = min(counts[length], room // length), 1
        while usable and not sums >> room & 1:
            step = min(step, usable)
            steps.append((length, step, sums))
            sums |= sums << (length * step) & mask
            usable -= step
            step *= 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, step, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + step
            total -= length * step
    return chosen


@dataclass
class Plan:
    """Where the pieces of each length go; rows are sorted by length and first number."""

    keys: np.ndarray  # length and number of the first piece that a row places
    first_sequence: np.ndarray
    offset: np.ndarray
    in_each: np.ndarray  # pieces of this length in each sequence of the row
    sequences: int

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self.keys, _key(length, number), side="right") - 1
        sequence, slot = np.divmod(_key(length, number) - self.keys[row], self.in_each[row])
        return self.first_sequence[row] + sequence, self.offset[row] + slot * length


def _key(length, number):
    return (length << 40) + number


def plan_sequences(counts: dict[int, int], size: int) -> Plan:
    """Pack pieces, given how many there are of each length, by minimum bin slack."""
    left, used, rows, sequence = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while left:
        largest = max(left)
        rest = left | {largest: left[largest] - 1}
        content = fullest_combination({k: n for k, n in rest.items() if n}, size - largest)
        content[largest] = content.get(largest, 0) + 1
        times = min(left[length] // n for length, n in content.items())
        offset = 0
        for length, n in content.items():
            rows.append((_key(length, used[length]), sequence, offset, n))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Plan(*table.T, sequences=sequence)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, keep_ids: bool = False, id_column: str = "doc_id") -> DataFrame:
    """One row per piece of a document with its ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is a byte-level vocabulary file that every executor can read; it
    defaults to the one in ``TOKENIZER_DIR``.  A null or empty text is one piece with
    the end id alone.  Repeated rows are packed one by one, null ids are kept, and
    other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = settle(token_pieces(docs, path, size, keep_ids, id_column), "pieces")
    groups = -(-pieces.count() // GROUP_ROWS) or 1
    group = F.pmod(F.xxhash64(id_column, "piece", "ids_crc32"), F.lit(groups)).cast("int")
    pieces = pieces.withColumn("group", group)
    sizes = settle(pieces.groupBy("length", "group").count(), "piece-lengths")
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(counts, size)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "group").orderBy(id_column, "start", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(order)).join(sizes, ["length", "group"])
    numbered = numbered.select(*pieces.drop("group").columns, (F.col("before") + F.col("number") - 1).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.places(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = numbered.drop("number").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)
