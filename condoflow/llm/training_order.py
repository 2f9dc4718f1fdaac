"""Token sequences written in a random but repeatable training order.

Documents are tokenised and cut into sequences of equal size, which are numbered without
gaps.  A keyed Feistel network takes each number to the sequence's slot.  Each shard holds
a range of slots in order at a fixed stride, so training reads files from front to back
and can go on from any slot.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from condoflow.llm.byte_pairs import encode, load_encoding
from condoflow.llm.record_files import one_each, open_file, record_files, write_records
from condoflow.llm.texts import mix

SEQUENCE_TOKENS = 2048
#: Id after every document; it also fills the last sequence of a group.
END_ID = 50256
#: Size of a shard, and of the texts that are put in order together.
SHARD_BYTES = 64 << 20
ROUNDS = 4
#: How hard texts and ids are compressed on their way between tasks.
PACKING_LEVEL = 3
#: Ids take two bytes each, and a record ends in this character.
RECORD_END = "\n"


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of ``range(size)`` takes the numbers.

    A Feistel network permutes the next power of four.  Results beyond ``size`` go
    through it again until they fall inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key * ROUNDS % (1 << 64)))
    result = numbers.astype(np.uint64)
    outside = np.ones(len(result), bool)
    while outside.any():
        left, right = result[outside] >> shift, result[outside] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & mask)
        result[outside] = (left << shift) | right
        outside = result >= size
    return result.astype(np.int64)


def write_training_order(
    docs: DataFrame, folder: str, key: int, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, id_column: str = "doc_id"
) -> None:
    """Write the texts of ``docs`` to a new folder as shuffled sequences of ``size`` token ids.

    Texts are dealt into groups by a hash of id and text, and follow each other there in
    hash order with an end id between them.  The result depends on the rows, ``key`` and
    ``size`` alone, not on how Spark splits the input, so a repeated run can take over
    from any slot.  Null and empty texts give an end id alone.  Repeated rows are kept and
    lie next to each other before the shuffle.  ``tokenizer`` defaults to the byte-level
    vocabulary in ``TOKENIZER_DIR`` and must have less than 65536 ids.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = [F.col(id_column), F.col("text")]
    groups = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES) or 1
    group = F.pmod(F.xxhash64(*own), F.lit(groups)).cast("int").alias("group")
    texts = docs.select(group, F.xxhash64(*own).alias("place"), F.hash(*own).alias("tie"), "text")
    firsts = _first_numbers(texts, groups, path, size)
    total, width = int(firsts[-1]), max(1, SHARD_BYTES // (2 * size + 1))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=PACKING_LEVEL)
        for batch in batches:
            packed = pa.array([packer.compress((text.as_py() or "").encode()) for text in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], packed], ["group", "place", "tie", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, unpacker = load_encoding(path), zstandard.ZstdDecompressor()
        number, end, held = 0, 0, np.zeros(0, "<u2")
        for batch in batches:
            if not end and batch.num_rows:
                number, end = firsts[batch.column(0)[0].as_py() :][:2].tolist()
            for start in range(0, batch.num_rows, 500):
                parts = [held]
                for text in batch.column(1)[start : start + 500]:
                    parts += [encode(encoding, unpacker.decompress(text.as_py()).decode()).astype("<u2"), np.array([END_ID], "<u2")]
                held = np.concatenate(parts)
                whole = len(held) // size
                yield place(held[: whole * size].reshape(whole, size), number)
                number, held = number + whole, held[whole * size :]
        if len(held):
            filler = np.full(size - len(held), END_ID, "<u2")
            yield place(np.concatenate([held, filler]).reshape(1, size), number)
            number += 1
        if number != end:
            raise ValueError("the documents changed while they were written")

    def place(sequences: np.ndarray, number: int) -> pa.RecordBatch:
        packer = zstandard.ZstdCompressor(level=PACKING_LEVEL)
        slots = permute(np.arange(number, number + len(sequences)), total, key)
        ids = pa.array([packer.compress(x.tobytes()) for x in sequences], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array((slots // width).astype(np.int32)), pa.array(slots), ids], ["shard", "slot", "ids"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                ids = [unpacker.decompress(x.as_py()) for x in batch.column(0)[start : start + 1000]]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    ordered = texts.mapInArrow(shorten, "group int, place long, tie int, text binary")
    ordered = ordered.repartitionById(groups, "group").sortWithinPartitions("place", "tie").select("group", "text")
    sequences = ordered.mapInArrow(cut, "shard int, slot long, ids binary")
    sequences = sequences.repartitionById(-(-total // width) or 1, "shard").sortWithinPartitions("slot")
    write_records(sequences.select("ids").mapInArrow(unpack, "ids binary"), "ids", folder, RECORD_END)


def _first_numbers(texts: DataFrame, groups: int, tokenizer: str, size: int) -> np.ndarray:
    """The number of each group's first sequence, and the number of all sequences at the end.

    Texts are tokenised here only to be counted, which costs time but no disk.  One number
    for every ``SHARD_BYTES`` of text comes to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            tokens = [len(encode(encoding, text.as_py())) + 1 for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.int64())], ["group", "tokens"])

    counted = texts.select("group", "text").mapInArrow(count, "group int, tokens long").groupBy("group").agg(F.sum("tokens").alias("tokens"))
    firsts = np.zeros(groups + 1, np.int64)
    for row in counted.collect():
        firsts[row.group + 1] = -(-row.tokens // size)
    return np.cumsum(firsts)


def shard_slots(spark: SparkSession, folder: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``path``, ``first_slot`` and ``sequences`` of each shard: one row per file, in training order."""
    files = record_files(spark, folder).withColumn("sequences", (F.col("length") / (2 * size + 1)).cast("long"))
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    before = Window.orderBy(number, "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("sequences").over(before), F.lit(0)).alias("first_slot"), "sequences")


def read_training_order(spark: SparkSession, folder: str, first_slot: int = 0, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``slot``, ``path``, ``position`` and ``ids`` (two bytes each) of the sequences from a slot on."""
    stride = 2 * size + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                skipped = max(first_slot - row["first_slot"], 0)
                with open_file(row["path"]) as file:
                    file.seek(skipped * stride)
                    for number in range(skipped, row["sequences"], 1000):
                        data = file.read(min(1000, row["sequences"] - number) * stride)
                        records = np.frombuffer(data, np.uint8).reshape(-1, stride)
                        if (records[:, -1] != ord(RECORD_END)).any():
                            raise ValueError(f"{row['path']}: no records of {size} ids")
                        places = np.arange(number, number + len(records))
                        ids = [record[:-1].tobytes() for record in records]
                        columns = [pa.array(row["first_slot"] + places), pa.array([row["path"]] * len(ids)), pa.array(places * stride)]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], ["slot", "path", "position", "ids"])

    shards = shard_slots(spark, folder, size).filter(F.col("first_slot") + F.col("sequences") > first_slot)
    return one_each(shards).mapInArrow(run, "slot long, path string, position long, ids binary")
