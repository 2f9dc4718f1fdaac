"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as a stored table, and
returns those it keeps; the last returns where every piece of them goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from condoflow.llm import decontamination, line_dedup, packing, simhash, toxicity
from condoflow.session import settle


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model learned from the toxicity labels calls toxic."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of three lines or more that an earlier document or line has already."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; every result is stored before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name)
    return docs
