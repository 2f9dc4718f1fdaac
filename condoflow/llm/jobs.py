"""The operators over the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condoflow.llm import decontamination, line_dedup, packing, repetition, simhash, substring_dedup, token_counts, toxicity, training_order, warc
from condoflow.llm.filter_audit import filter_interactions
from condoflow.llm.hard_negatives import hard_negatives
from condoflow.llm.jaccard_join import jaccard_components
from condoflow.session import new_run_dir

ORDER_KEY = 2024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in training order; slot, file, place and checksum of each sequence."""
    target = new_run_dir(spark, "training-order")
    training_order.write_training_order(_table(spark, folder, "documents"), target, ORDER_KEY)
    sequences = training_order.read_training_order(spark, target)
    return sequences.select("slot", "path", "position", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read them back; one row per page."""
    pages = _table(spark, folder, "pages")
    target = new_run_dir(spark, "archive")
    warc.write_warc(pages, target)
    records = warc.read_warc(spark, target)

    def page(column: str):
        return F.nullif(F.regexp_extract(column, "<urn:page:(.*)>", 1), F.lit("")).cast(pages.schema["page_id"].dataType)

    stored = F.when(F.col("record_type") == "response", F.sha2("payload", 256))
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(stored, F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of passages of three lines or more."""
    return line_dedup.without_repeated_lines(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        decontamination.item_digest(F.col("items")).alias("items_sha256"),
        (F.size("places") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the ids is held out of training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(~toxicity.in_fold("doc_id")))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", toxicity.in_fold("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether they exceed 4096 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without any string of 400 bytes found elsewhere too."""
    kept = substring_dedup.without_repeated_substrings(_table(spark, folder, "documents"), keep="none")
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of each document."""
    return repetition.quality_rules(_table(spark, folder, "documents"))


def overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word sequences."""
    return jaccard_components(_table(spark, folder, "documents"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh carries a label that is one off."""
    own = F.col("vec_id")
    label = F.when(own % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select(own.alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(vectors, vectors.filter("id % 100 = 0"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
