"""CSV folders: inferred scans, per-file lineage and the positional stream source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from condoflow.functions.lineage import decoded_file_name
from condoflow.model import TRANSACOES, Entity
from condoflow.operators.conform import conform_records
from condoflow.sources import inbox
from condoflow.sources.folders import folder_files, listing_session


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with their headers, types inferred from the values, and add ``arquivo``.

    Files may order their columns differently or lack some.  Files with the same header
    are read together, bound by its names; a column then gets the type that holds its
    values in all files: itself, the wider of two number types, else text as written.

    Inference costs an extra pass over the data; loads use ``condoflow.plans.ingest``
    instead, which converts by declared type.
    """
    starts = spark.read.option("lineSep", "\n").text(path).where(F.col("_metadata.file_block_start") == 0)
    starts = starts.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("_id"))
    headers = starts.groupBy("file").agg(F.regexp_replace(F.min_by("value", "_id"), "\r\\z", "").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list(F.url_decode(F.regexp_replace("file", r"\+", "%2B")))).alias("files"))
    found = [(row.files, spark.read.csv(row.files, header=True, inferSchema=True).schema) for row in groups.orderBy("header").collect()]
    types: dict[str, T.DataType] = {}
    for _, schema in found:
        for column in schema:
            types[column.name] = _common_type(types.get(column.name, column.dataType), column.dataType)
    parts = []
    for files, schema in found:
        read_as = T.StructType([T.StructField(c.name, types[c.name]) for c in schema])
        parts.append(tag_source_file(spark.read.csv(files, header=True, schema=read_as)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    widening = [T.IntegerType(), T.LongType(), T.DoubleType()]
    if a == b:
        return a
    return widening[max(widening.index(a), widening.index(b))] if a in widening and b in widening else T.StringType()


def tag_source_file(df: DataFrame) -> DataFrame:
    """Add ``arquivo``, the base name of each row's file (from a file scan)."""
    return df.withColumn("arquivo", decoded_file_name())


def lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file in ``folder``: base name and lines after the header (split at LF).

    A file without a byte has no line, but a row.
    """
    lines = tag_source_file(spark.read.option("lineSep", "\n").text(folder))
    counts = lines.groupBy("arquivo").agg((F.count(F.lit(1)) - 1).cast("bigint").alias("linhas"))
    files = folder_files(spark, folder).select("arquivo")
    return files.join(counts, "arquivo", "left").select("arquivo", F.coalesce("linhas", F.lit(0).cast("bigint")).alias("linhas"))


def csv_file_stream(spark: SparkSession, folder: str, glob: str, max_files_per_trigger: int) -> DataFrame:
    """New files of ``folder`` whose names match ``glob``, one row per file."""
    return (
        listing_session(spark)
        .readStream.format("text")
        .option("wholetext", True)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
        .select(decoded_file_name().alias("arquivo"), F.col("value").alias("conteudo"))
    )


def positional_records(files: DataFrame, ent: Entity = TRANSACOES) -> DataFrame:
    """Data lines bound by position to ``ent``'s file columns, whatever the header says."""
    records = inbox.data_lines(inbox.with_lines(files), "arquivo")
    return conform_records(records, ent, by="position").select("arquivo", *ent.columns)


def transaction_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 10) -> DataFrame:
    """Transaction files arriving in ``folder`` (``*transacoes*.csv``), one row per record."""
    return positional_records(csv_file_stream(spark, folder, "*transacoes*.csv", max_files_per_trigger))
