"""Binary record files: written by Spark's own commit protocol, read by byte range.

Spark has no writer for raw bytes, but its text writer copies a string's bytes as
they are and adds a separator.  Records therefore end in a byte of the caller's choice.
"""

from __future__ import annotations

import io

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUFFER_BYTES = 1 << 20


def write_records(records: DataFrame, column: str, folder: str, end: str) -> None:
    """Write the bytes of ``column``, each followed by the ASCII character ``end``, a file per partition."""
    lines = records.select(F.col(column).cast("string").alias("value"))
    lines.write.option("lineSep", end).option("compression", "none").text(folder)


def record_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of the files in a folder; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "length").filter("length > 0")


def one_each(rows: DataFrame) -> DataFrame:
    """A task for every row.  Rows that name parts of files are small but take long to work on."""
    return rows.repartition(max(rows.count(), 1))


def open_file(path: str) -> io.BufferedReader:
    """Open a file by its URI (a shared folder, HDFS or an object store) for reading at any place."""
    if path.startswith("file:"):
        path = "file:///" + path.removeprefix("file:").lstrip("/")
    system, name = fs.FileSystem.from_uri(path)
    return io.BufferedReader(system.open_input_file(name), BUFFER_BYTES)
