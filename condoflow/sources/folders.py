"""What lies in a folder: names, sizes and times of its files, without reading them."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, *parts: str) -> tuple[JavaObject, JavaObject]:
    """A path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(*parts)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """(arquivo, chegada, tamanho) of every file in ``folder``, those without a byte included.

    Spark's own file sources pass over empty files.  Names that start with a dot or an
    underscore are left out, as Spark does.
    """
    path, fs = hadoop_path(spark, folder)
    fs.mkdirs(path)
    listed, rows = fs.listStatusIterator(path), []
    while listed.hasNext():
        status = listed.next()
        name = status.getPath().getName()
        if status.isFile() and name[0] not in "._":
            rows.append((name, status.getModificationTime(), status.getLen()))
    files = spark.createDataFrame(rows, "arquivo string, ms long, tamanho long")
    return files.select("arquivo", F.timestamp_millis("ms").cast("timestamp_ntz").alias("chegada"), "tamanho")


def listing_session(spark: SparkSession) -> SparkSession:
    """A session for streams from folders, with the settings of ``spark``, which lists files in few tasks.

    For every micro-batch Spark looks up its files again, by default with a task for each.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    return own
