"""Session helpers: the shared work folder, checkpoints and a default session.

Intermediate tables, stream checkpoints and checkpointed DataFrames go under the
folder the cluster names in ``spark.checkpoint.dir``.  Only when the setting is
absent does a job use a folder of its warehouse, or on a laptop a private one.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"

#: Keys and amounts take much less room so than with Spark's default.
COMPRESSION = "zstd"

_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Enough for tasks of 64 MB, Spark's advisory size, in a shuffle of 64 GB.
MANY_PARTITIONS = 1000


# The work folder of each running application that has no setting for it.
_chosen: dict[str, str] = {}


def work_root(spark: SparkSession, default: str | None = None) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Without the setting it is ``default``, the first one given, such as a folder of the
    warehouse.  A private folder is made only for a local master: on a cluster the
    executors would each write to a disk of their own.
    """
    context = spark.sparkContext
    root = spark.conf.get(_CONF, None) or context.getConf().get(_CONF, None) or _chosen.get(context.applicationId) or default
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError(f"set {_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="condoflow-")
    _chosen.setdefault(context.applicationId, root)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the work root for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows then starts from stored files: a lost executor costs no
    recomputation, and adaptive joins can split the partitions of hot keys, which they
    do not do beside a side that was just aggregated by the join key.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def data_sized_tasks(spark: SparkSession) -> Iterator[None]:
    """Let the shuffles run within take more tasks for more data, instead of larger ones.

    They start with many partitions, of which adaptive execution joins the small ones.  So
    the memory of a task does not grow with the tables.  A caller's own setting stays.
    """
    if spark.conf.get(_FIRST_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(_FIRST_PARTITIONS, str(MANY_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.unset(_FIRST_PARTITIONS)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    work_root(spark)


def build_session(app_name: str = "condoflow", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from measured sizes, splits skewed join
    partitions and coalesces small shuffle partitions.  ANSI mode stays on; the
    converters use ``try_`` functions so bad input becomes null, not an error.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
