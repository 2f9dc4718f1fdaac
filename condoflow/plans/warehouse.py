"""Entity tables as Parquet folders under one root, plus a ledger of table events.

Layout under ``root``::

    <tabela>/_load_id=<id>/part-*.parquet   stored rows, one partition per load
    _ledger/_load_id=<id>/part-*.parquet    (tabela, seq, evento, ultimo_id)

Everything lives in storage, so tables outlive the session that made them and
any later session (or cluster) sees the same state; no metastore is needed.

* A load overwrites its own ``_load_id`` folder, so running the same load again
  replaces, never duplicates, also when it has no rows any more.
* The ledger keeps, per table, whether it exists and the last key issued.
  ``max(key)`` would hand out a deleted key again; the ledger never goes back
  except on an explicit reset (drop, recreate, truncate).
* Emptying a table is a static overwrite with no rows; the folder stays,
  only Spark's own overwrite removes the old files.

One writer per table is assumed, as with any Parquet table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from condoflow.session import COMPRESSION, work_root
from condoflow.model import ENTITIES, Entity, dependants, entity

LOAD_ID = "_load_id"
BOOKKEEPING = (("_arquivo", T.StringType()), ("_linha", T.IntegerType()))

_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("tabela", T.StringType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("evento", T.StringType(), False),
        T.StructField("ultimo_id", T.LongType(), True),
        T.StructField(LOAD_ID, T.StringType(), False),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("tabela", T.StringType(), False),
        T.StructField("existe", T.BooleanType(), False),
        T.StructField("linhas", T.LongType(), False),
        T.StructField("proximo_id", T.LongType(), True),
    ]
)


def stored_schema(ent: Entity) -> T.StructType:
    """Declared columns, then bookkeeping columns, then the load partition."""
    fields = list(ent.schema().fields)
    fields += [T.StructField(c, t, True) for c, t in BOOKKEEPING]
    fields.append(T.StructField(LOAD_ID, T.StringType(), True))
    return T.StructType(fields)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        work_root(spark, default=self.path("_checkpoints"))

    # ------------------------------------------------------------ paths and reads

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def load_path(self, name: str, load_id: str) -> str:
        """The folder of one load, its name escaped as partition folders are."""
        escaped = re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", load_id)
        return f"{self.path(name)}/{LOAD_ID}={escaped}"

    def read(self, name: str, exclude_load: str | None = None) -> DataFrame:
        """All stored rows of ``name`` (optionally leaving out one load)."""
        ent = entity(name)
        path = self.path(name)
        if not path_exists(self.spark, path):
            df = self.spark.createDataFrame([], stored_schema(ent))
        else:
            df = self.spark.read.schema(stored_schema(ent)).parquet(path)
        if exclude_load is not None:
            df = df.where(F.col(LOAD_ID) != F.lit(exclude_load))
        return df

    def load_rows(self, name: str, load_id: str) -> DataFrame:
        """The rows that one load stored in ``name``."""
        return self.read(name).where(F.col(LOAD_ID) == load_id)

    def table(self, name: str) -> DataFrame:
        """Public columns only: bookkeeping columns start with an underscore."""
        df = self.read(name)
        return df.select(*[c for c in df.columns if not c.startswith("_")])

    # ------------------------------------------------------------ ledger

    def _ledger(self) -> DataFrame:
        path = self.path("_ledger")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(path)

    def _state(self, exclude_load: str | None = None) -> dict[str, tuple[str, int | None, int]]:
        """Latest event per table: (evento, ultimo_id, seq).  One row per table."""
        led = self._ledger()
        if exclude_load is not None:
            led = led.where(F.col(LOAD_ID) != F.lit(exclude_load))
        rows = (
            led.groupBy("tabela")
            .agg(F.max_by(F.struct("evento", "ultimo_id", "seq"), "seq").alias("s"))
            .collect()
        )
        return {r["tabela"]: (r["s"]["evento"], r["s"]["ultimo_id"], r["s"]["seq"]) for r in rows}

    def _write_events(self, events: list[tuple[str, str, int | None]], load_id: str | None = None) -> None:
        load_id = load_id or f"ddl-{uuid.uuid4().hex}"
        state = self._state(exclude_load=load_id)
        seq = max([s for _, _, s in state.values()], default=0)
        rows = [(t, seq + i + 1, ev, last, load_id) for i, (t, ev, last) in enumerate(events)]
        (
            self.spark.createDataFrame(rows, _LEDGER_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_ID)
            .parquet(self.path("_ledger"))
        )

    def exists(self, name: str) -> bool:
        ev = self._state().get(name)
        return ev is not None and ev[0] != "drop"

    def last_issued(self, name: str, exclude_load: str | None = None) -> int:
        ev = self._state(exclude_load).get(name)
        return int(ev[1] or 0) if ev is not None and ev[0] != "drop" else 0

    def last_issued_all(self, exclude_load: str | None = None) -> dict[str, int]:
        state = self._state(exclude_load)
        return {
            n: (int(state[n][1] or 0) if n in state and state[n][0] != "drop" else 0) for n in ENTITIES
        }

    def record_last_issued(self, name: str, last_id: int, load_id: str | None = None) -> None:
        self._write_events([(name, "keys", int(last_id))], load_id)

    def record_many(self, last_ids: dict[str, int], load_id: str) -> None:
        self._write_events([(n, "keys", int(v)) for n, v in last_ids.items()], load_id)

    # ------------------------------------------------------------ lifecycle

    def _empty(self, name: str) -> None:
        ent = entity(name)
        (
            self.spark.createDataFrame([], stored_schema(ent))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(LOAD_ID)
            .parquet(self.path(name))
        )

    def create(self, names: list[str]) -> None:
        """Create the absent tables from their declarations; existing ones stay as they are."""
        ents = [entity(n) for n in names]  # an unknown name fails before anything changes
        new = [e.name for e in ents if not self.exists(e.name)]
        for n in new:
            self._empty(n)
        if new:
            self._write_events([(n, "create", 0) for n in new])

    def drop(self, names: list[str]) -> None:
        """Drop tables; missing or unknown names are tolerated.  Children keep their rows."""
        gone = [n for n in names if n in ENTITIES and self.exists(n)]
        for n in gone:
            self._empty(n)
        if gone:
            self._write_events([(n, "drop", None) for n in gone])

    def recreate(self, names: list[str]) -> None:
        """Drop, then create: the tables end empty with keys restarting at 1."""
        for n in names:
            entity(n)
        self.drop(names)
        self.create(names)

    def truncate(self, name: str, cascade: bool = True) -> None:
        """Empty ``name`` and, with cascade, everything that depends on it (children first)."""
        targets = dependants(name) if cascade else [entity(name)]
        for ent in targets:
            if self.exists(ent.name):
                self._empty(ent.name)
        self._write_events([(e.name, "truncate", 0) for e in targets if self.exists(e.name)])

    # ------------------------------------------------------------ writes

    def _conform(self, name: str, df: DataFrame, load_id: str) -> DataFrame:
        schema = stored_schema(entity(name))
        cols = []
        for f in schema.fields:
            if f.name == LOAD_ID:
                cols.append(F.lit(load_id).alias(LOAD_ID))
            elif f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def write_load(self, name: str, df: DataFrame, load_id: str) -> None:
        """Store ``df`` as load ``load_id`` of ``name``, replacing an earlier run of that load."""
        self._conform(name, df, load_id).drop(LOAD_ID).write.mode("overwrite").option(
            "compression", COMPRESSION
        ).parquet(self.load_path(name, load_id))

    def rewrite_loads(self, name: str, df: DataFrame, emptied: list[str]) -> None:
        """Replace the loads that ``df`` has rows of, by its ``_load_id``, and empty ``emptied``.

        Other loads stay as they are.  ``df`` must not read this table lazily.
        """
        # Few files per load, and a large load is still written by many tasks.
        (
            df.select(*stored_schema(entity(name)).names)
            .hint("rebalance", LOAD_ID)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_ID)
            .parquet(self.path(name))
        )
        for load_id in emptied:
            self.read(name).drop(LOAD_ID).limit(0).write.mode("overwrite").parquet(self.load_path(name, load_id))

    def replace_all(self, name: str, df: DataFrame, load_id: str | None = None) -> None:
        """Replace the whole table with ``df`` (which must not read this table lazily)."""
        (
            self._conform(name, df, load_id or f"replace-{uuid.uuid4().hex}")
            .write.mode("overwrite")
            .option("compression", COMPRESSION)
            .option("partitionOverwriteMode", "static")
            .partitionBy(LOAD_ID)
            .parquet(self.path(name))
        )

    def seed(self, tables: dict[str, DataFrame], load_id: str = "seed") -> None:
        """Store given rows (with their own keys) and set each ledger to the largest key."""
        self.create(list(tables))
        lasts = {}
        for name, df in tables.items():
            self.write_load(name, df, load_id)
            key = entity(name).key
            lasts[name] = int(self.read(name).agg(F.max(key)).first()[0] or 0)
        self.record_many(lasts, f"{load_id}-keys")

    # ------------------------------------------------------------ status

    def status(self, names: list[str]) -> DataFrame:
        """(tabela, existe, linhas, proximo_id) per table; proximo_id is null when absent."""
        state = self._state()
        rows = []
        for n in names:
            ev = state.get(n)
            existe = ev is not None and ev[0] != "drop"
            linhas = self.read(n).count() if existe else 0
            proximo = int(ev[1] or 0) + 1 if existe else None
            rows.append((n, existe, linhas, proximo))
        return self.spark.createDataFrame(rows, STATUS_SCHEMA)
