"""The inbox stream loader: route, validate, key and append delivery files.

Each micro-batch is a set of delivery files: whole texts (arquivo, chegada, conteudo), or
the lines that tasks scanned from parts of the files, for files larger than a task can hold.
Files are settled in arrival order (chegada, then arquivo), parents before
children, and each file is either appended whole or quarantined whole:

1. A name seen in an earlier load, or a later row of a name in this batch, is
   ``ignored``.  A file naming no entity is ``ignored``; one naming two is
   quarantined (``ambiguous_name``).  With header routing the header picks
   the table and a header matching no rule is quarantined (``no_table``).
2. Records bind to header names and convert; a file is quarantined when its
   header lacks a required column or any record has a null, invalid,
   too-long or orphan field.
3. A reference is valid when it names a key stored before this load or one
   issued to an *earlier* accepted file.  Keys are issued as one contiguous
   range per accepted file, so "issued earlier" is the range
   ``(last key before the load, last key issued before this file]`` -- a
   comparison, not a sequential replay of the files.  Settling condominiums,
   then properties and residents, then transactions resolves the whole batch
   in three set-based passes.
4. Keys continue after the last key issued, in file then line order.

Writes are replay-safe: every table gets one ``_load_id`` folder per
micro-batch (named after the id in the stream's checkpoint and the batch) that a
repeated run overwrites, and all reads of stored state leave the
current load out.  Running a batch again therefore rewrites the same rows
with the same keys.  The audit is written last, and a batch that has one is not
run again, so later updates and deletes stay.

Only tables with a short row per file, without its text, are ordered in a single
window.  Lines are stored once, one row each, and meet the verdict of their file by its ``_row``.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from condoflow.functions.fields import fit_length
from condoflow.model import CONDOMINIOS, ENTITIES, IMOVEIS, LOAD_ORDER, MORADORES, TRANSACOES, Entity
from condoflow.operators.conform import conform_records
from condoflow.plans.warehouse import LOAD_ID, Warehouse, path_exists
from condoflow.sources import inbox

_log = logging.getLogger(__name__)

# A micro-batch of at most this many files has its per-file verdicts broadcast.
FILE_BROADCAST_ROWS = 100_000

AUDIT = "_audit"
QUARANTINE = "_quarantine"
BATCH_COUNTS = "_batch_counts"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType(), True),
        T.StructField("chegada", T.TimestampNTZType(), True),
        T.StructField("tabela", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("registros", T.IntegerType(), True),
        T.StructField("carregados", T.IntegerType(), True),
        T.StructField(LOAD_ID, T.StringType(), True),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType(), True),
        T.StructField("chegada", T.TimestampNTZType(), True),
        T.StructField("tabela", T.StringType(), True),
        T.StructField("linha", T.LongType(), True),
        T.StructField("motivos", T.ArrayType(T.StringType(), True), True),
        T.StructField(LOAD_ID, T.StringType(), True),
    ]
)

BATCH_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("tabela", T.StringType(), True),
        T.StructField("primeira_chegada", T.TimestampNTZType(), True),
        T.StructField("arquivos", T.LongType(), True),
        T.StructField("linhas", T.LongType(), True),
        T.StructField("carregadas", T.LongType(), True),
        T.StructField(LOAD_ID, T.StringType(), True),
    ]
)


# Per file: whether a record failed, and the range of its references that are not stored yet.
SUMMARY_SCHEMA = "_ord int, _bad boolean, " + ", ".join(
    f"_lo_{fk} bigint, _top_{fk} bigint" for fk in ("condominio_id", "imovel_id", "morador_id")
)


def _empty() -> Column:
    return F.array().cast("array<string>")


def read_aux(wh: Warehouse, name: str, schema: T.StructType, exclude_load: str | None = None) -> DataFrame:
    path = wh.path(name)
    if not path_exists(wh.spark, path):
        df = wh.spark.createDataFrame([], schema)
    else:
        df = wh.spark.read.schema(schema).parquet(path)
    if exclude_load is not None:
        df = df.where(F.col(LOAD_ID) != F.lit(exclude_load))
    return df


def write_aux(wh: Warehouse, name: str, df: DataFrame, load_id: str) -> None:
    """Store ``df`` as what load ``load_id`` adds to ``name``, in place of what an earlier run of it added."""
    df.write.mode("overwrite").parquet(wh.load_path(name, load_id))


def audit_table(wh: Warehouse) -> DataFrame:
    return read_aux(wh, AUDIT, AUDIT_SCHEMA).drop(LOAD_ID)


def quarantine_table(wh: Warehouse) -> DataFrame:
    return read_aux(wh, QUARANTINE, QUARANTINE_SCHEMA).drop(LOAD_ID)


def row_columns(ent: Entity, key: Column) -> list[Column]:
    """The columns stored for a valid record: its new key, its values and the file and line it came from."""
    fitted = [fit_length(F.col(c), ent.max_length[c]) if c in ent.max_length else F.col(c) for c in ent.columns]
    columns = [key.cast("bigint").alias(ent.key), *[value.alias(c) for c, value in zip(ent.columns, fitted)]]
    if ent.name == TRANSACOES.name:
        columns += [F.col("arquivo"), F.col("chegada").alias("recebido_em")]
    return columns + [F.col("arquivo").alias("_arquivo"), F.col("linha").alias("_linha")]


def _sum_before(cond: Column, value: Column) -> Column:
    """Running total over earlier files of the batch (bounded by the trigger size)."""
    w = Window.orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(F.when(cond, value).otherwise(F.lit(0))).over(w), F.lit(0))


class InboxLoader:
    """``foreachBatch`` callback loading delivery files into a ``Warehouse``."""

    def __init__(self, warehouse: Warehouse, route: str = "name", stream_id: str = "inbox"):
        if route not in ("name", "header"):
            raise ValueError("route must be 'name' or 'header'")
        self.wh = warehouse
        self.route = route
        self.stream_id = stream_id
        self.batches: list[dict] = []

    def load_id(self, batch_id: int, query_id: str | None = None) -> str:
        """The name of a micro-batch's load; ``query_id`` is the one the checkpoint keeps."""
        return "-".join(filter(None, [self.stream_id, query_id, f"{batch_id:012d}"]))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch numbers start again with every new checkpoint; the query's id tells streams apart.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        try:
            self.process(batch_df, self.load_id(batch_id, query_id))
        except Exception:
            _log.exception("inbox batch %s failed", batch_id)
            raise

    def finish(self) -> None:
        """Called when the stream has delivered all that it found."""

    # ------------------------------------------------------------ files

    def _lines(self, batch: DataFrame, load_id: str, name: str = "lines") -> DataFrame:
        """The batch's lines, stored: ``_row`` (the file), arquivo, chegada, _digest, linha and _line."""
        if "conteudo" not in batch.columns:
            scanned = self._stage(batch.withColumn("_id", F.monotonically_increasing_id()), load_id, name)
            # Names are unique in a folder.  Numbers below zero keep apart from those of texts.
            row = F.xxhash64("arquivo").bitwiseOR(F.lit(-(1 << 63)))
            return inbox.numbered_lines(scanned).select(row.alias("_row"), "arquivo", "chegada", F.lit("").alias("_digest"), "linha", "_line")
        texts = batch.select(
            F.monotonically_increasing_id().alias("_row"), "arquivo", "chegada", F.sha2("conteudo", 256).alias("_digest"), "conteudo"
        )
        # Dealt out line by line, so that one large file is not left to one task.
        spread = int(self.wh.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        return self._stage(inbox.lines_of_texts(texts).repartition(spread), load_id, name)

    def _files(self, lines: DataFrame, load_id: str) -> DataFrame:
        seen = read_aux(self.wh, AUDIT, AUDIT_SCHEMA, exclude_load=load_id).select("arquivo").distinct()
        texts = lines.groupBy("_row", "arquivo", "chegada", "_digest").agg(
            inbox.names_in(F.max(F.when(F.col("linha") == 1, F.col("_line")))).alias("header"),
            F.greatest(F.max("linha") - 1, F.lit(0)).alias("registros"),
        )
        first_in_batch = Window.partitionBy("arquivo").orderBy("chegada", "_digest")
        files = (
            texts.withColumn("_rn", F.row_number().over(first_in_batch))
            .join(seen.withColumn("_seen", F.lit(True)), "arquivo", "left")
            .withColumn("_ord", F.row_number().over(Window.orderBy("chegada", "arquivo", "_rn")))
        )
        repeated = F.col("_seen").isNotNull() | (F.col("_rn") > 1)
        if self.route == "name":
            names = inbox.entity_by_name(F.col("arquivo"))
            tabela = F.when(F.size(names) == 1, names.getItem(0))
            file_reason = F.when(F.size(names) >= 2, F.array(F.lit("ambiguous_name")))
            unrouted = F.size(names) == 0
        else:
            tabela = inbox.route_by_header(F.col("header"))
            file_reason = F.when(tabela.isNull(), F.array(F.lit("no_table")))
            unrouted = F.lit(False)
        files = files.withColumn("tabela", tabela)
        missing = F.transform(
            inbox.missing_columns(F.col("header"), F.col("tabela")), lambda c: F.concat(F.lit("missing_column:"), c)
        )
        files = files.withColumn(
            "_file_reasons",
            F.when(repeated | unrouted, _empty()).otherwise(
                F.array_sort(F.concat(F.coalesce(file_reason, _empty()), F.coalesce(missing, _empty())))
            ),
        ).withColumn(
            "_state",
            F.when(repeated | unrouted, F.lit("ignored"))
            .when(F.size("_file_reasons") > 0, F.lit("rejected"))
            .otherwise(F.lit("candidate")),
        )
        return self._stage(files, load_id, "files")

    @staticmethod
    def _data_lines(files: DataFrame, lines: DataFrame, *keep: str) -> DataFrame:
        """The fields of every data line of ``files``; tables that order or settle files carry no text."""
        data = lines.where(F.col("linha") > 1).select("_row", "linha", "_line")
        own = files.select("_row", "header", *keep)
        if own.count() <= FILE_BROADCAST_ROWS:
            own = F.broadcast(own)
        return data.join(own, "_row").select(*keep, "header", "linha", inbox.split_fields(F.col("_line")).alias("fields"))

    # ------------------------------------------------------------ records

    def _records(self, files: DataFrame, lines: DataFrame, ent: Entity, load_id: str) -> DataFrame:
        """Conformed records of ``ent``'s files, each reference flagged if it is not stored."""
        own = files.where((F.col("tabela") == ent.name) & (F.col("_state") != "ignored"))
        records = conform_records(self._data_lines(own, lines, "arquivo", "chegada", "_ord"), ent)
        for fk, parent_name in ent.parents:
            parent = ENTITIES[parent_name]
            refs = records.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_ref")).distinct()
            # Only the batch's own references meet the parent's keys; adaptive
            # execution broadcasts whichever side it measures to be small.
            stored = (
                self.wh.read(parent.name, exclude_load=load_id)
                .select(F.col(parent.key).alias("_ref"))
                .join(refs, "_ref", "left_semi")
                .distinct()
                .select(F.col("_ref").alias(fk), F.lit(True).alias(f"_stored_{fk}"))
            )
            records = records.join(stored, fk, "left").withColumn(
                f"_open_{fk}", F.when(F.col(fk).isNotNull() & F.col(f"_stored_{fk}").isNull(), F.col(fk))
            ).drop(f"_stored_{fk}")
        return self._stage(records, load_id, f"records_{ent.name}")

    @staticmethod
    def _file_summary(records: DataFrame, ent: Entity) -> DataFrame:
        """Per file: any record reason, and the range of references not already stored."""
        aggs = [F.max(F.size("motivos") > 0).alias("_bad")]
        for fk, _ in ent.parents:
            aggs += [F.min(f"_open_{fk}").alias(f"_lo_{fk}"), F.max(f"_open_{fk}").alias(f"_top_{fk}")]
        return records.groupBy("_ord").agg(*aggs)

    def _work_dir(self, load_id: str) -> str:
        return f"{self.wh.path('_work')}/{load_id}"

    def _stage(self, df: DataFrame, load_id: str, name: str) -> DataFrame:
        """Write a per-batch intermediate and read it back.

        The written copy cuts the lineage (a lost executor does not replay
        the batch's parsing) and, unlike a cached plan, is not re-evaluated
        when the batch later writes to the tables it was computed from.
        """
        path = f"{self._work_dir(load_id)}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.wh.spark.read.parquet(path)

    def _drop_work(self, load_id: str) -> None:
        """Remove this batch's own intermediates."""
        spark = self.wh.spark
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._work_dir(load_id))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def _has_load(self, name: str, load_id: str) -> bool:
        """Whether an earlier run of this load stored rows in ``name``."""
        return path_exists(self.wh.spark, self.wh.load_path(name, load_id))

    # ------------------------------------------------------------ verdicts

    @staticmethod
    def _settle(files: DataFrame, last: dict[str, int]) -> DataFrame:
        """Verdict and first key of every file, level by level, on the per-file table.

        A reference not already stored is valid when it falls in the key range
        issued to earlier accepted parent files: (last key, last key issued
        before this file].  Checking a file's smallest and largest open
        reference against that range settles all of its records at once.
        """

        def accepted(name: str) -> Column:
            return (F.col("tabela") == name) & (F.col("_verdict") == "accepted")

        def issued_before(name: str) -> Column:
            return F.lit(last[name]) + _sum_before(accepted(name), F.col("registros"))

        def refs_ok(fk: str, parent: str) -> Column:
            lo, top = F.col(f"_lo_{fk}"), F.col(f"_top_{fk}")
            return lo.isNull() | ((lo > F.lit(last[parent])) & (top <= F.col(f"_hi_{parent}")))

        candidate = F.col("_state") == "candidate"
        clean = candidate & ~F.coalesce(F.col("_bad"), F.lit(False))
        files = files.withColumn("_verdict", F.when(candidate, F.lit("pending")).otherwise(F.col("_state")))
        levels = [[CONDOMINIOS], [IMOVEIS, MORADORES], [TRANSACOES]]
        for level in levels:
            for ent in level:
                ok = clean & (F.col("tabela") == ent.name)
                for fk, parent in ent.parents:
                    ok = ok & refs_ok(fk, parent)
                files = files.withColumn(
                    "_verdict",
                    F.when((F.col("tabela") == ent.name) & candidate,
                           F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected"))).otherwise(F.col("_verdict")),
                )
            for ent in level:
                files = files.withColumn(f"_hi_{ent.name}", issued_before(ent.name))
        for ent in LOAD_ORDER:
            files = files.withColumn(f"_start_{ent.name}", issued_before(ent.name))
        return files

    # ------------------------------------------------------------ batch

    def process(self, batch: DataFrame, load_id: str) -> None:
        wh = self.wh
        if self._has_load(AUDIT, load_id):
            return  # the audit is written last, so this batch is stored, and rows may have changed since
        last = wh.last_issued_all(exclude_load=load_id)
        lines = self._lines(batch, load_id)
        files = self._files(lines, load_id)

        # A small batch often has files of one or two tables; the others cost nothing.
        present = {row[0] for row in files.where(F.col("_state") != "ignored").select("tabela").distinct().collect()}
        entities = [ent for ent in LOAD_ORDER if ent.name in present]
        records = {ent.name: self._records(files, lines, ent, load_id) for ent in entities}
        summary = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            [self._file_summary(records[e.name], e) for e in entities],
            self.wh.spark.createDataFrame([], SUMMARY_SCHEMA),
        )
        files = self._stage(self._settle(files.join(summary, "_ord", "left"), last), load_id, "settled")
        info = files.select(
            "_ord", "_verdict",
            *[f"_hi_{e.name}" for e in LOAD_ORDER if e.name != TRANSACOES.name],
            *[f"_start_{e.name}" for e in LOAD_ORDER],
        )

        if files.count() <= FILE_BROADCAST_ROWS:
            info = F.broadcast(info)

        # Orphan reasons of every record, now that the issued ranges are known.
        for ent in entities:
            rec = records[ent.name].join(info, "_ord", "inner")
            for fk, parent in ent.parents:
                open_ref = F.col(f"_open_{fk}")
                in_range = (open_ref > F.lit(last[parent])) & (open_ref <= F.col(f"_hi_{parent}"))
                rec = rec.withColumn(
                    "motivos",
                    F.when(open_ref.isNotNull() & ~in_range, F.concat("motivos", F.array(F.lit(f"orphan:{fk}"))))
                    .otherwise(F.col("motivos")),
                )
            records[ent.name] = rec.withColumn("motivos", F.array_sort("motivos"))

        # Per-entity accepted counts and rejected files, from the small file table.
        totals = files.agg(
            *[
                F.coalesce(
                    F.sum(F.when((F.col("tabela") == e.name) & (F.col("_verdict") == "accepted"), F.col("registros"))),
                    F.lit(0),
                ).alias(e.name)
                for e in LOAD_ORDER
            ],
            F.count_if(F.col("_verdict") == "accepted").alias("_accepted_files"),
            F.count_if(F.col("_verdict") == "rejected").alias("_rejected_files"),
        ).first()

        # Appended rows, parents first.  A replay reaches the same verdicts, so
        # skipping a table with nothing accepted is replay-safe too.
        for ent in entities:
            if totals[ent.name] == 0 and not self._has_load(ent.name, load_id):
                continue
            rows = records[ent.name].where(F.col("_verdict") == "accepted")
            key = F.col(f"_start_{ent.name}") + F.col("linha") - 1
            wh.write_load(ent.name, rows.select(*row_columns(ent, key)), load_id)

        # Quarantined files: every line with its reasons, the header as line 1.
        if totals["_rejected_files"] > 0 or self._has_load(QUARANTINE, load_id):
            rejected = files.where(F.col("_verdict") == "rejected")
            header_rows = rejected.select(
                "arquivo", "chegada", "tabela", F.lit(1).cast("int").alias("linha"),
                F.col("_file_reasons").alias("motivos"),
            )
            data_rows = [
                records[e.name]
                .where(F.col("_verdict") == "rejected")
                .select("arquivo", "chegada", F.lit(e.name).alias("tabela"), "linha", "motivos")
                for e in entities
            ]
            unrouted = self._data_lines(rejected.where(F.col("tabela").isNull()), lines, "arquivo", "chegada", "tabela").select("arquivo", "chegada", "tabela", "linha", _empty().alias("motivos"))
            quarantine = reduce(lambda a, b: a.unionByName(b), [header_rows, *data_rows, unrouted])
            write_aux(wh, QUARANTINE, quarantine.withColumn("linha", F.col("linha").cast("bigint")), load_id)

        wh.record_many({e.name: last[e.name] + int(totals[e.name]) for e in LOAD_ORDER}, load_id)

        status = (
            F.when(F.col("_verdict") == "accepted", F.lit("loaded"))
            .when(F.col("_verdict") == "rejected", F.lit("quarantined"))
            .otherwise(F.lit("ignored"))
        )
        audit = files.select(
            "arquivo",
            "chegada",
            "tabela",
            status.alias("status"),
            F.col("registros").cast("int").alias("registros"),
            F.when(F.col("_verdict") == "accepted", F.col("registros")).otherwise(F.lit(0)).cast("int").alias("carregados"),
        )
        counts = audit.where(F.col("status") != "ignored").groupBy("tabela").agg(
            F.min("chegada").alias("primeira_chegada"),
            F.count(F.lit(1)).alias("arquivos"),
            F.sum("registros").alias("linhas"),
            F.sum("carregados").alias("carregadas"),
        )
        write_aux(wh, BATCH_COUNTS, counts, load_id)
        write_aux(wh, AUDIT, audit, load_id)
        self.batches.append({"load_id": load_id, "accepted_files": totals["_accepted_files"]})
        self._drop_work(load_id)
