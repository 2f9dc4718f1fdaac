"""Views over what the inbox stream stored: appended rows, processed files, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoflow.model import Entity, entity
from condoflow.plans.warehouse import LOAD_ID, Warehouse
from condoflow.streaming.inbox_loader import (
    BATCH_COUNTS,
    BATCH_COUNTS_SCHEMA,
    audit_table,
    quarantine_table,
    read_aux,
)


def appended_rows(wh: Warehouse, name: str, before_loads: list[str] | None = None) -> DataFrame:
    """Rows the stream appended to ``name``: key, columns, file name and line."""
    ent: Entity = entity(name)
    df = wh.read(name).where(F.col("_arquivo").isNotNull())
    if before_loads:
        df = df.where(~F.col(LOAD_ID).isin(before_loads))
    return df.select(ent.key, *ent.columns, F.col("_arquivo").alias("arquivo"), F.col("_linha").alias("linha"))


def processed_files(wh: Warehouse) -> DataFrame:
    """Files appended by the stream, with the rows each contributed (zero for header-only files)."""
    return (
        audit_table(wh)
        .where(F.col("status") == "loaded")
        .select("arquivo", "chegada", "tabela", "carregados")
    )


def batch_counts(wh: Warehouse) -> DataFrame:
    """Files, data lines and appended rows of each micro-batch (``_load_id``) and table.

    Ignored files are left out.  ``primeira_chegada`` is the earliest arrival counted.
    """
    return read_aux(wh, BATCH_COUNTS, BATCH_COUNTS_SCHEMA)


def quarantined_lines(wh: Warehouse) -> DataFrame:
    """Every line of every quarantined file with its sorted reasons."""
    return quarantine_table(wh).select("arquivo", "chegada", "tabela", F.col("linha").cast("int").alias("linha"), "motivos")


def quarantine_reasons_summary(lines: DataFrame) -> DataFrame:
    """Lines and distinct files per (tabela, motivo); a line counts once per reason."""
    per_reason = lines.select(
        "tabela", "arquivo", "chegada", "linha", F.explode(F.array_distinct("motivos")).alias("motivo")
    )
    return per_reason.groupBy("tabela", "motivo").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("arquivo", "chegada").alias("arquivos"),
    )
