"""Delivery profiling: row counts, source files and repeated file content."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table as delivered: rows (linhas) and distinct first-column values (chaves)."""
    parts = [
        df.agg(
            F.lit(name).alias("tabela"),
            F.count(F.lit(1)).alias("linhas"),
            F.count_distinct(F.col(df.columns[0])).alias("chaves"),
        )
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def distinct_source_files(transacoes: DataFrame) -> DataFrame:
    """Delivery files that contributed transaction rows, with row counts and arrival span."""
    return transacoes.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.min("recebido_em").alias("primeiro"),
        F.max("recebido_em").alias("ultimo"),
    )


def content_digest(col: F.Column) -> F.Column:
    """SHA-256 of the UTF-8 bytes plus the length: equal digests mean equal content."""
    return F.concat_ws(":", F.sha2(col, 256), F.octet_length(col).cast("string"))


def repeated_file_content(arquivos: DataFrame) -> DataFrame:
    """Files whose content equals that of an earlier file (by chegada, then arquivo).

    Files are grouped by a digest of their content, so the shuffle moves 80
    bytes per file, not the file.  The earliest file of each digest is found by
    an aggregation (partial per task, so one very common content is cheap) and
    joined back.
    """
    files = arquivos.select("arquivo", "chegada", content_digest(F.col("conteudo")).alias("_d"))
    first = files.groupBy("_d").agg(
        F.min(F.struct("chegada", "arquivo")).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 1)
    return (
        files.join(first, "_d", "inner")
        .where(F.struct("chegada", "arquivo") != F.col("_first"))
        .select(
            "arquivo",
            "chegada",
            F.col("_first.arquivo").alias("primeiro_arquivo"),
            F.col("_first.chegada").alias("primeira_chegada"),
        )
    )
