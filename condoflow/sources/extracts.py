"""Producer extracts: one Parquet file or folder per table, keys supplied.

Reading is lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXTRACT_TABLES = ("condominios", "imoveis", "moradores", "transacoes", "arquivos_csv")


def extract_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the producer extract ``name`` from ``base_dir``."""
    return spark.read.parquet(extract_path(base_dir, name))


def read_extracts(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_extract(spark, base_dir, n) for n in names}
