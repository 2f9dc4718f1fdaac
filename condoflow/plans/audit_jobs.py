"""Audit and profiling jobs over the producer extracts in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from condoflow.model import TABLE_ORDER
from condoflow.operators import checks, profiling
from condoflow.sources.extracts import read_extract


def _entity_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {e.name: read_extract(spark, base_dir, e.name) for e in TABLE_ORDER}


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_not_null(_entity_tables(spark, base_dir))


def check_max_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_max_length(_entity_tables(spark, base_dir))


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_primary_key(_entity_tables(spark, base_dir))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_entity_tables(spark, base_dir))


def extract_rule_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.extract_rule_audit(_entity_tables(spark, base_dir))


def load_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = _entity_tables(spark, base_dir)
    tables["arquivos_csv"] = read_extract(spark, base_dir, "arquivos_csv")
    return profiling.load_row_count(tables)


def distinct_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.distinct_source_files(read_extract(spark, base_dir, "transacoes"))


def repeated_file_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.repeated_file_content(read_extract(spark, base_dir, "arquivos_csv"))
