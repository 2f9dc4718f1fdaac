"""Batch jobs over the inbox register (``arquivos_csv``) in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condoflow.model import MORADORES, TRANSACOES
from condoflow.operators import files
from condoflow.plans.warehouse import Warehouse
from condoflow.session import new_run_dir
from condoflow.sources.extracts import extract_path
from condoflow.sources.inbox import read_inbox_table


def _inbox(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_inbox_table(spark, extract_path(base_dir, "arquivos_csv"))


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction files conformed to the declared columns and types."""
    return files.conform_schema(_inbox(spark, base_dir), TRANSACOES)


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.check_required_columns(_inbox(spark, base_dir))


def stream_route_by_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.route_by_header(_inbox(spark, base_dir))


def csv_keep_address_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condominium records with whole addresses; spill counts go to the load audit."""
    records = files.keep_address_tail(_inbox(spark, base_dir), with_spill_flag=True)
    records = records.checkpoint(eager=True)
    audit_dir = new_run_dir(spark, "address-spill-audit")
    files.spilled_address_counts(records).write.mode("overwrite").parquet(audit_dir)
    return records.drop("_spilled")


def assign_serial_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resident records numbered from 1 in arrival and line order.

    The numbering starts on an empty table and the last key issued is kept in
    the key ledger of a fresh warehouse, ready for the next load.
    """
    wh = Warehouse(spark, new_run_dir(spark, "serial-keys"))
    wh.create([MORADORES.name])
    keyed = files.assign_serial_keys(_inbox(spark, base_dir), MORADORES, wh.last_issued(MORADORES.name))
    keyed = keyed.checkpoint(eager=True)
    last = keyed.agg(F.max(MORADORES.key)).first()[0]
    if last is not None:
        wh.record_last_issued(MORADORES.name, int(last))
    return keyed
