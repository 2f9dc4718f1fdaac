"""Table jobs: create, drop, recreate, truncate and fill the entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from condoflow.model import TABLE_ORDER
from condoflow.plans.extract_load import load_extracts
from condoflow.plans.ingest import stored_rows
from condoflow.plans.warehouse import Warehouse
from condoflow.session import new_run_dir
from condoflow.sources.extracts import read_extracts

ALL_TABLES = [e.name for e in TABLE_ORDER]


def create_tables(wh: Warehouse, names: list[str]) -> DataFrame:
    """Create the absent tables; returns (tabela, existe, linhas, proximo_id) for all four."""
    wh.create(names)
    return wh.status(ALL_TABLES)


def drop_tables(wh: Warehouse, names: list[str]) -> DataFrame:
    wh.drop(names)
    return wh.status(ALL_TABLES)


def recreate_tables(wh: Warehouse, names: list[str]) -> DataFrame:
    wh.recreate(names)
    return wh.status(names).select("tabela", "linhas", "proximo_id")


def truncate_cascade(wh: Warehouse, name: str) -> DataFrame:
    wh.truncate(name, cascade=True)
    return wh.status(ALL_TABLES)


def load_keyed_extracts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the extracts of a folder into the warehouse at ``root`` (default: a new one); returns its rows."""
    wh = Warehouse(spark, root or new_run_dir(spark, "extracts"))
    load_extracts(wh, read_extracts(spark, base_dir, *ALL_TABLES))
    return stored_rows(wh)
