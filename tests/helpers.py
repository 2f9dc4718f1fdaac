"""Shared test helpers: small tables built in the test, DuckDB comparisons."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from condoflow.model import TABLE_ORDER

TX_SCHEMA = (
    "transacao_id long, imovel_id long, morador_id long, data_transacao date, "
    "valor_transacao decimal(15,2), arquivo string, recebido_em timestamp_ntz"
)
CO_SCHEMA = "condominio_id long, nome string, endereco string"
IM_SCHEMA = "imovel_id long, tipo string, condominio_id long, valor decimal(15,2)"
MO_SCHEMA = "morador_id long, nome string, condominio_id long, data_registro date"
INBOX_SCHEMA = "arquivo string, chegada timestamp_ntz, conteudo string"


def d(s: str) -> datetime.date:
    return datetime.date.fromisoformat(s)


def ts(s: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(s)


def m(s: str) -> Decimal:
    return Decimal(s)


def tables(spark: SparkSession, co, im, mo, tx) -> dict[str, DataFrame]:
    return {
        "condominios": spark.createDataFrame(co, CO_SCHEMA),
        "imoveis": spark.createDataFrame(im, IM_SCHEMA),
        "moradores": spark.createDataFrame(mo, MO_SCHEMA),
        "transacoes": spark.createDataFrame(tx, TX_SCHEMA),
    }


def extract_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {e.name: spark.read.parquet(f"{base}/{e.name}.parquet") for e in TABLE_ORDER}


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    texts = [t for t in ("documents", "labels") if os.path.exists(f"{base}/{t}.parquet")]
    for t in ["condominios", "imoveis", "moradores", "transacoes", "arquivos_csv", *texts]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list | tuple):
        return tuple(norm(x) for x in v)
    return v


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
