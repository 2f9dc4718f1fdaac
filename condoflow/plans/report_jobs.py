"""Report jobs over the producer extracts in a folder.

Each job takes a session and the folder holding the extracts and returns a
DataFrame.  Jobs that look up properties, residents or condominiums store these
lookups at once; the rest runs when the caller writes or collects the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from condoflow.operators import current, joins, ordering, overviews, reports, statements
from condoflow.session import COMPRESSION, new_run_dir
from condoflow.sources.extracts import read_extract


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_extract(spark, base_dir, name)


def join_transaction_property(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.join_transaction_property(_t(spark, base_dir, "transacoes"), _t(spark, base_dir, "imoveis"))


def join_transaction_condominium(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.join_transaction_condominium(
        _t(spark, base_dir, "transacoes"), _t(spark, base_dir, "imoveis"), _t(spark, base_dir, "condominios")
    )


def join_transaction_resident(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.join_transaction_resident(_t(spark, base_dir, "transacoes"), _t(spark, base_dir, "moradores"))


def cross_condominium_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.cross_condominium_transactions(
        _t(spark, base_dir, "transacoes"), _t(spark, base_dir, "imoveis"), _t(spark, base_dir, "moradores")
    )


def transactions_before_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.transactions_before_registration(_t(spark, base_dir, "transacoes"), _t(spark, base_dir, "moradores"))


def total_by_condominium(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_by_condominium(
        _t(spark, base_dir, "transacoes"), _t(spark, base_dir, "imoveis"), _t(spark, base_dir, "condominios")
    )


def total_by_resident(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_by_resident(_t(spark, base_dir, "transacoes"), _t(spark, base_dir, "moradores"))


def total_by_resident_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_by_resident_key(_t(spark, base_dir, "transacoes"), _t(spark, base_dir, "moradores"))


def total_by_property_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_by_property_type(_t(spark, base_dir, "transacoes"), _t(spark, base_dir, "imoveis"))


def daily_total_by_property_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_total_by_property_type(
        _t(spark, base_dir, "transacoes"), _t(spark, base_dir, "imoveis")
    )


def total_by_property_type_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_by_property_type_normalized(
        _t(spark, base_dir, "transacoes"), _t(spark, base_dir, "imoveis")
    )


def resident_namesakes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.resident_namesakes(_t(spark, base_dir, "moradores"))


def report_totals_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_totals_reconcile(
        _t(spark, base_dir, "transacoes"),
        _t(spark, base_dir, "imoveis"),
        _t(spark, base_dir, "moradores"),
        _t(spark, base_dir, "condominios"),
    )


def sort_by_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """The by-property-type report ranked 1..n."""
    return ordering.sort_by_total(total_by_property_type(spark, base_dir), "tipo")


def preview_top_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top 20 rows of the by-resident-name report."""
    return ordering.preview_top_rows(total_by_resident(spark, base_dir), "nome", 20)


def latest_transaction_versions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current transactions with version and delivery counts, written as a table and read back."""
    out_dir = out_dir or new_run_dir(spark, "current-transactions")
    current.latest_transaction_versions(_t(spark, base_dir, "transacoes")).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def condominium_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Properties, residents and transactions of every condominium, also of those without any."""
    names = ("condominios", "imoveis", "moradores", "transacoes")
    return overviews.condominium_overview(*[_t(spark, base_dir, name) for name in names])


def monthly_totals_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each business month's total moved with late arrivals and corrections."""
    return overviews.monthly_totals_as_known(_t(spark, base_dir, "transacoes"))


def _stored(df: DataFrame, out_dir: str | None, label: str) -> DataFrame:
    out_dir = out_dir or new_run_dir(df.sparkSession, label)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(out_dir)
    return df.sparkSession.read.parquet(out_dir)


def condominium_statements(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statements of account, stored in order so that reading one condominium's skips the other files."""
    names = ("transacoes", "imoveis", "condominios")
    found = statements.condominium_statements(*[_t(spark, base_dir, name) for name in names])
    return _stored(found, out_dir, "statements")


def publish_dashboard_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The drill-down totals, written for analysis tools in place of earlier ones."""
    return _stored(statements.dashboard_totals(_t(spark, base_dir, "transacoes"), _t(spark, base_dir, "imoveis")), out_dir, "dashboard")
