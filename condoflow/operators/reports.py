"""Transaction reports: exact sums of ``valor_transacao`` per group.

Every report counts each transaction once, in its current version, and leaves
out null amounts.  Plans aggregate *before* they join: current transactions
are first summed per foreign key (per property or per resident, with partial
aggregation inside each task), and only those per-key sums meet the dimension
tables.  A hot property or resident therefore costs one partial row per task
instead of a skewed join partition, and the join moves one row per key instead
of one row per transaction.  Decimal sums are exact, so summing partial sums
gives the same totals as summing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoflow.model import TOTAL
from condoflow.operators.current import current_transactions, one_row_per_key
from condoflow.operators.ordering import total_order

VL = "vl_transacoes"


def _counted(transacoes: DataFrame, *columns: str) -> DataFrame:
    """Current transactions with an amount, carrying only ``columns`` and the amount."""
    return current_transactions(transacoes, *columns, "valor_transacao").where(
        F.col("valor_transacao").isNotNull()
    )


def _sum_by(df: DataFrame, *keys: str, value: str = "valor_transacao") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value).alias("_s"))


def _total(col: str = "_s") -> F.Column:
    return F.sum(col).cast(TOTAL).alias(VL)


def total_by_condominium(
    transacoes: DataFrame, imoveis: DataFrame, condominios: DataFrame
) -> DataFrame:
    """Total per condominium of the *property*, largest first (ties by condominio_id)."""
    per_property = _sum_by(_counted(transacoes, "imovel_id"), "imovel_id")
    props = one_row_per_key(imoveis.select("imovel_id", "condominio_id"), "imovel_id")
    per_condo = (
        per_property.join(props, "imovel_id", "inner").groupBy("condominio_id").agg(F.sum("_s").alias("_s"))
    )
    condos = one_row_per_key(condominios.select("condominio_id", "nome"), "condominio_id")
    return (
        per_condo.join(condos, "condominio_id", "inner")
        .select("condominio_id", "nome", F.col("_s").cast(TOTAL).alias(VL))
        .orderBy(*total_order(VL, "condominio_id"))
    )


def _per_resident(transacoes: DataFrame, moradores: DataFrame) -> DataFrame:
    per_resident = _sum_by(_counted(transacoes, "morador_id"), "morador_id")
    res = one_row_per_key(moradores.select("morador_id", "nome"), "morador_id")
    return per_resident.join(res, "morador_id", "inner")


def total_by_resident(transacoes: DataFrame, moradores: DataFrame) -> DataFrame:
    """Total per resident *name*: namesakes merge, as the published report does."""
    return (
        _per_resident(transacoes, moradores)
        .groupBy("nome")
        .agg(_total())
        .orderBy(*total_order(VL, "nome"))
    )


def total_by_resident_key(transacoes: DataFrame, moradores: DataFrame) -> DataFrame:
    """Total per resident key; namesakes stay apart."""
    return (
        _per_resident(transacoes, moradores)
        .select("morador_id", "nome", F.col("_s").cast(TOTAL).alias(VL))
        .orderBy(*total_order(VL, "morador_id"))
    )


def _per_property_type(transacoes: DataFrame, imoveis: DataFrame, *tx_keys: str) -> DataFrame:
    counted = _counted(transacoes, "imovel_id", *tx_keys)
    per_property = _sum_by(counted, "imovel_id", *tx_keys)
    props = one_row_per_key(imoveis.select("imovel_id", "tipo"), "imovel_id")
    return per_property.join(props, "imovel_id", "inner")


def total_by_property_type(transacoes: DataFrame, imoveis: DataFrame) -> DataFrame:
    """Total per property type as stored, over all dates, largest first."""
    return (
        _per_property_type(transacoes, imoveis)
        .groupBy("tipo")
        .agg(_total())
        .orderBy(*total_order(VL, "tipo"))
    )


def daily_total_by_property_type(transacoes: DataFrame, imoveis: DataFrame) -> DataFrame:
    """Total per (data_transacao, tipo): the per-day report."""
    return (
        _per_property_type(transacoes, imoveis, "data_transacao")
        .groupBy("data_transacao", "tipo")
        .agg(_total())
    )


def normalize_tipo(col: F.Column) -> F.Column:
    """Trim outer spaces, collapse inner runs of spaces, lower-case; accents stay."""
    return F.lower(F.regexp_replace(F.trim(col), " {2,}", " "))


def total_by_property_type_normalized(transacoes: DataFrame, imoveis: DataFrame) -> DataFrame:
    """Total per tidied property type, so case and spacing variants merge."""
    return (
        _per_property_type(transacoes, imoveis)
        .groupBy(normalize_tipo(F.col("tipo")).alias("tipo_normalizado"))
        .agg(_total())
        .orderBy(*total_order(VL, "tipo_normalizado"))
    )


def resident_namesakes(moradores: DataFrame) -> DataFrame:
    """Names held by two or more resident keys (merged by the by-name report)."""
    return (
        one_row_per_key(moradores.select("morador_id", "nome"), "morador_id")
        .where(F.col("nome").isNotNull())
        .groupBy("nome")
        .agg(F.count(F.lit(1)).alias("moradores"), F.min("morador_id").alias("primeiro_id"))
        .where(F.col("moradores") >= 2)
    )


def report_totals_reconcile(
    transacoes: DataFrame, imoveis: DataFrame, moradores: DataFrame, condominios: DataFrame
) -> DataFrame:
    """Row count and grand total of each report, side by side."""
    reports = {
        "total_by_condominium": total_by_condominium(transacoes, imoveis, condominios),
        "total_by_resident": total_by_resident(transacoes, moradores),
        "total_by_property_type": total_by_property_type(transacoes, imoveis),
        "daily_total_by_property_type": daily_total_by_property_type(transacoes, imoveis),
    }
    parts = [
        r.agg(
            F.lit(name).alias("relatorio"),
            F.count(F.lit(1)).alias("linhas"),
            F.coalesce(F.sum(VL), F.lit(0)).cast("decimal(35,2)").alias("total"),
        )
        for name, r in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
