"""Statements of account and drill-down totals over the current transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from condoflow.model import TOTAL
from condoflow.operators.joins import join_transaction_condominium, join_transaction_property
from condoflow.session import settle

#: The dimensions of the drill-down totals, in the order in which a level names them.
DIMENSIONS = ("mes", "condominio_id", "tipo")


def condominium_statements(transacoes: DataFrame, imoveis: DataFrame, condominios: DataFrame) -> DataFrame:
    """Each condominium's transactions by date, with their place (``posicao``) and the balance (``saldo``).

    Transactions without a date come last, equal dates by key; those without an amount are
    left out.  A condominium may hold a large part of all transactions.  So only the sums of
    its days are added up in one place.  Each day then starts from a row with what came
    before it.  The result is dealt out and sorted by condominium and date.
    """
    rows = join_transaction_condominium(transacoes, imoveis, condominios).where(F.col("valor_transacao").isNotNull())
    rows = settle(rows, "statement-rows")
    day = ["condominio_id", "data_transacao"]
    earlier = Window.partitionBy("condominio_id").orderBy(F.col("data_transacao").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*day, "nome").agg(F.count("*").alias("_n"), F.sum("valor_transacao").cast(TOTAL).alias("_vl"))
    sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast(kind).alias(c) for c, kind in (("_n", "bigint"), ("_vl", TOTAL))]
    both = rows.drop("nome").unionByName(days.select(*day, "nome", *sums), allowMissingColumns=True)
    both = both.repartitionByRange("condominio_id", F.col("data_transacao").asc_nulls_last())
    # The row with the name and the earlier balance has no ``transacao_id`` and so comes first.
    so_far = Window.partitionBy(*day).orderBy(F.col("transacao_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumns(
        {
            "nome": F.first("nome").over(so_far),
            "posicao": F.sum(F.coalesce("_n", F.lit(1))).over(so_far),
            "saldo": F.sum(F.coalesce("_vl", "valor_transacao")).over(so_far).cast(TOTAL),
        }
    )
    return placed.where(F.col("transacao_id").isNotNull()).select(
        "condominio_id",
        "nome",
        "posicao",
        "transacao_id",
        "imovel_id",
        "data_transacao",
        "valor_transacao",
        "saldo",
    )


#: The levels in three chains.  In a chain each level adds dimensions to the one before.
CHAINS = (("", "condominio_id", "condominio_id,tipo", "mes,condominio_id,tipo"), ("tipo", "mes,tipo"), ("mes", "mes,condominio_id"))


def _marked(pairs: DataFrame, key: str, name: str) -> DataFrame:
    """Per month, condominium and type, how many rows are a ``key``'s first in its group, for each level.

    Added up over a group of that level, they give its number of distinct keys.  One sorted
    pass serves a chain of levels: a row is the first where it differs from the row before.
    """
    # Dealt out here, the rows are shuffled once for all chains.
    rows = pairs.where(F.col(key).isNotNull()).select(*DIMENSIONS, key).distinct().repartition(key)
    parts = []
    for chain in CHAINS:
        order = list(dict.fromkeys(c for level in chain for c in level.split(",") if c))
        before = F.lag(F.struct(*order)).over(Window.partitionBy(key).orderBy(*order))
        seen = rows.select(*DIMENSIONS, before.alias("_before"))
        firsts = []
        for level in chain:
            same = [F.col(f"_before.{c}").eqNullSafe(F.col(c)) for c in level.split(",") if c]
            first = F.col("_before").isNull() | ~reduce(lambda a, b: a & b, same, F.lit(True))
            firsts.append(F.count_if(first).alias(f"{name}:{level}"))
        parts.append(seen.groupBy(*DIMENSIONS).agg(*firsts))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def dashboard_totals(transacoes: DataFrame, imoveis: DataFrame) -> DataFrame:
    """Transactions, their total, properties and residents by month, condominium and type, at every level.

    Rows are summed up by all three dimensions before they are repeated for the eight levels.
    Properties and residents cannot be added up over months, so each level counts the first
    row of each key in its groups.
    """
    rows = join_transaction_property(transacoes, imoveis).where(F.col("valor_transacao").isNotNull())
    rows = rows.withColumn("mes", F.trunc("data_transacao", "month"))
    rows = settle(rows.select(*DIMENSIONS, "imovel_id", "morador_id", "valor_transacao"), "monthly-rows")
    sums = rows.groupBy(*DIMENSIONS).agg(F.count("*").alias("transacoes"), F.sum("valor_transacao").cast(TOTAL).alias("vl"))
    parts = [sums, _marked(rows, "imovel_id", "imoveis"), _marked(rows, "morador_id", "moradores")]
    cells = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    figures = [c for c in cells.columns if c not in DIMENSIONS]
    cells = settle(cells.groupBy(*DIMENSIONS).agg(*[F.sum(f"`{c}`").alias(c) for c in figures]), "monthly-cells")

    def at(level: str):
        kept = [(F.col(c) if c in level.split(",") else F.lit(None).cast(cells.schema[c].dataType)).alias(c) for c in DIMENSIONS]
        return F.struct(F.lit(level).alias("nivel"), *kept, *[F.col(f"`{name}:{level}`").alias(name) for name in ("imoveis", "moradores")])

    levels = [at(level) for chain in CHAINS for level in chain]
    found = cells.select("transacoes", "vl", F.inline(F.array(*levels))).groupBy("nivel", *DIMENSIONS)
    whole = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("imoveis", "moradores")]
    return found.agg(F.sum("transacoes").alias("transacoes"), F.sum("vl").cast(TOTAL).alias("vl_transacoes"), *whole)
