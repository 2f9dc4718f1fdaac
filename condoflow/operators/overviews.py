"""Reports across tables and over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from condoflow.operators.current import current_transactions, one_row_per_key

TOTAL = "decimal(25,2)"


def condominium_overview(condominios: DataFrame, imoveis: DataFrame, moradores: DataFrame, transacoes: DataFrame) -> DataFrame:
    """Every condominium with its properties, their value, its residents and its transactions.

    Each table is summed per condominium before anything meets the condominiums, and
    transactions per property before that, so no row-level join carries a hot key.
    """
    properties = one_row_per_key(imoveis.select("imovel_id", "condominio_id", "valor"), "imovel_id")
    residents = one_row_per_key(moradores.select("morador_id", "condominio_id"), "morador_id")
    sold = current_transactions(transacoes, "imovel_id", "valor_transacao").where("valor_transacao is not null")
    sold = sold.groupBy("imovel_id").agg(F.count("*").alias("transacoes"), F.sum("valor_transacao").alias("vl_transacoes"))
    parts = [
        properties.groupBy("condominio_id").agg(F.count("*").alias("imoveis"), F.sum("valor").alias("valor_imoveis")),
        residents.groupBy("condominio_id").agg(F.count("*").alias("moradores")),
        sold.join(properties, "imovel_id").groupBy("condominio_id").agg(
            F.sum("transacoes").alias("transacoes"), F.sum("vl_transacoes").alias("vl_transacoes")
        ),
    ]
    figures = {"imoveis": "bigint", "valor_imoveis": TOTAL, "moradores": "bigint", "transacoes": "bigint", "vl_transacoes": TOTAL}
    summed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    summed = summed.groupBy("condominio_id").agg(*[F.sum(name).alias(name) for name in figures])
    condos = one_row_per_key(condominios.select("condominio_id", "nome"), "condominio_id")
    filled = [F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name) for name, kind in figures.items()]
    return condos.join(summed, "condominio_id", "left").select("condominio_id", "nome", *filled)


def monthly_totals_as_known(transacoes: DataFrame) -> DataFrame:
    """Each business month's count and total at every month end at which they changed.

    A transaction counts at a month end in the latest version that had arrived.  A new
    version takes the old one back from its month and adds itself to its own, so the
    figures are running sums of changes and no month end is computed from scratch.
    """
    arrived = F.last_day("recebido_em")
    version = F.struct(F.trunc("data_transacao", "month").alias("mes"), F.col("valor_transacao").alias("valor"))
    rows = transacoes.select("transacao_id", "data_transacao", "valor_transacao", "recebido_em").where("recebido_em is not null")
    # One shuffle by transaction serves the aggregation and the window.
    versions = rows.repartition("transacao_id").groupBy("transacao_id", arrived.alias("fechamento"))
    versions = versions.agg(F.max_by(version, "recebido_em").alias("new"))
    in_order = Window.partitionBy("transacao_id").orderBy("fechamento")
    versions = versions.withColumn("old", F.lag("new").over(in_order))
    changes = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
    changes = versions.select("fechamento", F.inline(changes)).where("row.valor is not null")
    changed = changes.groupBy("row.mes", "fechamento").agg(
        F.sum("sign").alias("transacoes"), F.sum(F.col("sign") * F.col("row.valor")).alias("vl_transacoes")
    )
    so_far = Window.partitionBy("mes").orderBy("fechamento")
    return changed.where("transacoes <> 0 or vl_transacoes <> 0").select(
        "mes",
        "fechamento",
        F.sum("transacoes").over(so_far).alias("transacoes"),
        F.sum("vl_transacoes").over(so_far).cast(TOTAL).alias("vl_transacoes"),
    )
