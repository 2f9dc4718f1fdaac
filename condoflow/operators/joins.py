"""Row-level joins of current transactions to their property, condominium and resident.

All joins are inner, many-to-one equi-joins, so Catalyst drops null keys before
the shuffle.  No side is forced into a broadcast: properties, residents and even
condominiums grow with the data.  Adaptive execution turns a join into a
broadcast only after it has measured the smaller side.  Where it does not, the
other side is a stored table, so that the partitions of hot keys can be split (one
property may carry a tenth of all transactions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoflow.operators.current import current_transactions, one_row_per_key
from condoflow.session import settle


def _lookup(parents: DataFrame, key: str) -> DataFrame:
    """One stored row per key of a table that transactions refer to."""
    return settle(one_row_per_key(parents, key), f"lookup-{key}")


def join_transaction_property(transacoes: DataFrame, imoveis: DataFrame) -> DataFrame:
    """Every current transaction with its property's tipo, condominio_id and valor."""
    tx = current_transactions(transacoes, "imovel_id", "morador_id", "data_transacao", "valor_transacao")
    props = _lookup(imoveis.select("imovel_id", "tipo", "condominio_id", "valor"), "imovel_id")
    return tx.join(props, "imovel_id", "inner").select(
        "transacao_id",
        "imovel_id",
        "morador_id",
        "data_transacao",
        "valor_transacao",
        "tipo",
        "condominio_id",
        "valor",
    )


def join_transaction_condominium(
    transacoes: DataFrame, imoveis: DataFrame, condominios: DataFrame
) -> DataFrame:
    """Every current transaction with the condominium of its property.

    The resident's condominium plays no part.
    """
    tx = current_transactions(transacoes, "imovel_id", "data_transacao", "valor_transacao")
    props = _lookup(imoveis.select("imovel_id", "condominio_id"), "imovel_id")
    condos = _lookup(condominios.select("condominio_id", "nome"), "condominio_id")
    return (
        tx.join(props, "imovel_id", "inner")
        .join(condos, "condominio_id", "inner")
        .select("transacao_id", "imovel_id", "data_transacao", "valor_transacao", "condominio_id", "nome")
    )


def join_transaction_resident(transacoes: DataFrame, moradores: DataFrame) -> DataFrame:
    """Every current transaction with its resident's nome, condominio_id and data_registro."""
    tx = current_transactions(transacoes, "morador_id", "data_transacao", "valor_transacao")
    res = _lookup(
        moradores.select("morador_id", "nome", "condominio_id", "data_registro"), "morador_id"
    )
    return tx.join(res, "morador_id", "inner").select(
        "transacao_id",
        "morador_id",
        "data_transacao",
        "valor_transacao",
        "nome",
        "condominio_id",
        "data_registro",
    )


def cross_condominium_transactions(
    transacoes: DataFrame, imoveis: DataFrame, moradores: DataFrame
) -> DataFrame:
    """Transactions whose property and resident belong to different condominiums."""
    tx = current_transactions(transacoes, "imovel_id", "morador_id", "valor_transacao")
    props = _lookup(imoveis.select("imovel_id", "condominio_id"), "imovel_id").withColumnRenamed(
        "condominio_id", "condominio_imovel"
    )
    res = _lookup(moradores.select("morador_id", "condominio_id"), "morador_id").withColumnRenamed(
        "condominio_id", "condominio_morador"
    )
    return (
        tx.join(props, "imovel_id", "inner")
        .join(res, "morador_id", "inner")
        .where(F.col("condominio_imovel") != F.col("condominio_morador"))
        .select("transacao_id", "condominio_imovel", "condominio_morador", "valor_transacao")
    )


def transactions_before_registration(transacoes: DataFrame, moradores: DataFrame) -> DataFrame:
    """Current transactions dated before their resident's registration, with the gap in days.

    The rules allow such rows (a resident may be registered after buying), but
    they are worth a look: a wrong registration date shifts every per-resident
    view.
    """
    tx = current_transactions(transacoes, "morador_id", "data_transacao", "valor_transacao")
    res = _lookup(moradores.select("morador_id", "data_registro"), "morador_id")
    return (
        tx.join(res, "morador_id", "inner")
        .where(F.col("data_transacao") < F.col("data_registro"))
        .select(
            "transacao_id",
            "morador_id",
            "data_transacao",
            "data_registro",
            F.datediff("data_registro", "data_transacao").alias("dias_antes"),
            "valor_transacao",
        )
    )
