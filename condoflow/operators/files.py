"""Operators over inbox files: header checks, conformed records, keys, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoflow.model import CONDOMINIOS, Entity
from condoflow.operators.conform import conform_records
from condoflow.operators.ordering import prefix_sum
from condoflow.sources import inbox


def files_of(arquivos: DataFrame, ent: Entity | None = None) -> DataFrame:
    """First arrival of each file name, routed by name; only ``ent``'s files if given."""
    files = inbox.first_arrivals(arquivos).withColumn("tabela", inbox.route_by_name(F.col("arquivo")))
    files = files.where(F.col("tabela").isNotNull())
    if ent is not None:
        files = files.where(F.col("tabela") == ent.name)
    return inbox.with_lines(files)


def check_required_columns(arquivos: DataFrame) -> DataFrame:
    """Per entity file: required columns missing from its real header."""
    files = files_of(arquivos)
    faltando = inbox.missing_columns(F.col("header"), F.col("tabela"))
    return files.select(
        "arquivo",
        "chegada",
        "tabela",
        faltando.alias("faltando"),
    ).withColumn("ok", F.size("faltando") == 0)


def conform_schema(arquivos: DataFrame, ent: Entity) -> DataFrame:
    """Each data line of ``ent``'s files in the declared columns and types.

    ``invalidos`` lists, in schema order, the columns whose text did not convert.
    """
    records = inbox.data_lines(files_of(arquivos, ent), "arquivo")
    return conform_records(records, ent).select("arquivo", "linha", *ent.columns, "invalidos")


def keep_address_tail(arquivos: DataFrame, with_spill_flag: bool = False) -> DataFrame:
    """Condominium records with surplus fields joined back onto the address.

    An unquoted address containing commas is split by a CSV reader; rejoining
    the surplus with single commas restores the text as written, wherever the header
    has ``endereco``.  Without that column the surplus is dropped.
    """
    records = inbox.data_lines(files_of(arquivos, CONDOMINIOS), "arquivo")
    place = F.array_position("header", "endereco").cast("int")
    surplus = F.size("fields") - F.size("header")
    spilled = (surplus > 0) & (place > 0)
    address = F.array_join(F.slice("fields", place, surplus + 1), ",")
    after = F.slice("fields", place + surplus + 1, F.size("fields"))
    joined = F.when(spilled, F.concat(F.slice("fields", 1, place - 1), F.array(address), after)).otherwise(F.col("fields"))
    out = records.withColumn("_spilled", spilled).withColumn("fields", joined)
    cols = [
        inbox.field_by_name(F.col("header"), F.col("fields"), c).alias(c) for c in CONDOMINIOS.columns
    ]
    extra = [F.col("_spilled")] if with_spill_flag else []
    return out.select("arquivo", "linha", *cols, *extra)


def spilled_address_counts(records_with_flag: DataFrame) -> DataFrame:
    """Per file: records whose address spilled over into surplus fields."""
    return records_with_flag.groupBy("arquivo").agg(
        F.count_if(F.col("_spilled")).alias("enderecos_divididos"),
        F.count(F.lit(1)).alias("registros"),
    )


def assign_serial_keys(arquivos: DataFrame, ent: Entity, last_issued: int = 0) -> DataFrame:
    """Number every record of ``ent``'s files in arrival, then line, order.

    Keys continue after ``last_issued`` with no gaps, whatever the record
    holds.  Files are numbered by a distributed prefix sum of their line
    counts; each line then adds its own position, so the result does not
    depend on how files or lines are split across tasks.
    """
    files = files_of(arquivos, ent)
    offsets = prefix_sum(
        files.select("arquivo", "chegada", "registros", "_lines"),
        [F.col("chegada").asc(), F.col("arquivo").asc()],
        "registros",
        "_before",
    )
    lines = offsets.select(
        "arquivo",
        "_before",
        F.posexplode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("_pos", "_line"),
    )
    return lines.select(
        "arquivo",
        (F.col("_pos") + 2).cast("int").alias("linha"),
        (F.lit(last_issued) + F.col("_before") + F.col("_pos") + 1).cast("bigint").alias(ent.key),
    )


def route_by_header(arquivos: DataFrame) -> DataFrame:
    """Target table of every inbox row, chosen from its header alone."""
    lines = inbox.split_lines(F.col("conteudo"))
    return arquivos.select("arquivo", "chegada", inbox.route_by_header(inbox.header_names(lines)).alias("tabela"))
