"""The CSV inbox: delivery files as whole texts or as scanned lines.

An inbox register holds a file as one row of (arquivo, chegada, conteudo), in a table
(``read_inbox_table``) or landing as Parquet files (``inbox_table_stream``).  A watched
folder of CSV files is scanned line by line (``inbox_folder_stream``), so that many tasks
share a large file; ``numbered_lines`` finds each line's number in its file.

From there everything is built-in column work: lines end at LF with one trailing CR
dropped, the first line is the header, and each data line is one record numbered
``linha`` (the header is line 1).  Fields split at commas
outside double quotes; a quoted field loses its quotes and doubled quotes
become one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from condoflow.functions.fields import blank_to_null
from condoflow.functions.lineage import decoded_file_name
from condoflow.model import TABLE_ORDER
from condoflow.sources.folders import listing_session

INBOX_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType(), True),
        T.StructField("chegada", T.TimestampNTZType(), True),
        T.StructField("conteudo", T.StringType(), True),
    ]
)

# One field after its comma.  Quotes count only where a field starts with one and
# its closing quote ends it; anywhere else a quote is text.
# Possessive groups keep the match from nesting once for every doubled quote.
_FIELD = ',("[^"]*+(?:""[^"]*+)*+"(?=,|\\z)|[^,]*)'

# Header routing: the first rule whose column the header contains wins.
HEADER_RULES = (
    ("endereco", "condominios"),
    ("valor", "imoveis"),
    ("data_registro", "moradores"),
    ("valor_transacao", "transacoes"),
)


def read_inbox_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("arquivo", "chegada", "conteudo")


def inbox_folder_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int, archive_dir: str | None = None
) -> DataFrame:
    """Watch ``folder`` for CSV deliveries; one row per line of each new file, as ``scanned_lines``.

    With ``archive_dir``, files the stream has committed are moved there by
    the file source itself (``cleanSource=archive``), so the inbox only holds
    what is still to be read; the load audit stays the record of each file.
    """
    reader = listing_session(spark).readStream.format("text").option("lineSep", "\n")
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return scanned_lines(reader.load(folder))


def read_inbox_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of the named CSV files, as ``scanned_lines``."""
    return scanned_lines(spark.read.format("text").option("lineSep", "\n").load(paths))


def scanned_lines(lines: DataFrame) -> DataFrame:
    """File, arrival, start of the file split (``_block``) and text of each line of a text scan."""
    return lines.select(
        decoded_file_name().alias("arquivo"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("chegada"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.regexp_replace("value", "\r\\z", "").alias("_line"),
    )


def numbered_lines(scanned: DataFrame) -> DataFrame:
    """Add ``linha``, each line's number in its file, to stored scanned lines.

    ``_id`` rises by one from line to line of a split.  So a line's number is its distance
    from the first of its split, after the lines of the splits before it: one row for each
    split is all that is put in order, wherever the files were split.
    """
    splits = scanned.groupBy("arquivo", "chegada", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("arquivo", "chegada").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = scanned.join(splits, ["arquivo", "chegada", "_block"])
    return numbered.withColumn("linha", (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int"))


def lines_of_texts(files: DataFrame) -> DataFrame:
    """Each file's columns but its text with ``linha`` and ``_line``; an empty file has one row with nulls."""
    kept = [c for c in files.columns if c != "conteudo"]
    lines = files.select(*kept, F.posexplode_outer(split_lines(F.col("conteudo"))).alias("_pos", "_line"))
    return lines.select(*kept, (F.col("_pos") + 1).alias("linha"), "_line")


def inbox_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an inbox register landing as Parquet files in ``folder``.

    Without a limit, all files that wait there form one micro-batch.
    """
    reader = spark.readStream.schema(INBOX_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# ---------------------------------------------------------------- routing


def entity_by_name(arquivo: Column) -> Column:
    """Table names contained in a ``.csv`` (case-sensitive) file name."""
    names = F.array_compact(
        F.array(*[F.when(arquivo.contains(e.name), F.lit(e.name)) for e in TABLE_ORDER])
    )
    return F.when(arquivo.endswith(".csv"), names).otherwise(F.array().cast("array<string>"))


def route_by_name(arquivo: Column) -> Column:
    """The single entity a file name names, else null."""
    names = entity_by_name(arquivo)
    return F.when(F.size(names) == 1, names.getItem(0))


def route_by_header(header: Column) -> Column:
    """First matching header rule: endereco, valor, data_registro, valor_transacao."""
    expr = None
    for col, table in reversed(HEADER_RULES):
        expr = F.when(F.array_contains(header, col), F.lit(table)).otherwise(
            expr if expr is not None else F.lit(None).cast("string")
        )
    return expr


def first_arrivals(files: DataFrame) -> DataFrame:
    """Keep the first row of each file name, by arrival time.

    The earliest arrival per name is a fixed-width aggregate (one small row
    per name); the register then keeps its matching rows by a semi-join, so
    file contents are never sorted or shuffled by the aggregation.  Rows that
    share a name and an arrival time are copies of each other.
    """
    first = files.groupBy("arquivo").agg(F.min("chegada").alias("chegada"))
    return files.select("arquivo", "chegada", "conteudo").join(first, ["arquivo", "chegada"], "left_semi")


# ---------------------------------------------------------------- lines and fields


def split_lines(conteudo: Column) -> Column:
    """Lines split at LF, one trailing CR removed each, a final empty line dropped."""
    raw = F.split(conteudo, "\n", -1)
    trimmed = F.when(F.element_at(raw, -1) == F.lit(""), F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)
    return F.transform(trimmed, lambda line: F.regexp_replace(line, "\r\\z", ""))


def header_names(lines: Column) -> Column:
    """Column names of the header line, split at commas, exactly as written."""
    return names_in(F.try_element_at(lines, F.lit(1)))


def names_in(header_line: Column) -> Column:
    return F.split(F.coalesce(header_line, F.lit("")), ",", -1)


def with_lines(files: DataFrame) -> DataFrame:
    """Add ``_lines``, ``header`` and ``registros`` (data lines) to a file table."""
    return (
        files.withColumn("_lines", split_lines(F.col("conteudo")))
        .withColumn("header", header_names(F.col("_lines")))
        .withColumn("registros", F.greatest(F.size("_lines") - 1, F.lit(0)).cast("int"))
    )


def unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0))), '""', '"')
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """Fields of a CSV record: commas inside double quotes do not separate."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), unquote)


def data_lines(files_with_lines: DataFrame, *keep: str, spread: int | None = None, text: str | None = None) -> DataFrame:
    """One row per data line: ``linha`` (header = 1), ``fields`` and, under the name ``text``, the line itself.

    A file is one row, so its lines are exploded by one task.  With
    ``spread``, exploded lines are dealt round-robin over that many partitions
    before they are split and converted, so one very large delivery does not
    leave its parsing to a single task.
    """
    exploded = files_with_lines.select(
        *keep,
        "header",
        F.posexplode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("_pos", "_line"),
    )
    if spread:
        exploded = exploded.repartition(spread)
    return exploded.select(
        *keep,
        "header",
        (F.col("_pos") + 2).cast("int").alias("linha"),
        split_fields(F.col("_line")).alias("fields"),
        *([F.col("_line").alias(text)] if text else []),
    )


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """The field under header column ``name``; null when absent or empty."""
    idx = F.array_position(header, F.lit(name)).cast("int")
    return blank_to_null(F.when(idx > 0, F.try_element_at(fields, idx)))


def field_at(fields: Column, position: int) -> Column:
    """The field at 1-based ``position``; null when the record is shorter or it is empty."""
    return blank_to_null(F.try_element_at(fields, F.lit(position)))


def in_header(header: Column, name: str) -> Column:
    return F.array_contains(header, F.lit(name))


def missing_columns(header: Column, ent_col: Column) -> Column:
    """Required columns of the routed entity absent from the header, in declared order."""
    expr = F.array().cast("array<string>")
    for ent in TABLE_ORDER:
        req = F.array(*[F.lit(c) for c in ent.columns])
        expr = F.when(ent_col == F.lit(ent.name), F.filter(req, lambda c: ~F.array_contains(header, c))).otherwise(
            expr
        )
    return expr
