"""Table rules as DataFrame operators.

Parquet enforces none of the rules the entity tables declare, so each rule is
an operator that returns the offending rows with a reason.  The same
operators audit stored tables and gate loads.  Every check is a projection,
an aggregation on the key, or an anti-join against the parent's keys -- no
rule needs the whole table in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoflow.model import ENTITIES, TABLE_ORDER, Entity
from condoflow.operators.current import current_rows
from condoflow.session import settle


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_columns(ent: Entity, cols: list[str] | None = None) -> Column:
    """Array of the required columns that are null, in table order."""
    cols = cols if cols is not None else ent.required
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))


def trimmed_length(col: Column) -> Column:
    """Characters (code points) after removing trailing U+0020 spaces."""
    return F.length(F.rtrim(col))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(tabela, id, nulos) for current rows with a null required column."""
    parts = []
    for ent in TABLE_ORDER:
        rows = current_rows(tables[ent.name], ent)
        parts.append(
            rows.select(
                F.lit(ent.name).alias("tabela"),
                F.col(ent.key).alias("id"),
                null_columns(ent).alias("nulos"),
            ).where(F.size("nulos") > 0)
        )
    return _union(parts)


def check_max_length(tables: dict[str, DataFrame]) -> DataFrame:
    """(tabela, id, coluna, comprimento) for text longer than its column allows."""
    parts = []
    for ent in TABLE_ORDER:
        for col, limit in ent.max_length.items():
            rows = current_rows(tables[ent.name].select(ent.key, col), ent)
            parts.append(
                rows.select(
                    F.lit(ent.name).alias("tabela"),
                    F.col(ent.key).alias("id"),
                    F.lit(col).alias("coluna"),
                    trimmed_length(F.col(col)).cast("int").alias("comprimento"),
                ).where(F.col("comprimento") > limit)
            )
    return _union(parts)


def key_occurrences(df: DataFrame, key: str) -> DataFrame:
    """Per key: rows carrying it (ocorrencias) and distinct rows among them (versoes)."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("ocorrencias"),
        F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("versoes"),
    )


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """(tabela, id, ocorrencias, versoes) for keys found on more than one row."""
    parts = []
    for ent in TABLE_ORDER:
        df = tables[ent.name]
        key = df.columns[0]
        parts.append(
            key_occurrences(df, key)
            .where(F.col("ocorrencias") > 1)
            .select(F.lit(ent.name).alias("tabela"), F.col(key).alias("id"), "ocorrencias", "versoes")
        )
    return _union(parts)


def orphans(child: DataFrame, child_key: str, fk: str, parent_keys: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``fk`` names no parent key (a left anti-join)."""
    parents = settle(parent_keys.select(F.col(parent_key).alias(fk)).distinct(), f"keys-{fk}")
    return child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(relacao, id, ref) for each reference that names no parent row."""
    parts = []
    for ent in TABLE_ORDER:
        if not ent.parents:
            continue
        src = tables[ent.name]
        rows = (
            current_rows(src.select(ent.key, *[fk for fk, _ in ent.parents], "recebido_em"), ent)
            if ent.name == "transacoes"
            else current_rows(src.select(ent.key, *[fk for fk, _ in ent.parents]), ent)
        )
        for fk, parent_name in ent.parents:
            parent = ENTITIES[parent_name]
            parts.append(
                orphans(rows.select(ent.key, fk), ent.key, fk, tables[parent_name], parent.key).select(
                    F.lit(f"{ent.name}.{fk}").alias("relacao"),
                    F.col(ent.key).alias("id"),
                    F.col(fk).alias("ref"),
                )
            )
    return _union(parts)


def _failing_rows(ent: Entity, tables: dict[str, DataFrame]) -> DataFrame:
    """(tabela, id, motivos) of one table's failing rows, from a single aggregation by key.

    Each row is first reduced to a number with a bit for every rule it breaks, so the
    aggregation holds values of fixed width only, whatever the length of names.
    """
    rows = tables[ent.name]
    rules = {f"null:{c}": F.col(c).isNull() for c in ent.required}
    rules |= {f"too_long:{c}": trimmed_length(F.col(c)) > limit for c, limit in ent.max_length.items()}
    broken = sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules.values())), F.lit(0))
    # Nulls do not change a hash, so it includes where they are.
    others = [F.col(c) for c in rows.columns if c != ent.key]
    content = F.xxhash64(*others, *[c.isNull() for c in others])
    version = F.coalesce("recebido_em", F.lit("0001-01-01").cast("timestamp_ntz")) if "recebido_em" in rows.columns else F.lit(0)
    references = [fk for fk, _ in ent.parents]
    keyed = rows.select(F.col(ent.key).alias("id"), broken.alias("_broken"), content.alias("_content"), version.alias("_version"), *references)
    keyed = keyed.groupBy("id").agg(
        F.count("*").alias("_n"),
        (F.min("_content") != F.max("_content")).alias("_differ"),
        *[F.max_by(c, "_version").alias(c) for c in ["_broken", *references]],
    )
    reasons = [F.when(F.col("_broken").bitwiseAND(1 << i) > 0, F.lit(name)) for i, name in enumerate(rules)]
    reasons += [F.when(F.col("_n") > 1, F.lit("duplicate")), F.when(F.col("_differ"), F.lit("conflict"))]
    for fk, parent in ent.parents:
        known = tables[parent].select(F.col(ENTITIES[parent].key).alias(fk)).distinct().withColumn(f"_known_{fk}", F.lit(True))
        keyed = keyed.join(settle(known, f"keys-{fk}"), fk, "left")
        reasons.append(F.when(F.col(fk).isNotNull() & F.col(f"_known_{fk}").isNull(), F.lit(f"orphan:{fk}")))
    motivos = F.array_sort(F.array_compact(F.array(*reasons)))
    return keyed.select(F.lit(ent.name).alias("tabela"), "id", motivos.alias("motivos")).where(F.size("motivos") > 0)


def extract_rule_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every failing row of the four tables with all its reasons, sorted.

    Reasons: ``null:C``, ``too_long:C``, ``orphan:C``, ``duplicate`` (key on
    more than one row) and ``conflict`` (those rows differ).  Each table is read and
    shuffled once for all rules.
    """
    return _union([_failing_rows(ent, tables) for ent in TABLE_ORDER])
