"""Conform delivery records to an entity: bind fields, convert, give reasons.

Records come from ``condoflow.sources.inbox.data_lines``.  Binding is by header
name (order and extra columns do not matter) or, for fixed-schema readers, by
position.  Each entity column gets its typed value and the record collects
its reasons:

* ``null:C``     -- the header has C but the field is empty or absent;
* ``invalid:C``  -- the field has text that does not convert;
* ``too_long:C`` -- longer than the column allows, trailing spaces ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoflow.functions.fields import convert
from condoflow.model import Entity
from condoflow.operators.checks import trimmed_length
from condoflow.sources.inbox import field_at, field_by_name, in_header

def _no_reasons() -> Column:
    return F.array().cast("array<string>")


def _reason_list(items: list[Column]) -> Column:
    return F.array_compact(F.array(*items)) if items else _no_reasons()


def raw_fields(ent: Entity, by: str = "name") -> dict[str, Column]:
    """Text of each entity column in a record: by header name or by position."""
    if by == "name":
        return {c: field_by_name(F.col("header"), F.col("fields"), c) for c in ent.columns}
    return {c: field_at(F.col("fields"), i + 1) for i, c in enumerate(ent.columns)}


def conform_records(records: DataFrame, ent: Entity, by: str = "name") -> DataFrame:
    """Add typed entity columns, ``invalidos`` and ``motivos`` to each record.

    The work is staged -- raw text, then typed values, then reasons -- so each
    field is extracted and converted once and later steps refer to columns.
    (Catalyst keeps a projection separate when merging it would repeat a
    non-trivial expression.)
    """
    raw = raw_fields(ent, by)
    kinds = {c: k for c, _, k in ent.fields}
    staged = records.select("*", *[raw[c].alias(f"_raw_{c}") for c in ent.columns])
    staged = staged.select("*", *[convert(F.col(f"_raw_{c}"), kinds[c]).alias(c) for c in ent.columns])
    bad = {c: F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull() for c in ent.columns}
    present = {c: (in_header(F.col("header"), c) if by == "name" else F.lit(True)) for c in ent.columns}
    invalidos = _reason_list([F.when(bad[c], F.lit(c)) for c in ent.columns])
    reasons = []
    for c in ent.columns:
        reasons.append(F.when(present[c] & F.col(f"_raw_{c}").isNull(), F.lit(f"null:{c}")))
        reasons.append(F.when(bad[c], F.lit(f"invalid:{c}")))
        if c in ent.max_length:
            reasons.append(
                F.when(trimmed_length(F.col(f"_raw_{c}")) > ent.max_length[c], F.lit(f"too_long:{c}"))
            )
    return staged.select(
        *[c for c in records.columns],
        *ent.columns,
        invalidos.alias("invalidos"),
        _reason_list(reasons).alias("motivos"),
    )
