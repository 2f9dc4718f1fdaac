"""Keyed table operations that store their result in a ``Warehouse``.

Parquet cannot update or delete in place, and a table cannot be overwritten
by a plan that still reads it.  Updates and deletes therefore find the loads that
hold a row to change, write the new rows of these loads to the shared work folder,
and then replace them.  All other loads stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoflow.model import entity
from condoflow.operators import rows
from condoflow.operators.current import current_rows
from condoflow.plans.warehouse import LOAD_ID, Warehouse
from condoflow.session import settle


def current_table(wh: Warehouse, name: str) -> DataFrame:
    ent = entity(name)
    return current_rows(rows.public_columns(wh.read(name)), ent)


def insert_rows(wh: Warehouse, name: str, new_rows: DataFrame, order: list[Column]) -> DataFrame:
    """Append ``new_rows`` (no key) with keys continuing after the last key issued.

    Returns the inserted rows with their keys.
    """
    ent = entity(name)
    load_id = f"insert-{uuid.uuid4().hex}"
    last = wh.last_issued(name)
    keyed = rows.with_new_keys(new_rows, ent.key, order, last).select(ent.key, *ent.columns)
    keyed = keyed.checkpoint(eager=True)
    wh.write_load(name, keyed, load_id)
    top = keyed.agg(F.max(ent.key)).first()[0]
    if top is not None:
        wh.record_last_issued(name, int(top), load_id=f"{load_id}-keys")
    return keyed


def _change(wh: Warehouse, name: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to the loads with rows of these ``keys`` and store them; returns the stored table."""
    table, key = wh.read(name), entity(name).key
    touched = settle(table.join(keys.select(key), key, "left_semi").select(LOAD_ID).distinct(), "touched-loads")
    new = settle(change(table.join(touched, LOAD_ID, "left_semi")), "changed-loads")
    emptied = touched.join(new.select(LOAD_ID).distinct(), LOAD_ID, "left_anti")
    wh.rewrite_loads(name, new, [row[0] for row in emptied.toLocalIterator()])
    return rows.public_columns(wh.read(name))


def update_rows(wh: Warehouse, name: str, updates: DataFrame, columns: list[str]) -> DataFrame:
    """Set ``columns`` on matching keys and store the table; returns the stored table.

    A key supplied twice has no single new value, so it is refused before anything is written.
    """
    ent = entity(name)
    if not updates.dropna(subset=[ent.key]).groupBy(ent.key).count().filter("count > 1").isEmpty():
        raise ValueError(f"updates of {name} name a {ent.key} more than once")
    return _change(wh, name, updates, lambda loads: rows.update_rows(loads, ent.key, updates, columns))


def delete_blockers(wh: Warehouse, name: str, keys: DataFrame) -> DataFrame:
    """Requested keys that current child rows still reference (no cascading delete)."""
    from condoflow.model import children_of

    ent = entity(name)
    children = [
        (current_table(wh, child.name), fk)
        for child in children_of(name)
        for fk, parent in child.parents
        if parent == name and wh.exists(child.name)
    ]
    if not children:
        return keys.select(F.col(keys.columns[0]).alias(ent.key)).limit(0).withColumn(
            "referencias", F.lit(0).cast("bigint")
        )
    return rows.delete_blockers(keys, ent.key, children)


def delete_rows(wh: Warehouse, name: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete requested keys unless referenced; returns (stored table, blocked keys)."""
    ent = entity(name)
    blockers = delete_blockers(wh, name, keys).checkpoint(eager=True)
    wanted = keys.select(F.col(keys.columns[0]).alias(ent.key))
    return _change(wh, name, wanted, lambda loads: rows.delete_rows(loads, ent.key, keys, blockers)), blockers
