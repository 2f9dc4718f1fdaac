"""End-to-end pipelines: deliveries in, Parquet reports out."""

from __future__ import annotations

from pyspark.sql import DataFrame

from condoflow.model import TABLE_ORDER
from condoflow.plans import ingest, publish
from condoflow.plans.warehouse import Warehouse
from condoflow.streaming.inbox_loader import InboxLoader
from condoflow.streaming.runner import drain


def refresh_and_publish(wh: Warehouse, files: dict[str, str], reports_root: str) -> dict[str, int]:
    """Full refresh of the four tables from ``files``, then the three reports.

    Reports read only what was stored, so a rejected parent takes its
    children's transactions with it.  Rerunning on the same files gives the
    same tables and folders.
    """
    counts = ingest.full_refresh(wh, files)
    tables = {ent.name: wh.table(ent.name) for ent in TABLE_ORDER}
    publish.publish_reports(tables, reports_root)
    return counts


def load_inbox_and_publish(wh: Warehouse, inbox: DataFrame, checkpoint: str, reports_root: str) -> None:
    """Load every file waiting in the ``inbox`` stream, then replace the three report folders.

    Run again with no new files, it loads nothing and publishes the same rows.
    """
    drain(inbox, InboxLoader(wh), checkpoint)
    publish.publish_reports({ent.name: wh.table(ent.name) for ent in TABLE_ORDER}, reports_root)
