"""Load a watched folder completely, and clear it: loaded files to one folder, failed ones to another.

A file source passes over files that are empty when it lists the folder, and does not come
back when they are filled later.  ``FolderInboxLoader`` takes these files itself, once they
have not changed for a while.

Files that belong to no table, or repeat a name, stay in the inbox.  A file moves only after
its rows or its quarantine record are stored.  The load audit is the list of what is to be
moved: when a stream stops between two moves, its next micro-batch moves the rest.  The
three folders must lie on one file system that renames files in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from condoflow.plans.warehouse import Warehouse
from condoflow.sources.folders import folder_files, hadoop_path
from condoflow.sources.inbox import INBOX_SCHEMA, read_inbox_files
from condoflow.streaming.inbox_loader import AUDIT, AUDIT_SCHEMA, InboxLoader, read_aux

#: A file that the source passed over is taken when it has not changed for so many seconds.
QUIET_SECONDS = 600


class FolderInboxLoader(InboxLoader):
    """An ``InboxLoader`` for the files of folder ``inbox`` that leaves none of them out."""

    def __init__(self, warehouse: Warehouse, inbox: str, quiet_seconds: int = QUIET_SECONDS, **options: str):
        super().__init__(warehouse, **options)
        self.inbox = inbox
        self.quiet_seconds = quiet_seconds
        self.drained = False

    def _passed_over(self, load_id: str) -> list[Row]:
        """Unchanged files without an audit row that the source will not deliver.

        It delivers the oldest files first, so until it is drained these are the ones older
        than the newest file of an earlier load.
        """
        audit = read_aux(self.wh, AUDIT, AUDIT_SCHEMA, exclude_load=load_id)
        latest = F.current_timestamp().cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(self.quiet_seconds))
        files = folder_files(self.wh.spark, self.inbox).where(F.col("chegada") <= latest)
        if not self.drained:
            newest = audit.agg(F.max("chegada")).first()[0]
            files = files.where(F.col("chegada") < F.lit(newest))
        return files.join(audit.select("arquivo"), "arquivo", "left_anti").collect()

    def _lines(self, batch: DataFrame, load_id: str, name: str = "lines") -> DataFrame:
        lines, rest = super()._lines(batch, load_id, name), self._passed_over(load_id)
        empty = [(f.arquivo, f.chegada, "") for f in rest if not f.tamanho]
        if empty:
            lines = lines.unionByName(super()._lines(self.wh.spark.createDataFrame(empty, INBOX_SCHEMA), load_id, f"{name}-empty"))
        filled = [str(hadoop_path(self.wh.spark, self.inbox, f.arquivo)[0]) for f in rest if f.tamanho]
        if filled:
            lines = lines.unionByName(super()._lines(read_inbox_files(self.wh.spark, filled), load_id, f"{name}-filled"))
        return lines

    def finish(self) -> None:
        self.drained, load_id = True, f"{self.stream_id}-rest-{uuid.uuid4().hex}"
        if self._passed_over(load_id):
            self.process(self.wh.spark.createDataFrame([], INBOX_SCHEMA), load_id)
        self.drained = False


class ClearingInboxLoader(FolderInboxLoader):
    """A ``FolderInboxLoader`` that moves the files out of the inbox once they are settled."""

    def __init__(self, warehouse: Warehouse, inbox: str, loaded: str, failed: str, **options: str):
        super().__init__(warehouse, inbox, **options)
        self.folders = {"loaded": loaded, "quarantined": failed}
        for folder in self.folders.values():
            path, fs = hadoop_path(warehouse.spark, folder)
            fs.mkdirs(path)

    def process(self, batch: DataFrame, load_id: str) -> None:
        super().process(batch, load_id)
        self._clear()

    def finish(self) -> None:
        super().finish()
        self._clear()

    def _clear(self) -> None:
        """Move every settled file that still lies in the inbox as it was when it was read."""
        settled = read_aux(self.wh, AUDIT, AUDIT_SCHEMA).where(F.col("status") != "ignored")
        there = folder_files(self.wh.spark, self.inbox).join(settled, ["arquivo", "chegada"])
        # Looking up the file system and its classes takes ten times as long as a move, so it is done once.
        inbox, fs = hadoop_path(self.wh.spark, self.inbox)
        folders = {status: hadoop_path(self.wh.spark, folder)[0] for status, folder in self.folders.items()}
        new_path = self.wh.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for row in there.select("arquivo", "status").toLocalIterator():
            source, target = new_path(inbox, row["arquivo"]), new_path(folders[row["status"]], row["arquivo"])
            if fs.exists(target) or not fs.rename(source, target):
                raise FileExistsError(f"cannot move {source} to {target}")
