"""Command line: run one stage, or the whole pipeline, on a warehouse folder.

    python -m condoflow ingest   --warehouse W --files condominios=a.csv imoveis=b.csv ...
    python -m condoflow report   --warehouse W [--out DIR]       (no --out: preview only)
    python -m condoflow report   --jdbc URL [--out DIR]          (tables of a database)
    python -m condoflow pipeline --warehouse W --out DIR --files ...
    python -m condoflow stream   --warehouse W --inbox DIR --checkpoint DIR [--route header] [--once]
                                [--archive DIR --failed DIR]

``ingest`` recreates the four tables and loads one keyless CSV per entity,
parents first; ``report`` computes the three reports from the stored tables,
or from those of a database, and writes them as Parquet folders; ``pipeline`` does both; ``stream``
watches an inbox folder and loads arriving files as they come.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from condoflow.model import TABLE_ORDER
from condoflow.operators.ordering import preview_top_rows
from condoflow.plans import ingest, publish
from condoflow.plans.pipeline import refresh_and_publish
from condoflow.plans.database import DatabaseWarehouse
from condoflow.plans.warehouse import Warehouse
from condoflow.session import build_session


def _pairs(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if not value:
            raise SystemExit(f"expected name=value, got {pair!r}")
        out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="condoflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("stage", choices=["ingest", "report", "pipeline", "stream"])
    parser.add_argument("--warehouse", help="folder holding the entity tables")
    parser.add_argument("--jdbc", help="database URL of the entity tables; the warehouse folder then keeps audit and quarantine only")
    parser.add_argument("--jdbc-options", nargs="*", default=[], help="name=value pairs such as driver=... and user=...")
    parser.add_argument("--jdbc-reads", type=int, default=8, help="parallel key ranges read per table")
    parser.add_argument("--files", nargs="*", default=[], help="table=path pairs of keyless CSV files")
    parser.add_argument("--out", help="folder for the report Parquet folders")
    parser.add_argument("--inbox", help="folder the stream watches")
    parser.add_argument("--checkpoint", help="stream checkpoint folder")
    parser.add_argument("--archive", help="folder the stream moves committed inbox files to")
    parser.add_argument("--failed", help="folder for files that failed; --archive then gets the loaded ones only")
    parser.add_argument("--route", choices=["name", "header"], default="name")
    parser.add_argument("--max-files", type=int, default=100, help="files per micro-batch")
    parser.add_argument("--once", action="store_true", help="process what the inbox holds, then stop")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    if args.failed and not args.archive:
        parser.error("--failed needs --archive for the loaded files")
    if not (args.warehouse or args.jdbc and args.stage == "report"):
        parser.error("name a --warehouse folder" + " or a --jdbc URL" * (args.stage == "report"))

    existing = SparkSession.getActiveSession()
    spark = build_session("condoflow", args.master)
    if args.jdbc and args.stage != "report":
        wh = DatabaseWarehouse(spark, args.warehouse, args.jdbc, _pairs(args.jdbc_options), args.jdbc_reads)
    else:
        wh = Warehouse(spark, args.warehouse) if args.warehouse else None

    if args.stage == "ingest":
        counts = ingest.full_refresh(wh, _pairs(args.files))
        for name, n in counts.items():
            print(f"{name}: {n} rows stored")
    elif args.stage == "report":
        if args.jdbc:
            tables = publish.database_tables(spark, args.jdbc, _pairs(args.jdbc_options), args.jdbc_reads)
        else:
            tables = {e.name: wh.table(e.name) for e in TABLE_ORDER}
        if args.out:
            for name, path in publish.publish_reports(tables, args.out).items():
                print(f"{name}: {path}")
        else:
            for name, report in publish.compute_reports(tables).items():
                key = [c for c in report.columns if c != "vl_transacoes"][-1]
                print(name)
                preview_top_rows(report, key).show(20, truncate=False)
    elif args.stage == "pipeline":
        if not args.out:
            raise SystemExit("pipeline needs --out")
        counts = refresh_and_publish(wh, _pairs(args.files), args.out)
        for name, n in counts.items():
            print(f"{name}: {n} rows stored")
    else:
        from condoflow.sources.inbox import inbox_folder_stream
        from condoflow.streaming.clearing import ClearingInboxLoader, FolderInboxLoader
        from condoflow.streaming.runner import drain, start_inbox_stream

        if not (args.inbox and args.checkpoint):
            raise SystemExit("stream needs --inbox and --checkpoint")
        wh.create([e.name for e in TABLE_ORDER])
        source = inbox_folder_stream(spark, args.inbox, args.max_files, None if args.failed else args.archive)
        if args.failed:
            loader = ClearingInboxLoader(wh, args.inbox, args.archive, args.failed, route=args.route)
        else:
            loader = FolderInboxLoader(wh, args.inbox, route=args.route)
        if args.once:
            drain(source, loader, args.checkpoint)
        else:
            start_inbox_stream(source, loader, args.checkpoint, available_now=False, processing_time="30 seconds").awaitTermination()
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
