"""Command line: create the warehouse, land raw extracts, run a night or a backfill.

    python -m layercake create-tables --warehouse /data/wh
    python -m layercake land --warehouse /data/wh --raw /data/raw
    python -m layercake run-day --warehouse /data/wh [--dt 2025-06-30]
    python -m layercake backfill --warehouse /data/wh [--start ...] [--end ...]
    python -m layercake load-files --warehouse /data/wh --files /data/landing

Under spark-submit the cluster's session settings apply; locally a session
with the recommended settings is built.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import SparkSession

from layercake.plans import nightly
from layercake.schemas import KPI_COLUMNS
from layercake.session import RECOMMENDED_CONF, ensure_checkpoint_dir
from layercake.sources import landing
from layercake.sources.storage import Warehouse
from layercake.sources.tables import read_raw_table

RAW = ("ods_category", "ods_user", "ods_product", "ods_order")


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("layercake")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="layercake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("create-tables", "land", "run-day", "backfill", "load-files"):
        p = sub.add_parser(name)
        p.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
        p.add_argument("--prefix", default="", help="prefix of the layer namespaces")
        if name == "create-tables":
            p.add_argument("--reset", action="store_true", help="drop and declare the tables anew; stored files stay")
        if name == "land":
            p.add_argument("--raw", required=True, help="folder of raw extracts as Parquet tables")
        if name == "run-day":
            p.add_argument("--dt", default=None, help="load day yyyy-MM-dd (default: yesterday)")
        if name == "backfill":
            p.add_argument("--start", default=None)
            p.add_argument("--end", default=None)
        if name == "load-files":
            p.add_argument("--files", required=True, help="folder of delivered CSV files")
    args = parser.parse_args(argv)

    spark = _session()
    wh = Warehouse(spark, args.warehouse, prefix=args.prefix)
    if args.command == "create-tables":
        print("created:", ", ".join(wh.create_tables(reset=args.reset)) or "nothing")
    elif args.command == "land":
        wh.create_tables()
        nightly.land_raw(wh, {t: read_raw_table(spark, args.raw, t) for t in RAW})
    elif args.command == "run-day":
        nightly.run_day(wh, args.dt).select(*KPI_COLUMNS).show(truncate=False)
    elif args.command == "backfill":
        print("days loaded:", nightly.backfill(wh, args.start, args.end).count(), "in", wh.qualified("ads_daily_kpi"))
    elif args.command == "load-files":
        wh.create_tables()
        report = f"{args.warehouse.rstrip('/')}/landing_reports/{uuid.uuid4().hex}"
        landing.load_delivered(wh, landing.read_lines(spark, args.files)).write.option("header", True).csv(report)
        print("report per file:", report)


if __name__ == "__main__":
    main()
