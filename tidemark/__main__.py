"""Command line for the whole jobs, e.g. under spark-submit (ship the package
with --py-files) or locally with python -m:

    spark-submit --py-files tidemark.zip tidemark/__main__.py daily-report STORES CATALOGUE OUT --day 2026-03-05
    python -m tidemark leaderboard "ARCHIVE/*.json.gz" STAFF.txt OUT
    python -m tidemark load-transactions DATA_DIR TABLE_DIR
    python -m tidemark load-catalogue DATA_DIR TABLE_DIR
    python -m tidemark job product_revenue_report DATA_DIR OUT

``job`` runs any job function of ``tidemark.plans`` over a folder of raw
tables and writes its result as Parquet to OUT.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.plans import activity, keyed, loads, reports, retail
from tidemark.session import recommended_conf
from tidemark.sources.tables import read_table

JOB_MODULES = (retail, activity, keyed, reports)


def _session(app: str) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _job(name: str):
    """A job function defined in one of the job modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("daily-report", help="daily retail report over folders of store and catalogue files")
    p.add_argument("stores")
    p.add_argument("catalogue")
    p.add_argument("out")
    p.add_argument("--day", required=True)
    p = sub.add_parser("leaderboard", help="allowlisted push leaderboard over raw archive files")
    p.add_argument("archive")
    p.add_argument("allowlist")
    p.add_argument("out")
    p.add_argument("--top", type=int, default=10)
    for name in ("load-transactions", "load-catalogue"):
        p = sub.add_parser(name, help="idempotent load of raw line tables")
        p.add_argument("data_dir")
        p.add_argument("table_dir")
    p = sub.add_parser("job", help="run one job over a folder of raw tables and write Parquet")
    p.add_argument("name")
    p.add_argument("data_dir")
    p.add_argument("out")
    args = parser.parse_args(argv)
    job = _job(args.name) if args.command == "job" else None

    spark = _session(f"tidemark-{args.command}")
    if args.command == "daily-report":
        print(reports.run_daily_retail_job(spark, args.stores, args.catalogue, args.out, args.day))
    elif args.command == "leaderboard":
        print(reports.run_push_leaderboard_job(spark, args.archive, args.allowlist, args.out, n=args.top))
    elif args.command == "load-transactions":
        print(loads.load_transactions(spark, read_table(spark, args.data_dir, "txn_lines"), args.table_dir))
    elif args.command == "load-catalogue":
        print(loads.load_catalogue(spark, read_table(spark, args.data_dir, "product_lines"), args.table_dir))
    else:
        job(spark, args.data_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
