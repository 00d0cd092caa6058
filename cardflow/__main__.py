"""Command line: list the jobs, run one over a folder of tables, or bring the
stored layers up to date with the feed.

    python -m cardflow list
    python -m cardflow run fraud_by_card --root /data/lake --output /data/reports/fraud_by_card
    python -m cardflow run hourly_volume --root /data/lake --show 20
    python -m cardflow chain --source /data/landing --rates /data/exchange_rates --lake /data/cards

Run it through spark-submit (or with a SparkSession already configured) so
the cluster's settings, including spark.checkpoint.dir, apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cardflow.jobs import JOBS
from cardflow.streaming.medallion import MedallionPaths, layer_counts, run_medallion


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cardflow", description="Card-transaction lakehouse jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--root", required=True, help="folder holding the input tables as <name>.parquet")
    run.add_argument("--output", help="write the result here")
    run.add_argument("--format", default="parquet", help="output format (default parquet)")
    run.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    chain = sub.add_parser("chain", help="take what is new in the feed through bronze, silver and gold, then stop; "
                           "the next run goes on where this one ended")
    chain.add_argument("--source", default="", help="feed folder, or topic for kafka")
    chain.add_argument("--format", default="parquet", help="parquet (default), kafka or eventhubs")
    chain.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="source option, repeatable")
    chain.add_argument("--rates", required=True, help="table of exchange rates")
    chain.add_argument("--lake", required=True, help="folder of the chain's tables and checkpoints")
    chain.add_argument("--table-format", default="parquet", help="file format of the chain's tables (default parquet)")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    session = spark or SparkSession.builder.appName(f"cardflow-{getattr(args, 'job', 'chain')}").getOrCreate()
    if args.command == "chain":
        paths, options = MedallionPaths(args.lake, args.table_format), dict(o.split("=", 1) for o in args.option)
        run_medallion(session, args.source, session.read.parquet(args.rates), paths, args.format, options)
        layer_counts(session, paths).show()
        return 0
    result = JOBS[args.job](session, args.root)
    if args.output:
        result.write.format(args.format).mode(args.mode).save(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
