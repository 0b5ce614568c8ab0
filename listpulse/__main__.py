"""Command line: one-shot scrapes and history appends.

    python -m listpulse scrape  --tables DIR --out DIR [--as-of TS] [--filters JSON] [--prefix P]
    python -m listpulse history --tables DIR --history DIR [--as-of TS] [--filters JSON]

``scrape`` writes the snapshot table to ``<out>/snapshot`` and the exposition
text to ``<out>/metrics``; ``history`` appends the snapshot to a history table.
``--filters`` takes the named-filter configuration text (a JSON object of name
to excluded list ids). ``--jdbc-url`` reads a live database instead of files,
with the password from the environment variable ``LISTPULSE_DB_PASSWORD``.
Without ``--as-of`` the scrape measures the current UTC time.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

from listpulse.functions.timefns import to_datetime, utc_now
from listpulse.operators.filters import FilterConfigError, parse_filter_config
from listpulse.plans.exposition import write_exposition
from listpulse.plans.snapshot import run_scrape
from listpulse.session import build_session
from listpulse.sinks.history_table import append_snapshot
from listpulse.sources.jdbc import RangeSplit, jdbc_tables
from listpulse.sources.tables import parquet_tables

PASSWORD_VARIABLE = "LISTPULSE_DB_PASSWORD"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="listpulse", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["scrape", "history"])
    parser.add_argument("--tables", help="folder of <table>.parquet exports")
    parser.add_argument("--jdbc-url", help="JDBC URL of the list server's database")
    parser.add_argument("--jdbc-user", default=None)
    parser.add_argument(
        "--jdbc-split", action="append", default=[], metavar="TABLE=COLUMN:LOWER:UPPER:PARTS",
        help="read a large table in parallel ranges of a numeric column; may be repeated",
    )
    parser.add_argument("--out", help="output folder for scrape")
    parser.add_argument("--history", help="history table folder")
    parser.add_argument("--as-of", default=None)
    parser.add_argument("--filters", default=None)
    parser.add_argument("--prefix", default="")
    parser.add_argument("--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"])
    args = parser.parse_args(argv)
    logging.basicConfig(level=getattr(logging, args.log_level), format="%(asctime)s %(levelname)s %(message)s")
    try:
        filters = parse_filter_config(args.filters)
    except FilterConfigError as err:
        logging.error("%s", err)
        return 2
    spark = build_session()
    if args.jdbc_url:
        props = {k: v for k, v in (("user", args.jdbc_user), ("password", os.environ.get(PASSWORD_VARIABLE))) if v}
        tables = jdbc_tables(spark, args.jdbc_url, props, dict(map(RangeSplit.parse, args.jdbc_split)))
    elif args.tables:
        tables = parquet_tables(spark, args.tables)
    else:
        parser.error("give --tables or --jdbc-url")
    as_of = to_datetime(args.as_of) if args.as_of else utc_now()
    if args.command == "scrape":
        if not args.out:
            parser.error("scrape needs --out")
        run = run_scrape(spark, tables, as_of, filters, out_path=args.out)
        write_exposition(run.rows, f"{args.out.rstrip('/')}/metrics", args.prefix)
    else:
        if not args.history:
            parser.error("history needs --history")
        run = run_scrape(spark, tables, as_of, filters)
        append_snapshot(run.rows, args.history)
    logging.info("scrape %s: exporter_up=%d", as_of, int(run.up))
    return 0


if __name__ == "__main__":
    sys.exit(main())
