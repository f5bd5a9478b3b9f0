"""Launches the load and the retention of stored tables with arguments.

    spark-submit ledgerloom/__main__.py load --source /landing/2020-12-31 --warehouse /warehouse --load-date 2020-12-31
    spark-submit ledgerloom/__main__.py retention --warehouse /warehouse --table core_cash_in --results /results --load-date 2020-12-31
"""

from __future__ import annotations

import argparse
import json
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerloom.plans import ingest, retention
from ledgerloom.session import today_utc

#: The product and the column of the user of each stored table that retention is kept for.
TABLES = {f"core_{product}": (product, "user_id") for product in ("cash_in", "cash_out", "p2p")}
TABLES["remittances_movements"] = ("remittances", "created_by_user")


def main(arguments: Sequence[str] | None = None) -> dict[str, int]:
    """Run the command, print the rows written by table, and return them."""
    parser = argparse.ArgumentParser(prog="ledgerloom", description="Payment jobs on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("load", help="load the three sources of a folder into the warehouse")
    load.add_argument("--source", required=True, help="folder of the exports")
    load.add_argument("--targets", nargs="+", choices=ingest.TARGETS, default=ingest.TARGETS)
    series = commands.add_parser("retention", help="take a load of a stored table into its daily retention")
    series.add_argument("--table", required=True, choices=sorted(TABLES))
    series.add_argument("--results", required=True, help="folder of the results tables")
    for command in (load, series):
        command.add_argument("--warehouse", required=True)
        command.add_argument("--load-date", default=today_utc(), help="YYYY-MM-DD, today in UTC by default")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName(f"ledgerloom {given.command}").getOrCreate()
    if given.command == "load":
        written = ingest.ingest(spark, given.source, given.warehouse, given.load_date, given.targets)
    else:
        ingest.register_warehouse_views(spark, given.warehouse)
        product, user = TABLES[given.table]
        state = os.path.join(given.results, "_state")
        written = retention.stored_table_retention(spark, given.table, product, given.results, state, given.load_date, user)
    print(json.dumps(written))
    return written


if __name__ == "__main__":
    main()
