"""Command line: ``python -m meteolake <command>``.

* ``list`` prints the available queries.
* ``run NAME DATA_DIR OUTPUT`` runs one query over a folder of raw tables
  (``observation_polls``, ``station_polls``, ``landing_files``) and writes its
  result as Parquet to OUTPUT.
  DATA_DIR may also be a warehouse; climate queries then read its stored tables.
* ``refresh [DATA_DIR] WAREHOUSE`` rebuilds and checks the seven derived tables
  of WAREHOUSE from the documents landed there, and from the raw tables of
  DATA_DIR if given. It prints the check report; the exit code is 1 when a
  check fails.
* ``land FOLDER WAREHOUSE`` lands the files of ``FOLDER/observations`` and
  ``FOLDER/stations`` into the raw logs of WAREHOUSE and counts what became of
  them.
* ``check WAREHOUSE`` runs the declared checks on the stored tables and lists
  the days on which they disagree; the exit code is 1 when a check fails or a
  day is inconsistent.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from meteolake.config import build_session
from meteolake.plans import (
    bulletin,
    climate,
    corrections,
    delivery,
    fire_danger,
    ingest,
    learning,
    monitoring,
    observations,
    point_in_time,
    publish,
    refresh,
    reliability,
    station_geo,
    station_series,
    stations,
    stored,
    summaries,
    weather_fields,
)
from meteolake.sources.store import Warehouse
from meteolake.streaming import landing as stream_landing
from meteolake.streaming import observations as stream_observations
from meteolake.streaming import silence

MODULES = [
    observations,
    stations,
    delivery,
    refresh,
    ingest,
    climate,
    monitoring,
    station_geo,
    publish,
    learning,
    reliability,
    stored,
    fire_danger,
    stream_landing,
    stream_observations,
    point_in_time,
    summaries,
    silence,
    bulletin,
    corrections,
    station_series,
    weather_fields,
]


def available_queries() -> dict[str, Callable]:
    """Query name -> function of (spark, data_dir), from every ``*_job`` of the query modules."""
    return {
        name.removesuffix("_job"): getattr(module, name)
        for module in MODULES
        for name in dir(module)
        if name.endswith("_job")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meteolake", description="Weather-station analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="print the available queries")
    run = commands.add_parser("run", help="run one query and write its result as Parquet")
    run.add_argument("name", choices=sorted(available_queries()))
    run.add_argument("data_dir")
    run.add_argument("output")
    rebuild = commands.add_parser("refresh", help="rebuild and check the derived tables")
    rebuild.add_argument("data_dir", nargs="?")
    rebuild.add_argument("warehouse")
    land = commands.add_parser("land", help="land the files of a folder into the raw logs")
    land.add_argument("folder")
    land.add_argument("warehouse")
    check = commands.add_parser("check", help="check the stored tables")
    check.add_argument("warehouse")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available_queries())))
        return 0
    spark = build_session()
    if args.command == "run":
        available_queries()[args.name](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
        return 0
    if args.command == "land":
        ingest.land_folder(Warehouse(spark, args.warehouse), args.folder).groupBy("feed", "landed", "reason").count().show()
        return 0
    if args.command == "check":
        warehouse = Warehouse(spark, args.warehouse)
        checks = refresh.stored_quality_checks(warehouse)
        checks.show(truncate=False)
        differing = stored.warehouse_reconciliation(warehouse).where("not consistent").checkpoint()
        differing.orderBy("dt").show()
        return 0 if checks.where("not passed").isEmpty() and differing.isEmpty() else 1
    warehouse = Warehouse(spark, args.warehouse)
    result = refresh.checked_refresh(warehouse, *refresh.raw_history(warehouse, args.data_dir))
    result.checks.show(truncate=False)
    return 0 if result.passed else 1


if __name__ == "__main__":
    sys.exit(main())
