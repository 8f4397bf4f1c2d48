"""Command-line interface: ``python -m touchline <warehouse> <command>``."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from touchline import reports
from touchline.functions.cells import DATE_FORMATS
from touchline.plans.curated.load import load_folder, rebuild
from touchline.plans.curated.refresh import refresh
from touchline.plans.curated.repair import (
    QUARANTINED_MATCHES,
    repair_matches,
    compute_restatement,
)
from touchline.plans.curated.withdrawal import withdraw_batches
from touchline.plans.lake.compaction import compact_partitions
from touchline.plans.lake.history import LoadHistory
from touchline.plans.lake.intake import build_intake_report
from touchline.plans.lake.parsing import models_with_date_formats
from touchline.plans.lake.recovery import recover_dates
from touchline.plans.lake.search import find_documents
from touchline.plans.league.export import InvalidLabel, export_season, read_export
from touchline.plans.league.serving import register_standings
from touchline.session import build_session
from touchline.sources.dropped_files import PRICE_LISTS, WORKBOOKS, list_files
from touchline.sources.layouts import (
    DELIVERIES,
    LAKE,
    MATCHES,
    OFFERS,
    REJECTED_BATCHES,
    WITHDRAWN_BATCHES,
)
from touchline.sources.warehouse import Warehouse
from touchline.streaming.files import watch_folder
from touchline.streaming.runner import await_all

_APPEND_ONLY_TABLES = (
    LAKE,
    DELIVERIES,
    REJECTED_BATCHES,
    WITHDRAWN_BATCHES,
    QUARANTINED_MATCHES,
)


class _InvalidInputError(Exception):
    """Raised when a command is valid but its input fails validation."""


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "touchline", description="Football results and sponsorship"
    )
    parser.add_argument(
        "warehouse", help="folder that holds the tables; created if absent"
    )
    parser.add_argument(
        "--show", type=int, default=40, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        metavar="SPELLING",
        help=f"a further spelling of dates to accept: {', '.join(DATE_FORMATS)}, or a pattern "
        'such as "dd.MM.yyyy"; may be repeated',
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    check = subparsers.add_parser("check", help="tell what a load of a folder would do")
    load = subparsers.add_parser(
        "load", help="load all xlsx and CSV files below a folder"
    )
    watch = subparsers.add_parser(
        "watch", help="load the files that no earlier watch has loaded"
    )
    for subparser in (check, load, watch):
        subparser.add_argument("folder")
    watch.add_argument(
        "--every", metavar="INTERVAL", help='keep looking, as in "1 minute"'
    )

    subparsers.add_parser(
        "refresh", help="merge the lake's newest batches into the typed tables"
    )
    subparsers.add_parser(
        "rebuild", help="rebuild both typed tables from the whole lake"
    )
    subparsers.add_parser("compact", help="rewrite small appends as few files")
    repair = subparsers.add_parser(
        "repair", help="quarantine the matches that distort the reports"
    )
    withdraw = subparsers.add_parser(
        "withdraw", help="take batches back out of the typed tables"
    )
    withdraw.add_argument("batches", nargs="+", metavar="ID_FILE")
    lost_dates = subparsers.add_parser(
        "lost-dates", help="show what other spellings of dates recover"
    )
    search = subparsers.add_parser(
        "search", help="find the lake's documents that hold these cells"
    )
    search.add_argument("patterns", nargs="+", metavar="JSON_OBJECT")

    export = subparsers.add_parser("export", help="write one season's standings as CSV")
    export.add_argument("season", nargs="?")
    export.add_argument("--to", required=True, metavar="FOLDER")
    report = subparsers.add_parser(
        "report",
        help="print or save a report",
        epilog="\n".join(
            f"{name:26}{reports.summary(name)}" for name in reports.REPORTS
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report.add_argument("name", choices=reports.REPORTS, metavar="NAME")
    sql = subparsers.add_parser(
        "sql", help="query the tables, season_standings or season_table(..)"
    )
    sql.add_argument("statement")
    for subparser in (check, repair, lost_dates, search, report, sql):
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write all rows to a new folder"
        )
    parser.set_defaults(save=None)
    return parser


def _run_command(args: argparse.Namespace, warehouse: Warehouse) -> DataFrame | None:
    spark = warehouse.spark
    models = models_with_date_formats(args.date_format)
    match args.command:
        case "check":
            files = (
                list_files(spark, args.folder, file_type)
                for file_type in (WORKBOOKS, PRICE_LISTS)
            )
            return build_intake_report(*files)
        case "load":
            return load_folder(warehouse, args.folder, models)
        case "watch":
            await_all(watch_folder(warehouse, args.folder, args.every, models))
        case "refresh":
            if not refresh(warehouse, models=models).accepted:
                raise _InvalidInputError(
                    "a batch was refused; see the table refused_batches"
                )
        case "rebuild":
            rebuild(warehouse, models=models)
        case "compact":
            for table in _APPEND_ONLY_TABLES:
                print(
                    f"{table.name}: {len(compact_partitions(warehouse, table))} partitions rewritten"
                )
        case "repair":
            before_df = warehouse.read(MATCHES)
            repair_matches(warehouse)
            restatement_df = compute_restatement(
                before_df, warehouse.read(MATCHES), warehouse.read(OFFERS)
            )
            return restatement_df.where("restated")
        case "withdraw":
            batches = [
                (model.tag, batch_id) for model in models for batch_id in args.batches
            ]
            histories = [
                LoadHistory.of(warehouse.read(LAKE), model) for model in models
            ]
            withdraw_batches(
                warehouse,
                spark.createDataFrame(batches, WITHDRAWN_BATCHES.schema),
                histories,
            )
        case "lost-dates":
            return recover_dates(
                warehouse.read(LAKE), args.date_format or [*DATE_FORMATS]
            )
        case "search":
            patterns = {
                text: json.loads(text, parse_float=Decimal) for text in args.patterns
            }
            return find_documents(warehouse.read(LAKE), patterns)
        case "export":
            path = export_season(warehouse.read(MATCHES), args.season, args.to)
            print(path)
            return read_export(spark, path)
        case "report":
            return reports.run_report(warehouse, args.name)
        case "sql":
            warehouse.expose(MATCHES, OFFERS, *_APPEND_ONLY_TABLES)
            register_standings(spark, MATCHES.name)
            return spark.sql(args.statement)
    return None


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 for a rejected refresh or an invalid label."""
    args = _build_parser().parse_args(argv)
    try:
        result_df = _run_command(args, Warehouse(build_session(), args.warehouse))
    except (InvalidLabel, _InvalidInputError) as error:
        print(error, file=sys.stderr)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)
    return 0
