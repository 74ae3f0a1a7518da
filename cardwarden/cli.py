"""Load landed files into the card warehouse, report fraud, and run analyses."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from cardwarden import catalog
from cardwarden.plans.backfill import run_backfill
from cardwarden.plans.daily import RunResult, run_daily
from cardwarden.session import build_session
from cardwarden.sources.database import JdbcSource
from cardwarden.sources.dataset import read_source_tables
from cardwarden.sources.inputs import Feeds, SourceTables
from cardwarden.sources.landing import read_landing, stream_transaction_files
from cardwarden.storage.table import ROWS_PER_FILE
from cardwarden.streaming.loads import TransactionIngest
from cardwarden.streaming.watchers import STREAM_JOBS, create_stream_job
from cardwarden.warehouse.layout import Warehouse
from cardwarden.warehouse.maintenance import compact_fact, roll_back_files

# Exit code for a run that completed but rejected a file or an extract.
EXIT_PARTIAL_REJECTION = 3

# Maps each job date parameter to the `job` command option that supplies it.
DATE_OPTIONS = {
    "report_dt": "report_date",
    "run_dt": "report_date",
    "as_of": "as_of",
    "earlier_dt": "as_of",
    "file_dt": "file_date",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardwarden").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's tables"
    )
    paths_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    paths_parser.add_argument(
        "--landing", required=True, help="folder where the feeds' files land"
    )

    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    date_parser = argparse.ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--report-date", default=date.today(), help="default: today", **date_kwargs
    )

    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--database", type=Path, help="JSON file with the database's JDBC settings"
    )
    source_group.add_argument(
        "--extracts", help="folder with src_clients, src_accounts and src_cards"
    )

    add_command("daily", _run_daily, paths_parser, source_parser, date_parser)
    add_command("backfill", _run_backfill, paths_parser, source_parser)
    add_command("ingest", _run_ingest, paths_parser)
    add_command("publish", _run_publish, warehouse_parser)
    compact_parser = add_command("compact", _compact, warehouse_parser)
    compact_parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    withdraw_parser = add_command("withdraw", _run_withdraw, paths_parser)
    withdraw_parser.add_argument(
        "--file-date", required=True, help="date in the files' names", **date_kwargs
    )
    watch_parser = add_command("watch", _run_watch, warehouse_parser)
    watch_parser.add_argument("name", choices=STREAM_JOBS)
    watch_parser.add_argument(
        "--arrivals", required=True, help="folder where Parquet files arrive"
    )
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )
    add_command("jobs", _list_jobs)
    job_parser = add_command("job", _run_job, date_parser)
    job_parser.add_argument("name", choices=catalog.all_jobs(), metavar="name")
    job_parser.add_argument(
        "--dataset", required=True, help="folder of the dataset's Parquet tables"
    )
    job_parser.add_argument(
        "--output", help="new folder for the result; without it some rows are shown"
    )
    job_parser.add_argument(
        "--as-of", help="the day that a model or comparison starts from", **date_kwargs
    )
    job_parser.add_argument(
        "--file-date", help="the business date that a job singles out", **date_kwargs
    )
    return parser


def _run_daily(arguments: argparse.Namespace) -> int:
    """load all landed files and report new fraud"""
    return _get_exit_code(
        [run_daily(*_build_run_inputs(arguments), arguments.report_date)]
    )


def _run_backfill(arguments: argparse.Namespace) -> int:
    """backfill several days of landed files, one run per day"""
    return _get_exit_code(run_backfill(*_build_run_inputs(arguments)))


def _run_ingest(arguments: argparse.Namespace) -> None:
    """append newly landed transaction files to the fact table between daily runs"""
    spark = build_session()
    stream_df = stream_transaction_files(spark, arguments.landing)
    TransactionIngest(Warehouse(spark, arguments.warehouse)).catch_up(stream_df)


def _run_publish(arguments: argparse.Namespace) -> None:
    """refresh the plain Parquet exports for downstream tools"""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    warehouse.publish()
    print(f"published under {warehouse.published}")


def _compact(arguments: argparse.Namespace) -> None:
    """compact the fact table's small files and print the obsolete directories"""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    for obsolete_dir in compact_fact(warehouse, arguments.rows_per_file):
        print(obsolete_dir)


def _run_withdraw(arguments: argparse.Namespace) -> None:
    """roll back one business date's transaction files from the fact table"""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    landed_df = read_landing(warehouse.spark, arguments.landing).transactions
    loaded_df = landed_df.join(
        warehouse.consumed_files.read(), "file_name", "left_semi"
    )
    roll_back_files(warehouse, loaded_df, arguments.file_date).groupBy(
        "action"
    ).count().show()


def _run_watch(arguments: argparse.Namespace) -> None:
    """run a streaming job that updates alerts or metrics as rows arrive"""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    job, stream_df = create_stream_job(arguments.name, warehouse, arguments.arrivals)
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    job.start(stream_df, **trigger).awaitTermination()


def _list_jobs(_: argparse.Namespace) -> None:
    """list the jobs that run over a dataset directory"""
    for package in catalog.PACKAGES:
        print(f"{package}:")
        for name, job in catalog.jobs_of(package).items():
            print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """run one job over a dataset directory"""
    job = catalog.all_jobs()[arguments.name]
    date_kwargs = {}
    for name in DATE_OPTIONS.keys() & inspect.signature(job).parameters:
        date_kwargs[name] = getattr(arguments, DATE_OPTIONS[name])
        if date_kwargs[name] is None:
            raise SystemExit(
                f"{arguments.name} needs --{DATE_OPTIONS[name].replace('_', '-')}"
            )
    result_df = job(build_session(), arguments.dataset, **date_kwargs)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _build_run_inputs(
    arguments: argparse.Namespace,
) -> tuple[Feeds, SourceTables, Warehouse]:
    spark = build_session()
    warehouse = Warehouse(spark, arguments.warehouse)
    feeds = read_landing(spark, arguments.landing, skip=warehouse.consumed_files.read())
    return feeds, _read_source_tables(spark, arguments), warehouse


def _read_source_tables(
    spark: SparkSession, arguments: argparse.Namespace
) -> SourceTables:
    if arguments.extracts:
        return read_source_tables(spark, arguments.extracts)
    return JdbcSource(**json.loads(arguments.database.read_text())).read_source_tables(
        spark
    )


def _get_exit_code(results: Sequence[RunResult]) -> int:
    for result in results:
        print(
            f"reported under {result.report_dt}; rejected: {result.rejected or 'nothing'}"
        )
    return EXIT_PARTIAL_REJECTION if any(result.rejected for result in results) else 0
