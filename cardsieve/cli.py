"""The command line. A command exits with status 1 if an input is missing or a gate fails."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs import JOBS
from cardsieve.plans.compaction import DEFAULT_TARGET_BYTES, compact_table
from cardsieve.plans.erasure import erase_clients, list_folders_to_purge
from cardsieve.plans.incremental import Deliveries, update_warehouse
from cardsieve.plans.load import (
    SOURCES,
    Source,
    column_census,
    load_sources,
    table_census,
)
from cardsieve.plans.refresh import DEFAULT_RETRY_DELAY, Refresh
from cardsieve.plans.validation import (
    EXPECTED_BAND,
    Band,
    FraudRateError,
    enforce_fraud_rate,
)
from cardsieve.session import build_session
from cardsieve.sources.csv_files import detect_types, read_csv
from cardsieve.sources.csv_lines import load_lines, read_lines
from cardsieve.sources.layout import GRAINS
from cardsieve.sources.tables import Tables
from cardsieve.streaming.jobs import STREAMS

log = logging.getLogger("cardsieve")

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# How an option's text is read, by the type of its default.
_OPTION_TYPES = {int: int, date: date.fromisoformat, Band: Band.parse}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.command(build_session(), options)
    except (FraudRateError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a CSV delivery, rebuild the optimized fact table and validate it; resumes a stopped refresh."""
    job = Refresh(
        spark,
        options.raw_dir,
        options.warehouse_dir,
        band=options.band,
        sources=_configure_sources(options),
        grain=options.grain,
        retry_delay=timedelta(seconds=options.retry_seconds),
    )
    job.run()
    return job.summary()


def update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge corrections, late verdicts and resent transactions into a warehouse, then summarise and validate it."""
    deliveries = Deliveries.of(Tables(spark, options.delivery_dir))
    return update_warehouse(
        Tables(spark, options.warehouse_dir), deliveries, options.band
    ).orderBy("month")


def erase(spark: SparkSession, options: Namespace) -> DataFrame:
    """Erase the clients whose cards all expired before a date, and list the old folders that must still be removed."""
    counts = erase_clients(spark, options.warehouse_dir, options.cutoff)
    for folder in list_folders_to_purge(spark, options.warehouse_dir):
        print(folder)
    return counts


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the raw tables with a CSV delivery, and report the rows loaded."""
    return load_sources(
        spark,
        options.raw_dir,
        options.warehouse_dir,
        _configure_sources(options),
        options.skip_missing,
    )


def census(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the rows and the null cells of each loaded table, or of each column."""
    return (column_census if options.columns else table_census)(
        spark, options.warehouse_dir
    )


def salvage(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load transaction CSV files that hold broken records, and count the quarantined ones by reason."""
    _, quarantine = load_lines(
        read_lines(spark, options.path), Tables(spark, options.warehouse_dir)
    )
    return (
        quarantine.read()
        .groupBy("file_name", "reason")
        .count()
        .orderBy("file_name", "reason")
    )


def detect(spark: SparkSession, options: Namespace) -> DataFrame:
    """Detect the column types of a CSV source."""
    return detect_types(read_csv(spark, options.path, None, options.multiline))


def validate(spark: SparkSession, options: Namespace) -> None:
    """Fail unless the overall fraud rate lies in the band."""
    tables = Tables(spark, options.data_dir)
    enforce_fraud_rate(tables.transactions, tables.labels, options.band)


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL statement on the folder's tables."""
    Tables(spark, options.data_dir).create_views()
    return spark.sql(options.statement)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a warehouse table current from the deliveries in an inbox."""
    STREAMS[options.name](
        options.inbox_dir, Tables(spark, options.warehouse_dir), options.every
    ).awaitTermination()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files that appends have left in a table, and list the folders no longer in use."""
    table = Tables(spark, options.warehouse_dir).stored(options.table)
    counts = compact_table(table, options.target_mb * 2**20)
    log.info(
        "Compacted %d partitions", counts.where("files_after < files_before").count()
    )
    for folder in table.unused_folders():
        print(folder)


def run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report, audit, detection rule, model or maintenance job."""
    job = JOBS[options.name]
    return job(
        spark,
        options.data_dir,
        **{name: getattr(options, name) for name in _get_job_defaults(job)},
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cardsieve", description="Card-fraud warehouse jobs on Apache Spark."
    )
    parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=200,
        help="otherwise, print this many rows of it",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *arguments: str) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arguments:
            subparser.add_argument(name)
        return subparser

    refreshing = add(refresh, "raw_dir", "warehouse_dir")
    loading = add(load, "raw_dir", "warehouse_dir")
    detecting = add(detect, "path")
    validating = add(validate, "data_dir")
    streaming = add(stream)
    add(census, "warehouse_dir").add_argument(
        "--columns", action="store_true", help="list each column with its type"
    )
    add(salvage, "path", "warehouse_dir")
    add(sql, "data_dir", "statement")
    add(erase, "warehouse_dir").add_argument(
        "cutoff", type=date.fromisoformat, help="such as 2021-01-01"
    )
    updating = add(update, "delivery_dir", "warehouse_dir")
    compacting = add(compact, "warehouse_dir", "table")
    compacting.add_argument(
        "--target-mb",
        type=int,
        default=DEFAULT_TARGET_BYTES // 2**20,
        help="the size of a file",
    )

    for subparser in (refreshing, loading):
        subparser.add_argument(
            "--detect",
            action="store_true",
            help="detect the types instead of declaring them",
        )
        subparser.add_argument(
            "--skip-unusable",
            action="store_true",
            help="report broken JSON files and go on",
        )
        for source in SOURCES:
            subparser.add_argument(
                _to_cli_flag(f"{source.name}_file"),
                metavar="NAME",
                default=source.file_name,
            )
    for subparser in (refreshing, loading, detecting):
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="quoted fields may hold line breaks",
        )
    for subparser in (refreshing, updating, validating):
        subparser.add_argument(
            "--band",
            metavar="LOW:HIGH",
            type=Band.parse,
            default=EXPECTED_BAND,
            help="in percent",
        )
    refreshing.add_argument(
        "--grain", choices=GRAINS, default="month", help="the period of one partition"
    )
    refreshing.add_argument(
        "--retry-seconds", type=float, default=DEFAULT_RETRY_DELAY.total_seconds()
    )
    loading.add_argument(
        "--skip-missing",
        action="store_true",
        help="warn about a missing source and keep its table",
    )
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "inbox_dir", help="holds one folder of Parquet deliveries per source table"
    )
    streaming.add_argument("warehouse_dir")
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running and look this often, e.g. "1 minute"',
    )
    _add_job_subcommands(add(run))
    return parser


def _add_job_subcommands(parser: ArgumentParser) -> None:
    """One subcommand per job, with an option for each of its settings."""
    jobs = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = jobs.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="a warehouse, or a folder of <table>.parquet extracts"
        )
        for setting, default in _get_job_defaults(job).items():
            kind = _OPTION_TYPES.get(type(default), str)
            subparser.add_argument(
                _to_cli_flag(setting),
                type=kind,
                default=default,
                help="default: %(default)s",
            )


def _get_job_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _configure_sources(options: Namespace) -> list[Source]:
    reading = {
        "detect": options.detect,
        "multiline": options.multiline,
        "skip_unusable": options.skip_unusable,
    }
    return [
        replace(source, file_name=getattr(options, f"{source.name}_file"), **reading)
        for source in SOURCES
    ]
