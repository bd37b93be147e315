"""Command-line interface. See ``python -m farefolio --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from farefolio.jobs.book_folder import load_book_folder
from farefolio.jobs.monthly_load import TripWarehouse
from farefolio.jobs.publish import publish_revenue_cube
from farefolio.jobs.sample import run_month_extract, run_sample
from farefolio.jobs.summaries import DailyRouteSketches, DailyZoneSummary
from farefolio.jobs.trip_report import run_trip_report
from farefolio.jobs.word_frequency import run_word_frequency
from farefolio.jobs.zone_lookup import ZoneLookupTable
from farefolio.models.fare import FareModel
from farefolio.plans.cleaning import clean_trips
from farefolio.queries.catalog import discover_queries
from farefolio.session import build_session
from farefolio.sources.csv import read_zone_lookup, write_csv
from farefolio.sources.filesystem import exists
from farefolio.sources.monthly_files import read_monthly_files
from farefolio.sources.parquet import write_parquet
from farefolio.streaming.fare_scoring import FareScoringJob
from farefolio.streaming.feed_ingest import FeedIngestJob
from farefolio.streaming.trip_files import HourlyReportJob, TopZonesJob, TripCleaningJob
from farefolio.streaming.trip_state import DailyRevenueJob, TripUpsertJob
from farefolio.streaming.word_counts import WordCountsJob
from farefolio.streaming.zone_demand import ZoneDemandJob

Arguments = argparse.Namespace

STREAMS = {
    "feed-ingest": FeedIngestJob,
    "trip-upsert": TripUpsertJob,
    "zone-demand": ZoneDemandJob,
    "daily-revenue": DailyRevenueJob,
    "fare-scoring": FareScoringJob,
    "trip-cleaning": TripCleaningJob,
    "hourly-report": HourlyReportJob,
    "top-zones": TopZonesJob,
    "word-counts": WordCountsJob,
}
WRITERS = {"parquet": write_parquet, "csv": write_csv}

_PATH_HELP = {
    "data": "folder of <table>.parquet tables",
    "trips": "trips, as Parquet",
    "zones": "the zone lookup, as CSV",
    "releases": "later releases of the lookup, as Parquet with released_on and csv_text",
    "books": "text files, or a Parquet table with a text column",
    "folder": "folder of text files, each named after its id",
    "input": "folder in which Parquet files arrive",
    "model": "a model saved by train-fare-model",
    "output": "folder for the job's output",
}


def month(text: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and display or write its result."""
    if args.output and exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already")
    result = discover_queries()[args.name].run(spark, args.data)
    if args.output:
        WRITERS[args.format](result, args.output)
    else:
        result.show(args.rows, truncate=60)


def _run_trip_report(spark: SparkSession, args: Arguments) -> None:
    """Profile and clean trips, and write nine CSV reports."""
    run_trip_report(spark, args.trips, args.zones, args.output)


def _run_word_frequency(spark: SparkSession, args: Arguments) -> None:
    """Count words in books and write the most frequent as CSV."""
    run_word_frequency(spark, args.books, args.output, args.top, args.by_line).show(
        args.top
    )


def _load_books(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of plain-text books into a table, one row per file."""
    load_book_folder(spark, args.folder, args.output)


def _run_sample(spark: SparkSession, args: Arguments) -> None:
    """Write a reproducible sample of a month's trips and a cleaned zone lookup."""
    run_sample(
        spark, args.trips, args.zones, args.output, args.month, args.size, args.seed
    )


def _extract_month(spark: SparkSession, args: Arguments) -> None:
    """Write all trips picked up in a month."""
    run_month_extract(spark, args.trips, args.output, args.month)


def _load_trips(spark: SparkSession, args: Arguments) -> None:
    """Load pending monthly files, or reload one month, into the trip and quarantine tables."""
    TripWarehouse(spark, args.output).load(args.trips, args.month)


def _merge_zone_summary(spark: SparkSession, args: Arguments) -> None:
    """Merge new monthly files into the daily aggregates per location."""
    DailyZoneSummary(spark, args.output).merge(read_monthly_files(spark, args.trips))


def _update_zones(spark: SparkSession, args: Arguments) -> None:
    """Upsert new releases into the stored zone lookup."""
    zones = read_zone_lookup(spark, args.zones)
    releases = spark.read.parquet(args.releases)
    ZoneLookupTable(spark, args.output).update(zones, releases)


def _publish_cube(spark: SparkSession, args: Arguments) -> None:
    """Publish the revenue cube as a catalog table."""
    trips = spark.read.parquet(args.trips)
    zones = read_zone_lookup(spark, args.zones)
    publish_revenue_cube(trips, zones, args.output, args.table)


def _sketch_routes(spark: SparkSession, args: Arguments) -> None:
    """Merge new monthly files into the daily distinct-route sketches."""
    DailyRouteSketches(spark, args.output).merge(read_monthly_files(spark, args.trips))


def _train_fare_model(spark: SparkSession, args: Arguments) -> None:
    """Train a fare model on all clean trips and save it to a new path."""
    FareModel.fit(clean_trips(spark.read.parquet(args.trips))).save(spark, args.output)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job_kwargs = {}
    if "zones" in args:
        job_kwargs["zones"] = read_zone_lookup(spark, args.zones)
    if "model" in args:
        job_kwargs["model_path"] = args.model
    job = STREAMS[args.job](spark, args.output, **job_kwargs)
    job.start(job.read_files(args.input), args.every).awaitTermination()
    job.result().show()


def _add_path_arguments(
    parser: argparse.ArgumentParser, *names: str
) -> argparse.ArgumentParser:
    for name in names:
        parser.add_argument(
            f"--{name}", required=True, metavar="PATH", help=_PATH_HELP[name]
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Every subcommand except ``list`` sets a ``run`` handler."""
    parser = argparse.ArgumentParser(prog="farefolio")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *path_args: str
    ):
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return _add_path_arguments(subparser, *path_args)

    query = add_command("query", _run_query, "data")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result"
    )
    query.add_argument("--format", choices=WRITERS, default="parquet")
    query.add_argument(
        "--rows", type=int, default=30, help="rows to show without --output"
    )

    add_command("trip-report", _run_trip_report, "trips", "zones", "output")
    words = add_command("word-frequency", _run_word_frequency, "books", "output")
    words.add_argument("--top", type=int, default=20)
    words.add_argument(
        "--by-line", action="store_true", help="for huge files without boilerplate"
    )
    add_command("load-books", _load_books, "folder", "output")
    sample = add_command("sample", _run_sample, "trips", "zones", "output")
    sample.add_argument("--month", type=month, required=True, metavar="YYYY-MM")
    sample.add_argument("--size", type=int, default=1000)
    sample.add_argument("--seed", type=int, default=42)
    extract = add_command("extract", _extract_month, "trips", "output")
    extract.add_argument("--month", type=month, required=True, metavar="YYYY-MM")
    load = add_command("load", _load_trips, "trips", "output")
    load.add_argument("--month", type=month, metavar="YYYY-MM")
    add_command("merge", _merge_zone_summary, "trips", "output")
    add_command("update-zones", _update_zones, "zones", "releases", "output")
    cube = add_command("publish-cube", _publish_cube, "trips", "zones", "output")
    cube.add_argument("--table", default="revenue_cube")
    add_command("sketch-routes", _sketch_routes, "trips", "output")
    add_command("train-fare-model", _train_fare_model, "trips", "output")

    jobs = add_command("stream", _stream).add_subparsers(dest="job", required=True)
    extra_path_args = {TopZonesJob: ["zones"], FareScoringJob: ["model"]}
    for name, job_cls in STREAMS.items():
        subparser = jobs.add_parser(
            name, help=job_cls.__doc__.splitlines()[0].replace("``", "")
        )
        _add_path_arguments(
            subparser, "input", "output", *extra_path_args.get(job_cls, [])
        )
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '30 seconds', say",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{query.topic:<10} {name:<28} {query.summary}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farefolio").setLevel(logging.INFO)
    args.run(build_session(), args)
