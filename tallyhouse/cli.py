"""Command-line interface with one subcommand per job. Run ``python -m tallyhouse --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tallyhouse import catalog
from tallyhouse.operators.reshape import constant_rows
from tallyhouse.plans.accidents import jobs as accident_jobs
from tallyhouse.plans.books import jobs as book_jobs
from tallyhouse.plans.books import study as book_study
from tallyhouse.plans.books.labels import PLATFORMS, Platforms
from tallyhouse.plans.economy import jobs as economy_jobs
from tallyhouse.plans.experiments import jobs as experiment_jobs
from tallyhouse.plans.experiments.records import DEFAULT_EXPERIMENT
from tallyhouse.plans.listings import jobs as listing_jobs
from tallyhouse.plans.listings.reports import CAPITAL, TOWN
from tallyhouse.plans.metrics import audience, dashboards, facts
from tallyhouse.plans.profiles import jobs as profile_jobs
from tallyhouse.plans.profiles.studies import review_study_inputs
from tallyhouse.plans.startups import jobs as startup_jobs
from tallyhouse.plans.store import audits, exports, history, mart, reviews
from tallyhouse.plans.store.database import build_database
from tallyhouse.plans.store.model import OPTIONAL_FOREIGN_KEYS
from tallyhouse.plans.taxi import jobs as taxi_jobs
from tallyhouse.session import start_session
from tallyhouse.sources.csv_dialect import LINE_ENDINGS, Dialect
from tallyhouse.sources.exports import FORMATS, export_table
from tallyhouse.sources.files import COMPLETION_MARKER
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.layouts import lookup_by_key
from tallyhouse.sources.tables import SCHEMAS, create_table, load_table, read_parquet
from tallyhouse.sources.versioned import VersionedTable, publish
from tallyhouse.streaming import books as book_streams
from tallyhouse.streaming import experiments as experiment_streams
from tallyhouse.streaming import store as store_streams
from tallyhouse.streaming import taxi as taxi_streams
from tallyhouse.streaming.arrivals import Arrivals, await_all_streams

PASSWORD_ENV_VAR = "TALLYHOUSE_JDBC_PASSWORD"

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], DataFrame | None]
Option = tuple[str, dict]

_COMMANDS: dict[Job, Sequence[Option]] = {}


def _option(name: str, description: str, **kwargs: object) -> Option:
    return name, {"help": description, **kwargs}


def _required_option(name: str, description: str) -> Option:
    return _option(name, description, required=True)


def _register_command(*options: Option) -> Callable[[Job], Job]:
    """Register a function as the subcommand of the same name, using its docstring as help text."""

    def register(job: Job) -> Job:
        _COMMANDS[job] = options
        return job

    return register


_DATA_OPTION = _required_option("--data", "folder of the raw Parquet tables")
_OUTPUT_OPTION = _required_option("--output", "folder to write to")
_REVIEWS_TABLE_OPTION = _required_option(
    "--table", "folder of the stored reviews table"
)
_DATABASE_OPTIONS = (
    _required_option("--url", "JDBC URL of the database"),
    _option("--user", f"database user; the password is read from ${PASSWORD_ENV_VAR}"),
    _option(
        "--connections", "most open at once", type=int, default=Database.max_connections
    ),
)
_SEPARATOR_OPTION = _option("--separator", "character between cells", default=",")
_CSV_OPTIONS = (
    _SEPARATOR_OPTION,
    _option(
        "--line-end",
        "how lines end; found from the files if left out",
        choices=LINE_ENDINGS,
    ),
    _option(
        "--single-line", "every line is one record: skip the check", action="store_true"
    ),
)
_PLATFORM_OPTIONS = (
    _option("--ios", "the log's name of the iOS app", default=PLATFORMS.ios),
    _option(
        "--android", "the log's name of the Android app", default=PLATFORMS.android
    ),
    _option("--web", "the log's name of the web reader", default=PLATFORMS.web),
)
_TITLE_OPTION = _option("--title", "give the awards of this game title alone")
_CORRECTION_OPTIONS = (
    _option("--delete-where", "SQL condition of the reviews to delete"),
    _option("--insert", "Parquet file or folder of the reviews to insert"),
    _option(
        "--update",
        "an assignment, in SQL",
        nargs=3,
        metavar=("COLUMN", "VALUE", "WHERE"),
    ),
)
_SUMMARY_TABLE_OPTIONS = (
    _option("--table", "table to replace", default=taxi_jobs.SUMMARY_TABLE),
    _option("--create-options", "text to append to CREATE TABLE"),
)
_STREAM_SOURCE_OPTIONS = (
    _required_option("--input", "folder in which Parquet files arrive"),
    _option("--files-per-batch", "most files to take in one step", type=int),
    _option("--poll-seconds", "keep running and look for files this often", type=int),
)
_STREAM_OPTIONS = (*_STREAM_SOURCE_OPTIONS, _OUTPUT_OPTION)


def _build_database(options: Options) -> Database:
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    return Database(options.url, properties, options.connections)


def _build_csv_dialect(options: Options) -> Dialect:
    return Dialect(
        options.separator, not options.single_line, LINE_ENDINGS.get(options.line_end)
    )


def _build_stream_source(options: Options) -> Arrivals:
    return Arrivals(options.input, options.files_per_batch, options.poll_seconds)


def _build_platforms(options: Options) -> Platforms:
    return Platforms(options.ios, options.android, options.web)


def _build_corrections(
    spark: SparkSession, options: Options
) -> list[reviews.Correction]:
    corrections: list[reviews.Correction] = []
    if options.delete_where:
        corrections.append(reviews.Delete(expr(options.delete_where)))
    if options.insert:
        corrections.append(reviews.Insert(spark.read.parquet(options.insert)))
    if options.update:
        column, value, condition = options.update
        corrections.append(reviews.Update(expr(condition), {column: expr(value)}))
    return corrections


def _named_path(argument: str) -> tuple[str, str]:
    name, _, path = argument.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {argument!r}")
    return name, path


def _named_paths_option(description: str) -> Option:
    return _option(
        "paths", description, nargs="+", metavar="NAME=PATH", type=_named_path
    )


@_register_command(
    _option(
        "name", "a name that `list` prints", choices=catalog.reports(), metavar="NAME"
    ),
    _DATA_OPTION,
    _option("--output", "folder to store the whole result in"),
    *_PLATFORM_OPTIONS,
    _TITLE_OPTION,
)
def report(spark: SparkSession, options: Options) -> DataFrame:
    """Run one report on the raw tables."""
    report_fn = catalog.reports()[options.name]
    report_kwargs = {}
    if _build_platforms(options) != PLATFORMS:
        report_kwargs["platforms"] = _build_platforms(options)
    if options.title is not None:
        report_kwargs["title"] = options.title
    if (
        unsupported := report_kwargs.keys()
        - inspect.signature(report_fn).parameters.keys()
    ):
        raise SystemExit(f"{options.name} takes no {' or '.join(sorted(unsupported))}")
    result = report_fn(spark, options.data, **report_kwargs)
    return publish(result, options.output) if options.output else result


@_register_command(
    _required_option("--table", "folder of a stored table or result"),
    _OUTPUT_OPTION,
    _option(
        "--format", "formats to write", nargs="+", choices=FORMATS, default=FORMATS[:1]
    ),
    _SEPARATOR_OPTION,
    _option(
        "--line-end", "how the lines of CSV end", choices=LINE_ENDINGS, default="crlf"
    ),
    _option("--keep-order", "keep the order of a sorted table", action="store_true"),
)
def export(spark: SparkSession, options: Options) -> DataFrame:
    """Export a versioned table as plain Parquet or CSV for use by external tools."""
    table = VersionedTable(spark, options.table)
    dialect = Dialect(options.separator, line_end=LINE_ENDINGS[options.line_end])
    results = export_table(
        table, options.output, options.format, dialect, keep_order=options.keep_order
    )
    return constant_rows(
        spark,
        folder=[
            result.folder.removeprefix(f"{options.output}/")
            for result in results.values()
        ],
        stored_rows=[result.stored_rows for result in results.values()],
        exported_rows=[result.exported_rows for result in results.values()],
    )


@_register_command(
    _option("name", "the raw table to create", choices=SCHEMAS, metavar="NAME"),
    _DATA_OPTION,
    *_DATABASE_OPTIONS,
    _required_option("--table", "table or view with the raw table's columns"),
    _required_option("--key", "integer column whose ranges are read side by side"),
)
def import_table(spark: SparkSession, options: Options) -> DataFrame:
    """Import a database table into the raw data directory."""
    source_df = _build_database(options).read_in_parallel(
        spark, options.table, options.key
    )
    create_table(source_df, options.data, options.name)
    return load_table(spark, options.data, options.name)


@_register_command(
    _required_option("--input", "Parquet file or folder of the trips"),
    *_DATABASE_OPTIONS,
    *_SUMMARY_TABLE_OPTIONS,
    _option(
        "--poll-seconds",
        "pause between looks",
        type=float,
        default=taxi_jobs.POLL_SECONDS,
    ),
    _option(
        "--timeout-seconds",
        "longest wait",
        type=float,
        default=taxi_jobs.TIMEOUT_SECONDS,
    ),
    _option(
        "--marker",
        "file that completes a folder; empty for none",
        default=COMPLETION_MARKER,
    ),
)
def load_taxi_summary(spark: SparkSession, options: Options) -> DataFrame:
    """Wait for the trip files, then overwrite the payment summary table in a database."""
    return taxi_jobs.load_payment_summary(
        spark,
        options.input,
        _build_database(options),
        table=options.table,
        create_options=options.create_options,
        poll_seconds=options.poll_seconds,
        timeout_seconds=options.timeout_seconds,
        marker=options.marker,
    )


@_register_command(
    _required_option(
        "--input",
        "folder with participant.csv, new_user.csv, session.csv and purchase.csv",
    ),
    _OUTPUT_OPTION,
    _option("--experiment", "name of the experiment", default=DEFAULT_EXPERIMENT),
    _option("--alpha", "significance level", type=float, default=0.05),
    *_CSV_OPTIONS,
)
def evaluate_experiment(spark: SparkSession, options: Options) -> DataFrame:
    """Validate an A/B test's group assignment, measure conversion and test for significance."""
    return experiment_jobs.evaluate_experiment(
        spark,
        options.input,
        options.output,
        options.experiment,
        options.alpha,
        _build_csv_dialect(options),
    )


@_register_command(
    _required_option("--input", "folder with info.csv and persons.csv"),
    _OUTPUT_OPTION,
    *_CSV_OPTIONS,
)
def study_accidents(spark: SparkSession, options: Options) -> DataFrame:
    """Run the road-accident study."""
    return accident_jobs.run_study(
        spark, options.input, options.output, _build_csv_dialect(options)
    )


@_register_command(
    _required_option("--input", "folder of ZIP archives of semicolon CSV"),
    _OUTPUT_OPTION,
    _option("--returns", "CSV of yearly returns per funding type, in millions"),
)
def study_startups(spark: SparkSession, options: Options) -> DataFrame:
    """Run the startup-funding study."""
    return startup_jobs.run_study(spark, options.input, options.output, options.returns)


@_register_command(
    _required_option(
        "--input", "folder with flats, advertisements, cities and types as Parquet"
    ),
    _OUTPUT_OPTION,
    _option("--capital", "name of the regional capital", default=CAPITAL),
    _option("--town", "settlement type that means a town", default=TOWN),
)
def study_listings(spark: SparkSession, options: Options) -> DataFrame:
    """Run the property-market study."""
    labels = options.capital, options.town
    return listing_jobs.run_study(spark, options.input, options.output, *labels)


@_register_command(
    _DATA_OPTION,
    _OUTPUT_OPTION,
    *_PLATFORM_OPTIONS,
    _option("--country", "the home country", default=book_study.StudyScope.country),
    _option("--tag", "tag of the topic to check", default=book_study.StudyScope.tag),
    _option(
        "--keyword",
        "title word that calls for it",
        default=book_study.StudyScope.keyword,
    ),
    _option(
        "--excusing-tags",
        "tags of books that need not carry it",
        nargs="*",
        default=book_study.StudyScope.excusing_tags,
    ),
)
def study_books(spark: SparkSession, options: Options) -> DataFrame:
    """Run all reports for the book service."""
    topic_args = options.tag, tuple(options.excusing_tags), options.keyword
    scope = book_study.StudyScope(
        _build_platforms(options), options.country, *topic_args
    )
    return book_study.run_study(spark, options.data, options.output, scope)


@_register_command(
    _required_option(
        "--input", "folder with users, races, purchases and items as Parquet"
    ),
    _OUTPUT_OPTION,
)
def study_economy(spark: SparkSession, options: Options) -> DataFrame:
    """Run the game-economy study."""
    return economy_jobs.run_study(spark, options.input, options.output)


@_register_command(_DATA_OPTION, _OUTPUT_OPTION)
def review_inputs(spark: SparkSession, options: Options) -> DataFrame:
    """Profile the inputs of the experiment, accident and startup studies."""
    return review_study_inputs(spark, options.data, options.output)


@_register_command(_DATA_OPTION, _OUTPUT_OPTION, _TITLE_OPTION, *_CORRECTION_OPTIONS)
def build_store(spark: SparkSession, options: Options) -> DataFrame:
    """Load the game store's tables, enforcing key constraints, and build the data mart."""
    corrections = _build_corrections(spark, options)
    return build_database(
        spark, options.data, options.output, corrections, options.title
    )


@_register_command(
    _required_option("--input", "headerless CSV file or folder"),
    _OUTPUT_OPTION,
    *_CSV_OPTIONS,
)
def load_usage(spark: SparkSession, options: Options) -> DataFrame:
    """Load the book service's usage export into a typed table."""
    return book_jobs.load_usage_csv(
        spark, options.input, options.output, _build_csv_dialect(options)
    ).table


@_register_command(
    _required_option("--input", "headerless CSV file or folder"),
    _OUTPUT_OPTION,
    *_CSV_OPTIONS,
)
def load_catalogue(spark: SparkSession, options: Options) -> DataFrame:
    """Load the book service's catalogue export into a typed table."""
    result = book_jobs.load_catalogue_csv(
        spark, options.input, options.output, _build_csv_dialect(options)
    )
    return result.table


@_register_command(
    _named_paths_option("CSV files or folders with a header"),
    _OUTPUT_OPTION,
    _option("--prefix", "text to remove from the front of column names", default=""),
    *_CSV_OPTIONS,
)
def load_csv(spark: SparkSession, options: Options) -> DataFrame:
    """Load CSV exports with schema inference and report the inferred types."""
    return profile_jobs.load_exports_with_inferred_schema(
        spark,
        dict(options.paths),
        options.output,
        options.prefix,
        _build_csv_dialect(options),
    )


@_register_command(_named_paths_option("Parquet files or folders"), _OUTPUT_OPTION)
def profile(spark: SparkSession, options: Options) -> DataFrame:
    """Write table profiles: missing values, numeric ranges, categories and duplicate rows."""
    tables = {name: spark.read.parquet(path) for name, path in options.paths}
    return profile_jobs.write_profiles(spark, tables, options.output)["missing_values"]


@_register_command(_DATA_OPTION, _OUTPUT_OPTION)
def audit_primary_keys(spark: SparkSession, options: Options) -> DataFrame:
    """Validate the game store's primary keys and write the null and duplicate values."""
    return audits.audit_primary_keys(spark, options.data, options.output)


@_register_command(
    _DATA_OPTION,
    _OUTPUT_OPTION,
    _option(
        "--also",
        "further tables to check",
        nargs="*",
        choices=[key.child for key in OPTIONAL_FOREIGN_KEYS],
        default=(),
    ),
)
def audit_foreign_keys(spark: SparkSession, options: Options) -> DataFrame:
    """Validate the game store's foreign keys and write the orphan rows."""
    return audits.audit_foreign_keys(spark, options.data, options.output, options.also)


@_register_command(
    _DATA_OPTION,
    _OUTPUT_OPTION,
    _option("--strict", "fail if any row is invalid", action="store_true"),
)
def load_history(spark: SparkSession, options: Options) -> DataFrame:
    """Validate the achievement history and write it partitioned by year."""
    return history.load_history(
        spark, options.data, options.output, options.strict
    ).accepted()


@_register_command(
    _DATA_OPTION,
    _required_option("--history", "folder that load-history wrote"),
    _OUTPUT_OPTION,
)
def build_mart(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild the player activity mart."""
    history_table = history.PartitionedHistory(spark, options.history)
    return mart.build_mart(
        history_table, mart.MartInputs.load(spark, options.data), options.output
    )


@_register_command(_DATA_OPTION, _OUTPUT_OPTION)
def export_library(spark: SparkSession, options: Options) -> DataFrame:
    """Export every purchase with player and game details, ordered by country and developers."""
    return exports.write_library(spark, options.data, options.output)


@_register_command(_DATA_OPTION, _OUTPUT_OPTION)
def sort_history(spark: SparkSession, options: Options) -> DataFrame:
    """Write the achievement history sorted by player."""
    return exports.write_history_by_player(spark, options.data, options.output)


@_register_command(
    _DATA_OPTION,
    _OUTPUT_OPTION,
    _option("--buckets", "number of folders; by size if left out", type=int),
)
def hash_achievements(spark: SparkSession, options: Options) -> DataFrame:
    """Write all achievements hash-partitioned by game for point lookups."""
    table = exports.write_achievements_by_game(
        spark, options.data, options.output, options.buckets
    )
    return table.read()


@_register_command(
    _required_option("--table", "folder that hash-achievements wrote"),
    _option("--game", "id of the game", type=int, required=True),
)
def look_up_achievements(spark: SparkSession, options: Options) -> DataFrame:
    """Look up one game's achievements without a full table scan."""
    return lookup_by_key(VersionedTable(spark, options.table), options.game)


@_register_command(
    _required_option("--input", "file or folder of reviews"),
    _REVIEWS_TABLE_OPTION,
    _option("--format", "format of the input", choices=FORMATS, default=FORMATS[0]),
    *_CSV_OPTIONS,
)
def load_reviews(spark: SparkSession, options: Options) -> DataFrame:
    """Create or replace the reviews table."""
    table = VersionedTable(spark, options.table)
    if options.format == "csv":
        return reviews.load_reviews_csv(
            table, options.input, _build_csv_dialect(options)
        )
    return reviews.store_reviews(
        table, read_parquet(spark, options.input, SCHEMAS["game_reviews"])
    )


@_register_command(_REVIEWS_TABLE_OPTION, _DATA_OPTION, *_CORRECTION_OPTIONS)
def correct_reviews(spark: SparkSession, options: Options) -> DataFrame:
    """Delete, insert and update reviews, in that order, and show the rejected inserts."""
    table = VersionedTable(spark, options.table)
    games = load_table(spark, options.data, "games")
    return reviews.apply_corrections(
        table, games, _build_corrections(spark, options)
    ).refused


@_register_command(
    _REVIEWS_TABLE_OPTION,
    _required_option(
        "--changes", "Parquet with review columns, sequence and operation"
    ),
)
def merge_reviews(spark: SparkSession, options: Options) -> DataFrame:
    """Merge a change log of upserts and deletes into the reviews table."""
    changes = spark.read.parquet(options.changes)
    return reviews.merge_batch(VersionedTable(spark, options.table), changes).reviews


@_register_command(_REVIEWS_TABLE_OPTION)
def widen_reviews(spark: SparkSession, options: Options) -> DataFrame:
    """Widen the counter columns of the reviews table to 64-bit integers."""
    return reviews.widen_counters(VersionedTable(spark, options.table))


@_register_command(_DATA_OPTION, _OUTPUT_OPTION)
def extract_dashboards(spark: SparkSession, options: Options) -> DataFrame:
    """Write the dashboard extract tables."""
    listings = load_table(spark, options.data, "flat_listings")
    payments = facts.payments(load_table(spark, options.data, "game_purchases"))
    return dashboards.write_extracts(listings, payments, options.output)


@_register_command(_DATA_OPTION, _OUTPUT_OPTION)
def sketch_users(spark: SparkSession, options: Options) -> DataFrame:
    """Write daily distinct-user sketches for the book service."""
    usage = load_table(spark, options.data, "audition")
    return audience.write_daily_sketches(usage, options.output).drop("users_sketch")


@_register_command(
    _required_option("--sketches", "folder that sketch-users wrote"),
    _option(
        "--period",
        "calendar period to count by",
        choices=audience.PERIODS,
        default="month",
    ),
)
def estimate_users(spark: SparkSession, options: Options) -> DataFrame:
    """Estimate active users per period from the daily sketches."""
    active_users = audience.estimate_active_users(
        spark, options.sketches, options.period
    )
    return active_users.orderBy(desc(options.period))


@_register_command(*_STREAM_OPTIONS)
def stream_taxi_summary(spark: SparkSession, options: Options) -> None:
    """Update the payment summary as trip files arrive."""
    await_all_streams(
        taxi_streams.refresh_payment_summary(
            spark, _build_stream_source(options), options.output
        )
    )


@_register_command(
    *_STREAM_SOURCE_OPTIONS,
    _required_option(
        "--progress", "folder in which the job remembers the files it has counted"
    ),
    *_DATABASE_OPTIONS,
    *_SUMMARY_TABLE_OPTIONS,
)
def stream_taxi_to_database(spark: SparkSession, options: Options) -> None:
    """Update the payment summary table in a database as trip files arrive."""
    query = taxi_streams.refresh_database_summary(
        spark,
        _build_stream_source(options),
        _build_database(options),
        options.progress,
        table=options.table,
        create_options=options.create_options,
    )
    await_all_streams(query)


@_register_command(*_STREAM_OPTIONS, _DATA_OPTION)
def stream_daily_usage(spark: SparkSession, options: Options) -> None:
    """Update the book service's daily usage totals as log files arrive."""
    content = load_table(spark, options.data, "book_content")
    query = book_streams.track_daily_usage(
        spark, _build_stream_source(options), content, options.output
    )
    await_all_streams(query)


@_register_command(*_STREAM_OPTIONS)
def stream_conversion(spark: SparkSession, options: Options) -> None:
    """Update each experiment's conversion metrics as records arrive."""
    await_all_streams(
        experiment_streams.track_conversion(
            spark, _build_stream_source(options), options.output
        )
    )


@_register_command(*_STREAM_OPTIONS)
def stream_history(spark: SparkSession, options: Options) -> None:
    """Append incoming achievement history to the table partitioned by year."""
    await_all_streams(
        *store_streams.append_history(
            spark, _build_stream_source(options), options.output
        )
    )


@_register_command(
    *_STREAM_OPTIONS,
    _DATA_OPTION,
    _option("--refresh", "read the data folder anew", action="store_true"),
)
def stream_mart(spark: SparkSession, options: Options) -> None:
    """Append to the player activity mart as achievement history arrives."""
    inputs = mart.MartInputs.load(spark, options.data)
    query = store_streams.append_to_mart(
        spark,
        _build_stream_source(options),
        inputs,
        options.output,
        refresh=options.refresh,
    )
    await_all_streams(query)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Analytics jobs on Apache Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="most result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the reports.").set_defaults(job=None)
    for job, options in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.job is None:
        for name, report_fn in catalog.reports().items():
            print(f"{name:32}{inspect.getdoc(report_fn)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = options.job(SparkSession.getActiveSession() or start_session(), options)
    if result is not None:
        result.show(options.rows, truncate=40)
