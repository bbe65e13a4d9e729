"""Ingest, label, model and report on customer reviews of bank branches."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from branchvoice import schemas
from branchvoice.functions.dates import PLAIN_FORMAT
from branchvoice.operators import loading
from branchvoice.operators.dashboards import ReviewFilter
from branchvoice.operators.search import SEARCH_RADIUS_M
from branchvoice.plans import (
    daily,
    folders,
    load,
    maintenance,
    reports,
    star_schema,
    star_upkeep,
    topic_model,
)
from branchvoice.plans.topic_model import TopicSettings
from branchvoice.queries import all_queries
from branchvoice.session import build_session, scratch_space
from branchvoice.sources.landing import read_landing_folder, read_landing_lines
from branchvoice.sources.tables import read_table
from branchvoice.sources.warehouse import Warehouse
from branchvoice.streaming import jobs
from branchvoice.streaming.arrivals import read_file_stream

log = logging.getLogger("branchvoice")

MISSING_INPUT, FAILED_TESTS = 3, 4

_FOLDERS = {
    "input": "folder of input tables, which is only read",
    "warehouse": "folder of the warehouse",
    "landing": "folder of landing CSV files",
    "source": "folder in which new files arrive",
    "snapshot": "CSV file or folder with all columns of the raw table",
}
# Streaming jobs whose only input is a Parquet file stream for a single table.
_STREAMS = {
    "landing-lines": (jobs.load_landing, schemas.LANDING_LINES),
    "current-reviews": (jobs.track_reviews, schemas.PLACE_DETAILS),
    "unique-reviews": (jobs.pass_on_new_reviews, schemas.RAW_REVIEWS),
    "trend": (jobs.track_trend, schemas.RAW_REVIEWS),
    "star": (jobs.load_star, schemas.RAW_REVIEWS),
}


def _read_word_lists(spark: SparkSession, input_dir: str | None) -> list[DataFrame]:
    if input_dir is None:
        raise FileNotFoundError(
            "Name the folder of the stop words and the lexicon with --input."
        )
    tables = (schemas.STOP_WORDS, schemas.SENTIMENT_LEXICON)
    return [read_table(spark, input_dir, table) for table in tables]


def _open_warehouse_requiring(
    spark: SparkSession, args: Namespace, table: schemas.Table
) -> Warehouse:
    """Open the warehouse, requiring `table` so a mistyped path isn't treated as empty."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.exists(table):
        raise FileNotFoundError(
            f"The warehouse {args.warehouse} has no table {table.name}."
        )
    return warehouse


def _read_landing_records(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        read_landing_folder(spark, args.landing, args.date_formats)
        if args.landing
        else None
    )


def _dataclass_from_args(settings_cls: type, args: Namespace):
    """Build a dataclass instance from the CLI options that match its field names."""
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job, or resume an interrupted run."""
    daily.run_daily(
        spark,
        args.input,
        args.warehouse,
        run_id=args.run_id,
        steps=args.steps,
        strict=args.strict,
        retry_delay_s=args.retry_delay_s,
        radius_m=args.radius_m,
        topic_settings=_dataclass_from_args(TopicSettings, args),
        fetched_before=args.fetched_before,
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit landing files before loading: headers, invalid records, dates and duplicate files."""
    lines = read_landing_lines(spark, args.landing)
    duplicates = loading.redelivered_files(lines).drop("records")
    _write_or_show(
        loading.audit_files(lines, args.date_formats).join(
            duplicates, "file_name", "left"
        ),
        args,
    )


def load_landing(spark: SparkSession, args: Namespace) -> None:
    """Append new landing files to the raw table."""
    records = _read_landing_records(spark, args)
    job = load.load_and_snapshot if args.snapshot else load.load_files
    appended = job(Warehouse(spark, args.warehouse), records, args.new_only)
    log.info("Appended %d reviews.", appended.count())


def refresh_trend(spark: SparkSession, args: Namespace) -> None:
    """Load any new landing reviews and incrementally refresh the monthly trend."""
    records = _read_landing_records(spark, args)
    reports.load_and_refresh_trend(Warehouse(spark, args.warehouse), records)


def update_topics(spark: SparkSession, args: Namespace) -> None:
    """Load any new landing reviews and incrementally update the topic model."""
    warehouse = _open_warehouse_requiring(spark, args, schemas.RAW_REVIEWS)
    stop_words = read_table(spark, args.input, schemas.STOP_WORDS)
    topic_model.load_and_update(
        warehouse, _read_landing_records(spark, args), stop_words
    ).show()


def merge_fetches(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and edited reviews from the place details into the raw table."""
    details = read_table(spark, args.input, schemas.PLACE_DETAILS)
    load.merge_fetches(Warehouse(spark, args.warehouse), details).groupBy(
        "action"
    ).count().show()


def grow_star(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and edited reviews into the star schema, preserving existing ids."""
    source = schemas.RAW_REVIEWS if args.raw else schemas.ENRICHED_REVIEWS
    warehouse = _open_warehouse_requiring(spark, args, source)
    star_schema.upsert_facts(warehouse, warehouse.read(source)).groupBy(
        "change"
    ).count().show()


def propagate_edits(spark: SparkSession, args: Namespace) -> None:
    """Merge fetches, backfill sentiment and update the raw-text star schema in one commit."""
    warehouse = _open_warehouse_requiring(spark, args, schemas.RAW_REVIEWS)
    details = read_table(spark, args.input, schemas.PLACE_DETAILS)
    changes = star_upkeep.propagate_edits(
        warehouse, details, *_read_word_lists(spark, args.input)
    )
    changes.groupBy("change").count().show()


def repair_star(spark: SparkSession, args: Namespace) -> None:
    """Fix the star schema's duplicate ids and names and invalid foreign keys without a rebuild."""
    repaired = star_upkeep.repair_keys(
        _open_warehouse_requiring(spark, args, schemas.FACT_REVIEWS)
    )
    log.info("%d facts remain.", repaired.count())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates warehouse tables as files arrive."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.job == "landing-files":
        stream_query = jobs.load_landing_files(
            warehouse, args.source, args.interval, args.date_formats
        )
    elif args.job == "sentiment":
        reviews = read_file_stream(spark, args.source, schemas.RAW_REVIEWS)
        stream_query = jobs.label_texts(
            warehouse, reviews, *_read_word_lists(spark, args.input), args.interval
        )
    else:
        start_job, table = _STREAMS[args.job]
        stream_query = start_job(
            warehouse, read_file_stream(spark, args.source, table), args.interval
        )
    stream_query.awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a dashboard chart from the enriched reviews."""
    table = schemas.ENRICHED_REVIEWS.widened(f"{schemas.YEAR_COLUMN} int")
    reviews = _open_warehouse_requiring(spark, args, table).read(table)
    _write_or_show(
        reports.CHARTS[args.chart](
            _dataclass_from_args(ReviewFilter, args).apply(reviews)
        ),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the warehouse tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.register_views(
        *filter(warehouse.exists, schemas.WAREHOUSE_TABLES.values())
    )
    _write_or_show(spark.sql(args.statement), args)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the current table versions as views in a metastore database."""
    warehouse = _open_warehouse_requiring(spark, args, schemas.RAW_REVIEWS)
    log.info(
        "Published %s.", ", ".join(maintenance.publish_views(warehouse, args.database))
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables. Only the result is retained."""
    _write_or_show(all_queries()[args.name](spark, args.input), args)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the raw table with a CSV snapshot."""
    restored = maintenance.restore_from_snapshot(
        Warehouse(spark, args.warehouse), args.snapshot
    )
    log.info("Restored %d reviews.", restored.count())


def reset(spark: SparkSession, args: Namespace) -> None:
    """Truncate the warehouse and reload it from the landing files, restarting ids at 1."""
    warehouse = Warehouse(spark, args.warehouse)
    records = _read_landing_records(spark, args)
    maintenance.reset_and_reload(
        warehouse, records, *_read_word_lists(spark, args.input)
    ).show()


def add_language_column(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a raw table whose older files lack the language column."""
    maintenance.add_language_column(
        _open_warehouse_requiring(spark, args, schemas.RAW_REVIEWS)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table fragmented by many small appends."""
    table = schemas.WAREHOUSE_TABLES[args.table]
    folders.compact(_open_warehouse_requiring(spark, args, table), table)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List directories that no table references. They can be deleted while no job is running."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _format_query_help() -> str:
    entries = (
        f"  {name}\n      {inspect.getdoc(func)}"
        for name, func in all_queries().items()
    )
    return "queries:\n" + "\n".join(entries)


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result as Parquet")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )


def _add_daily_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", help="a run does each step once; today's date by default"
    )
    parser.add_argument(
        "--steps", nargs="+", choices=daily.ALL_STEPS, default=daily.ALL_STEPS
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail if a schema test fails"
    )
    parser.add_argument(
        "--retry-delay-s", type=float, default=0, help="before a step's one retry"
    )
    parser.add_argument("--radius-m", type=float, default=SEARCH_RADIUS_M)
    parser.add_argument(
        "--fetched-before", type=date.fromisoformat, help="to make up for a past day"
    )
    for setting in ("topics", "passes", "seed"):
        parser.add_argument(
            f"--{setting}", type=int, default=getattr(TopicSettings, setting)
        )
    parser.add_argument(
        "--per-language", action="store_true", help="fit topics within each language"
    )


def _add_filter_options(parser: ArgumentParser) -> None:
    for name in ("first-day", "last-day"):
        parser.add_argument(f"--{name}", type=date.fromisoformat, metavar="YYYY-MM-DD")
    for name in (
        "banks",
        "sentiments",
        "languages",
        "bank-contains",
        "location-contains",
    ):
        parser.add_argument(f"--{name}", nargs="+", metavar="VALUE")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="branchvoice", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, *path_options: str, **kwargs
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, **kwargs
        )
        subparser.set_defaults(run=run)
        for option in path_options:
            is_optional = option == "landing" and run in (refresh_trend, update_topics)
            subparser.add_argument(
                f"--{option}", required=not is_optional, help=_FOLDERS[option]
            )
        if {"landing", "source"} & set(path_options):
            help_text = (
                f"accepted in landing files besides {PLAIN_FORMAT}, such as MM/dd/yyyy"
            )
            subparser.add_argument(
                "--date-formats",
                nargs="+",
                default=(),
                metavar="FORMAT",
                help=help_text,
            )
        return subparser

    _add_daily_options(add_command("daily", run_daily, "input", "warehouse"))

    _add_result_options(add_command("audit", audit, "landing"))

    load_parser = add_command("load", load_landing, "landing", "warehouse")
    load_parser.add_argument(
        "--new-only", action="store_true", help="skip reviews that are stored"
    )
    load_parser.add_argument(
        "--snapshot", action="store_true", help="renew the raw table's CSV copy"
    )

    add_command("refresh-trend", refresh_trend, "landing", "warehouse")
    add_command("update-topics", update_topics, "input", "landing", "warehouse")
    add_command("merge-fetches", merge_fetches, "input", "warehouse")
    grow_parser = add_command("grow-star", grow_star, "warehouse")
    grow_parser.add_argument(
        "--raw", action="store_true", help="from raw instead of finished reviews"
    )
    add_command("propagate-edits", propagate_edits, "input", "warehouse")
    add_command("repair-star", repair_star, "warehouse")

    stream_parser = add_command("stream", stream, "source", "warehouse")
    stream_parser.add_argument("job", choices=["landing-files", "sentiment", *_STREAMS])
    stream_parser.add_argument(
        "--input", help="folder of the stop words and lexicon, for sentiment"
    )
    stream_parser.add_argument(
        "--interval", help='such as "1 minute"; else it ends once caught up'
    )

    report_parser = add_command("report", report, "warehouse")
    report_parser.add_argument("chart", choices=reports.CHARTS)
    _add_filter_options(report_parser)
    _add_result_options(report_parser)

    sql_parser = add_command("sql", sql, "warehouse")
    sql_parser.add_argument("statement")
    _add_result_options(sql_parser)

    help_options = {
        "epilog": _format_query_help(),
        "formatter_class": RawDescriptionHelpFormatter,
    }
    query_parser = add_command("query", query, "input", **help_options)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    _add_result_options(query_parser)

    add_command("publish", publish, "warehouse").add_argument("database")
    add_command("restore", restore, "snapshot", "warehouse")
    add_command("reset", reset, "input", "landing", "warehouse")
    add_command("add-language-column", add_language_column, "warehouse")
    add_command("compact", compact, "warehouse").add_argument(
        "table", choices=schemas.WAREHOUSE_TABLES
    )
    add_command("unused", unused, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return an exit code that a scheduler can alert on."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if any("=" not in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    try:
        with scratch_space(spark):
            args.run(spark, args)
    except FileNotFoundError as error:
        log.error("%s", error)
        return MISSING_INPUT
    except (star_schema.SchemaTestsFailed, star_upkeep.StarIntegrityError) as error:
        log.error("%s", error)
        return FAILED_TESTS
    return 0
