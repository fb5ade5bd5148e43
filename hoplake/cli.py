"""Command-line interface. Jobs print reports as JSON lines and exit with 1 if a step fails."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoplake.errors import LakeError, StepFailedError
from hoplake.plans import (
    compaction,
    current,
    erasure,
    jobs,
    publish,
    refresh,
    star_schema,
    summaries,
    typed_silver,
)
from hoplake.plans.reports import StepReport, raise_on_failure
from hoplake.plans.silver import BronzeSource
from hoplake.queries.catalog import all_queries
from hoplake.schema import LAYERS
from hoplake.scratch import workspace
from hoplake.session import build_session
from hoplake.sources.http_client import PagedService
from hoplake.sources.lake import Lake
from hoplake.sources.paged_fetch import LiveFeeds
from hoplake.sources.tables import (
    read_documents,
    read_table,
    create_small_df,
    stream_table,
)
from hoplake.streaming import gold, monitoring, pages, silver

logger = logging.getLogger(__name__)

# Maps each streaming job name to its start function and source table.
STREAMS = {
    "pages-to-bronze": (pages.start_pages_to_bronze, "api_pages"),
    "fetch-completion": (pages.start_fetch_completion, "api_pages"),
    "files-to-silver": (silver.start_files_to_silver, "bronze_files"),
    "records-to-silver": (silver.start_records_to_silver, "raw_breweries"),
    "gold-counts": (gold.start_gold_counts, "raw_breweries"),
    "hourly-quality": (monitoring.start_hourly_quality, "raw_breweries"),
    "failure-alerts": (monitoring.start_failure_alerts, "task_runs"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hoplake").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    spark = build_session(f"hoplake {args.command}", args.s3_endpoint)
    try:
        with workspace(spark):
            args.run(spark, args)
    except LakeError as error:
        _print_reports(error.reports if isinstance(error, StepFailedError) else [])
        logger.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser, using each handler's docstring as its subcommand's help."""
    parser = ArgumentParser(prog="hoplake", description=__doc__)
    parser.add_argument(
        "--s3-endpoint", help="address of a self-hosted, S3-compatible store"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log no progress, only problems"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_adders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in option_adders:
            add_option(subparser)
        return subparser

    add_command(
        "extract", _cmd_extract, _add_base_arg, _add_run_date_arg, _add_source_args
    )
    add_command("silver", _cmd_silver, _add_base_arg, _add_run_date_arg).add_argument(
        "--bronze",
        choices=list(BronzeSource),
        help="the form to read; default: the first found",
    )
    add_command("gold", _cmd_gold, _add_base_arg, _add_run_date_arg)
    daily = add_command(
        "daily", _cmd_daily, _add_base_arg, _add_run_date_arg, _add_source_args
    )
    daily.add_argument(
        "--resume", action="store_true", help="keep the layers that are finished"
    )
    add_command(
        "check",
        _cmd_check,
        _add_base_arg,
        _add_run_date_arg,
        _add_data_dir_arg,
        _add_output_arg,
    )
    backfill = add_command("backfill", _cmd_backfill, _add_base_arg, _add_data_dir_arg)
    backfill.add_argument("--first", required=True, type=date.fromisoformat)
    backfill.add_argument("--last", required=True, type=date.fromisoformat)
    add_command(
        "absorb-late",
        _cmd_absorb_late,
        _add_base_arg,
        _add_data_dir_arg,
        _add_output_arg,
    )
    add_command("load", _cmd_load, _add_base_arg, _add_data_dir_arg, _add_keep_arg)
    add_command(
        "publish", _cmd_publish, _add_base_arg, _add_data_dir_arg, _add_output_arg
    )
    add_command("upsert", _cmd_upsert, _add_base_arg, _add_run_date_arg)
    add_command("history", _cmd_history, _add_base_arg)
    add_command(
        "compact", _cmd_compact, _add_base_arg, _add_run_date_arg, _add_output_arg
    )
    add_command("expire", _cmd_expire, _add_base_arg, _add_keep_arg)
    erase = add_command("erase", _cmd_erase, _add_base_arg)
    erase.add_argument(
        "--ids", required=True, help="Parquet whose id column names the listings"
    )
    add_command(
        "export", _cmd_export, _add_base_arg, _add_run_date_arg, _add_data_dir_arg
    )
    add_command("typed-silver", _cmd_typed_silver, _add_base_arg, _add_run_date_arg)
    add_command("clean", _cmd_clean, _add_base_arg)
    add_command("star", _cmd_star, _add_base_arg, _add_run_date_arg)
    show = add_command("show", _cmd_show, _add_base_arg, _add_run_date_arg)
    show.add_argument("layer", choices=LAYERS)
    show.add_argument("--version", type=int, help="default: the latest")
    stream = add_command("stream", _cmd_stream, _add_base_arg, _add_data_dir_arg)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="such as '1 minute'; default: stop once caught up"
    )
    query = add_command("query", _cmd_query, _add_data_dir_arg, _add_output_arg)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    return parser


def _add_base_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--base", required=True, help="the lake: a path or any Hadoop URI"
    )


def _add_run_date_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )


def _add_data_dir_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )


def _add_keep_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keep", type=int, default=2, help="versions per date; default: 2"
    )


def _add_source_args(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url", help="the web service; {feed_id} in it stands for the feed"
    )
    source.add_argument(
        "--data-dir", help="a folder whose api_pages table has logged responses"
    )
    feeds = parser.add_mutually_exclusive_group()
    feeds.add_argument(
        "--feeds", type=int, nargs="+", default=[1], help="the feeds to request"
    )
    feeds.add_argument(
        "--feed-table", help="Parquet whose feed_id column names those feeds"
    )
    parser.add_argument(
        "--connections", type=int, help="requests at a time; default: all cores"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail if any one feed does"
    )


def _build_source(spark: SparkSession, args: Namespace) -> DataFrame | LiveFeeds:
    if args.url is None:
        return read_documents(spark, args.data_dir, "api_pages")
    if args.feed_table:
        feeds = spark.read.parquet(args.feed_table)
    else:
        feeds = create_small_df(
            spark, ({"feed_id": feed} for feed in args.feeds), "feed_id BIGINT"
        )
    return LiveFeeds(PagedService(args.url), feeds, args.connections)


def _cmd_extract(spark: SparkSession, args: Namespace) -> None:
    """Fetch and validate the pages for a run date and write their records to bronze."""
    source = _build_source(spark, args)
    _print_reports(
        jobs.run_extract(spark, args.base, source, args.run_date, args.strict)
    )


def _cmd_silver(spark: SparkSession, args: Namespace) -> None:
    """Build the silver layer from bronze for a run date."""
    _print_reports(jobs.run_silver(spark, args.base, args.run_date, args.bronze))


def _cmd_gold(spark: SparkSession, args: Namespace) -> None:
    """Build the gold layer from silver for a run date."""
    _print_reports(jobs.run_gold(spark, args.base, args.run_date))


def _cmd_daily(spark: SparkSession, args: Namespace) -> None:
    """Run extract, silver and gold for a date, with one retry each."""
    source = _build_source(spark, args)
    reports = jobs.run_daily(
        spark, args.base, source, args.run_date, args.strict, args.resume
    )
    _print_reports(reports)


def _cmd_check(spark: SparkSession, args: Namespace) -> None:
    """Report minimum row count violations for a run date and fail if any is critical."""
    thresholds = read_table(spark, args.data_dir, "layer_thresholds")
    _write_or_show(jobs.run_check(spark, args.base, thresholds, args.run_date), args)


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill silver for a date range from decoded records."""
    records = read_table(spark, args.data_dir, "raw_breweries")
    _print_reports(jobs.run_backfill(spark, args.base, records, args.first, args.last))


def _cmd_absorb_late(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving records into silver and gold and show the counts that changed."""
    records = read_table(spark, args.data_dir, "raw_breweries")
    _write_or_show(refresh.merge_late_records(Lake(spark, args.base), records), args)


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Publish one silver version per landing date and list obsolete directories."""
    records = read_table(spark, args.data_dir, "raw_breweries")
    _print_folders(jobs.run_load(spark, args.base, records, args.keep))


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish gold for dates that pass the quality gate and show the latest serving status."""
    lake = Lake(spark, args.base)
    publish.publish_gold(lake, read_table(spark, args.data_dir, "raw_breweries"))
    _write_or_show(
        publish.get_serving_status(lake).orderBy("run_date", ascending=False), args
    )


def _cmd_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the silver partition for a run date into the current-state table."""
    lake = Lake(spark, args.base)
    current.merge_silver(current.current_table(lake), lake.silver.read([args.run_date]))


def _cmd_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the history table of validity periods from all silver partitions."""
    lake = Lake(spark, args.base)
    summaries.store_history(lake, lake.silver.read())


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the silver partition for a run date."""
    _write_or_show(
        compaction.compact_silver(Lake(spark, args.base), [args.run_date]), args
    )


def _cmd_expire(spark: SparkSession, args: Namespace) -> None:
    """Expire old table versions and list the directories that can now be deleted."""
    lake = Lake(spark, args.base)
    _print_folders(
        lake.expire(args.keep) + current.current_table(lake).expire(args.keep)
    )


def _cmd_erase(spark: SparkSession, args: Namespace) -> None:
    """Erase listings from all dates and list the directories to delete to complete the erasure."""
    folders = erasure.erase_ids(Lake(spark, args.base), spark.read.parquet(args.ids))
    _print_folders(folders)
    if folders:
        logger.warning(
            "Erased records stay on storage until the listed folders are deleted."
        )


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Export a run date's layers from decoded records to plain directories for external readers."""
    records = read_table(spark, args.data_dir, "raw_breweries")
    jobs.run_export(spark, args.base, records, args.run_date)


def _cmd_typed_silver(spark: SparkSession, args: Namespace) -> None:
    """Build silver from a run date's array files, adding new source fields as typed columns."""
    lake = Lake(spark, args.base)
    files = lake.array_files.read([args.run_date])
    _print_reports(raise_on_failure(typed_silver.build_typed_silver(lake, files)))


def _cmd_clean(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the cleaned listings table from all silver partitions."""
    lake = Lake(spark, args.base)
    summaries.store_clean_listings(lake, lake.silver.read())


def _cmd_star(spark: SparkSession, args: Namespace) -> None:
    """Load the silver partition for a run date into the star schema used by dashboards."""
    lake = Lake(spark, args.base)
    star_schema.load_star(lake, lake.silver.read([args.run_date]))


def _cmd_show(spark: SparkSession, args: Namespace) -> None:
    """Print a layer's schema and sample rows for a run date."""
    table = Lake(spark, args.base).layer(args.layer)
    day = args.run_date
    df = (
        table.read([day])
        if args.version is None
        else table.read_versions({day: args.version})
    )
    df.printSchema()
    df.show()


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on an input table, resuming from its last checkpoint."""
    start_query, table_name = STREAMS[args.name]
    stream_df = stream_table(spark, args.data_dir, table_name)
    start_query(Lake(spark, args.base), stream_df, args.every).awaitTermination()


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a report or job on the input tables and show or write its result."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _print_folders(folders: Iterable[str]) -> None:
    for folder in folders:
        print(json.dumps({"unneeded_folder": folder}))


def _print_reports(reports: Iterable[StepReport]) -> None:
    for report in reports:
        print(json.dumps(asdict(report), default=str))
