"""End-to-end layer jobs: initial runs, reruns, restarts, backfills and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.functions.clock import is_late_arrival
from hoplake.operators.array_files import get_latest_files, get_earliest_files
from hoplake.operators.run_calendar import count_rows_by_date, collect_run_dates
from hoplake.operators.validation import valid_records
from hoplake.plans.chain import (
    bronze_step_from_records,
    bronze_step_from_responses,
    run_layers,
)
from hoplake.plans.gold import build_gold, gold_from_silver
from hoplake.plans.metrics import log_run, read_metrics
from hoplake.plans.refresh import merge_late_records, rebuild_from_files
from hoplake.plans.reports import written_dates
from hoplake.plans.silver import BronzeSource, build_silver, silver_from_records
from hoplake.schema import GOLD_KEY, RECORD_FIELDS
from hoplake.sources.lake import Lake
from hoplake.sources.tables import read_documents, read_table


def daily_lake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process logged responses through bronze, silver and gold, and return the gold table."""
    lake = Lake.scratch(spark)
    responses = read_documents(spark, data_dir, "api_pages")
    log_run(
        lake,
        run_layers(
            lake,
            collect_run_dates(responses),
            bronze_step_from_responses(lake, responses),
        ),
    )
    return _read_stored_gold(lake)


def transform_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on the current array files. Dates with a corrupt file are not written."""
    lake = Lake.scratch(spark)
    files = read_documents(spark, data_dir, "bronze_files")
    lake.array_files.add(files)
    build_silver(lake, collect_run_dates(files), BronzeSource.FILES)
    return lake.silver.read().select("run_date", *RECORD_FIELDS)


def aggregate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on all silver dates, writing sorted brewery counts by type and location."""
    lake = Lake.scratch(spark)
    gold_from_silver(lake, read_table(spark, data_dir, "silver_breweries"))
    return _read_stored_gold(lake)


def backfill_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver for all dates of the decoded records in a single job."""
    lake = Lake.scratch(spark)
    silver_from_records(lake, read_table(spark, data_dir, "raw_breweries"))
    return lake.silver.read().select("run_date", "record_id", *RECORD_FIELDS)


def rerun_date_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each date on its original files, then its latest; tag gold rows with their source run."""
    lake = Lake.scratch(spark)
    files = read_documents(spark, data_dir, "bronze_files")
    rebuild_from_files(lake, get_earliest_files(files))
    overwritten_dates = written_dates(rebuild_from_files(lake, get_latest_files(files)))
    from_run = F.when(F.col("run_date").isin(overwritten_dates), 2).otherwise(1)
    return _read_stored_gold(lake).withColumn("from_run", from_run)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline after silver, then resume it to build only the missing outputs."""
    lake = Lake.scratch(spark)
    records = read_table(spark, data_dir, "raw_breweries")
    dates = collect_run_dates(records)
    bronze_step = bronze_step_from_records(lake, records)
    run_layers(lake, dates, bronze_step, through="silver")
    run_layers(lake, dates, bronze_step, resume=True)
    return _read_stored_gold(lake)


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process valid records through all layers and return the logged row counts and durations."""
    lake = Lake.scratch(spark)
    records = read_table(spark, data_dir, "raw_breweries")
    input_counts = count_rows_by_date(records)
    log_run(
        lake,
        run_layers(
            lake, input_counts, bronze_step_from_records(lake, valid_records(records))
        ),
        input_counts,
    )
    return read_metrics(lake).select(
        "run_date", "layer", "rows_in", "rows_out", "seconds"
    )


def late_rows_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from on-time records, merge late arrivals and return the changes."""
    lake = Lake.scratch(spark)
    records = read_table(spark, data_dir, "raw_breweries")
    is_late = is_late_arrival()
    build_gold(lake, written_dates(silver_from_records(lake, records.filter(~is_late))))
    return merge_late_records(lake, records.filter(is_late))


def _read_stored_gold(lake: Lake) -> DataFrame:
    return lake.gold.read().select(*GOLD_KEY, "qtd_breweries")
