"""Queries that run each streaming job until it has processed its entire input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.schema import FETCH_KEY, GOLD_KEY, PAGE_KEY, SILVER_KEY
from hoplake.sources.lake import Lake
from hoplake.sources.tables import stream_table
from hoplake.streaming import gold, monitoring, pages, silver

_LISTING_COLUMNS = ("name", "brewery_type", "state_province")


def stream_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pages and return each element once with its target, bronze or quarantine."""
    lake = Lake.scratch(spark)
    responses = stream_table(spark, data_dir, "api_pages")
    pages.start_pages_to_bronze(lake, responses).awaitTermination()
    accepted = lake.streamed_bronze.read().select(
        *PAGE_KEY,
        "position",
        F.col("record")["id"].alias("id"),
        F.lit("bronze").alias("target")
    )
    rejected = pages.element_quarantine_table(lake).read()
    return accepted.union(
        rejected.select(*PAGE_KEY, "position", "id", F.lit("quarantine"))
    )


def stream_fetch_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether and when each fetch completed, handling pages that arrive out of order."""
    lake = Lake.scratch(spark)
    responses = stream_table(spark, data_dir, "api_pages")
    pages.start_fetch_completion(lake, responses).awaitTermination()
    status = pages.fetch_status_table(lake).read()
    return status.select(
        *FETCH_KEY, "n_pages", "end_page", "complete", "n_records", "completed_at"
    )


def stream_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver for every new or replaced bronze file and return the final table."""
    lake = Lake.scratch(spark)
    files = stream_table(spark, data_dir, "bronze_files")
    silver.start_files_to_silver(lake, files).awaitTermination()
    return lake.silver.read().select(*SILVER_KEY, "file_id", *_LISTING_COLUMNS)


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records into silver, deduplicating by run date and id, and return the final table."""
    lake = Lake.scratch(spark)
    records = stream_table(spark, data_dir, "raw_breweries")
    silver.start_records_to_silver(lake, records).awaitTermination()
    return lake.silver.read().select(*SILVER_KEY, "record_id", *_LISTING_COLUMNS)


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold counts from the record files in arrival order and return the final table."""
    lake = Lake.scratch(spark)
    records = stream_table(spark, data_dir, "raw_breweries")
    gold.start_gold_counts(lake, records).awaitTermination()
    return lake.gold.read().select(*GOLD_KEY, "qtd_breweries")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly counts of fetched, invalid, missing-location and late records as they arrive."""
    lake = Lake.scratch(spark)
    records = stream_table(spark, data_dir, "raw_breweries")
    monitoring.start_hourly_quality(lake, records).awaitTermination()
    return monitoring.hourly_quality_table(lake).read()


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each task that failed and exhausted its retry."""
    lake = Lake.scratch(spark)
    task_runs = stream_table(spark, data_dir, "task_runs")
    monitoring.start_failure_alerts(lake, task_runs).awaitTermination()
    return monitoring.read_alerts(lake)
