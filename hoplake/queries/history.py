"""Brewery history queries: change feeds, validity periods, current state and distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.operators import history
from hoplake.operators.sketches import estimate_distinct_ids_by_week
from hoplake.plans import current, summaries
from hoplake.sources.lake import Lake
from hoplake.sources.tables import read_table


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of added, removed and changed breweries from daily full snapshots."""
    return history.change_feed(read_table(spark, data_dir, "silver_breweries"))


def brewery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each brewery's name, type and location."""
    lake = Lake.scratch(spark)
    summaries.store_history(lake, read_table(spark, data_dir, "silver_breweries"))
    return summaries.history_table(lake).read()


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brewery type transitions, such as openings and closures, per date and location."""
    return history.type_changes(read_table(spark, data_dir, "silver_breweries"))


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breweries that disappear and reappear, which suggests records lost in pagination."""
    return history.absences(read_table(spark, data_dir, "silver_breweries"))


def current_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a current-state table from silver, then upsert each day's incoming records."""
    table = current.current_table(Lake.scratch(spark))
    current.merge_silver(table, read_table(spark, data_dir, "silver_breweries"))
    current.merge_daily_arrivals(table, read_table(spark, data_dir, "raw_breweries"))
    return table.read().drop("record_id")


def approx_distinct_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct breweries per location and week.

    Merges daily sketches because distinct counts are not additive.
    """
    lake = Lake.scratch(spark)
    summaries.store_id_sketches(lake, read_table(spark, data_dir, "raw_breweries"))
    return estimate_distinct_ids_by_week(summaries.id_sketch_table(lake).read())
