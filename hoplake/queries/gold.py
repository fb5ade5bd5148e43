"""Reports on brewery counts by type and location."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.operators import gold
from hoplake.sources.tables import read_table


def gold_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows of each date's sorted gold counts."""
    return gold.preview_gold(_compute_gold_counts(spark, data_dir), n)


def gold_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold counts with subtotals per type, per location and per date."""
    return gold.subtotals(_compute_gold_counts(spark, data_dir))


def top_locations_per_type(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` locations by brewery count per type and date, with their shares."""
    return gold.top_locations(_compute_gold_counts(spark, data_dir), n)


def gold_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each count since the previous run date."""
    return gold.daily_change(_compute_gold_counts(spark, data_dir))


def _compute_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.to_gold(read_table(spark, data_dir, "silver_breweries"))
