"""Data quality checks and profiling for each day's data."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.operators import quality, sketches
from hoplake.operators.drift import distribution_drift
from hoplake.plans.publish import publish_gold, get_serving_status
from hoplake.sources.lake import Lake
from hoplake.sources.tables import read_table


def quality_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values for each required field, per run date."""
    return quality.count_missing_required_fields(
        read_table(spark, data_dir, "raw_breweries")
    )


def quality_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that longitude and latitude contain valid numbers, per run date."""
    return quality.summarize_coordinate_validity(
        read_table(spark, data_dir, "raw_breweries")
    )


def quality_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids per date and classify them as exact duplicates or conflicting records."""
    return quality.find_duplicate_ids(read_table(spark, data_dir, "raw_breweries"))


def quality_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each date's row count in every layer against the configured minimums."""
    row_counts = quality.count_layer_rows(read_table(spark, data_dir, "raw_breweries"))
    return quality.check_layer_sizes(
        row_counts, read_table(spark, data_dir, "layer_thresholds")
    )


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold for dates that pass the quality gate and return each date's serving status."""
    lake = Lake.scratch(spark)
    publish_gold(lake, read_table(spark, data_dir, "raw_breweries"))
    return get_serving_status(lake).drop("refused_by")


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations partitioned and counted separately only due to case or surrounding spaces."""
    return quality.find_spelling_variants(
        read_table(spark, data_dir, "silver_breweries")
    )


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feeds whose daily count is missing, or far below or above its recent baseline."""
    return quality.detect_volume_anomalies(read_table(spark, data_dir, "raw_breweries"))


def field_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily drift in type, location and country distributions and report the largest shift."""
    return distribution_drift(read_table(spark, data_dir, "raw_breweries"))


def approx_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field per date: nulls, empty values, max length and approximate cardinality."""
    return sketches.profile_fields(read_table(spark, data_dir, "raw_breweries"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values per field, such as skewed locations and placeholder phone numbers."""
    return sketches.find_frequent_values(read_table(spark, data_dir, "raw_breweries"))
