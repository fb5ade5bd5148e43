"""Audits of the silver transformation rules, and lookups on the silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.operators import silver
from hoplake.schema import UNKNOWN_LOCATION
from hoplake.sources.lake import Lake
from hoplake.sources.tables import read_table


def location_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that arrive without a location, with the value the fill rule assigns."""
    return silver.audit_filled_locations(read_table(spark, data_dir, "raw_breweries"))


def dedup_dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each record dropped by deduplication, the surviving record and the data lost."""
    return silver.find_dropped_duplicates(read_table(spark, data_dir, "raw_breweries"))


def silver_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each date's deduplicated rows and those with a null, '' or 'Unknown' location."""
    return silver.count_unknown_locations(read_table(spark, data_dir, "raw_breweries"))


def silver_unknown_location_scan(
    spark: SparkSession, data_dir: str, location: str = UNKNOWN_LOCATION
) -> DataFrame:
    """Write silver partitioned by date and location, and read one location via partition pruning."""
    lake = Lake.scratch(spark)
    lake.silver.replace(read_table(spark, data_dir, "silver_breweries"))
    location_df = lake.silver.read().filter(F.col("state_province") == location)
    return location_df.select(
        "run_date",
        "id",
        "name",
        "brewery_type",
        "city",
        "state_province",
        "state",
        "country",
    )


def silver_lookup_by_id(
    spark: SparkSession, data_dir: str, brewery_id: str = "1"
) -> DataFrame:
    """Look up one brewery on all dates. Predicate pushdown skips non-matching Parquet row groups."""
    return read_table(spark, data_dir, "silver_breweries").filter(
        F.col("id") == brewery_id
    )
