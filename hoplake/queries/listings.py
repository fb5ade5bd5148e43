"""Data cleaning for the brewery directory: duplicate listings, missing locations and types."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.learning.brewery_type import TypeModel, filter_untyped_or_new
from hoplake.learning.segments import segment_locations
from hoplake.operators.clusters import listing_clusters
from hoplake.operators.dedup import get_latest_listings
from hoplake.operators.gold import to_gold
from hoplake.operators.nearest import suggest_locations
from hoplake.operators.run_calendar import collect_run_dates
from hoplake.operators.similar_names import similar_names
from hoplake.scratch import materialize_step
from hoplake.sources.tables import read_table


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that belong to the same business, based on shared phone numbers or websites."""
    return _match_latest_listings(listing_clusters, spark, data_dir)


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate listings: different ids in the same city with near-identical names."""
    return _match_latest_listings(similar_names, spark, data_dir)


def nearest_location_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing location from the nearest brewery with a known location."""
    return _match_latest_listings(suggest_locations, spark, data_dir)


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on silver and predict the brewery type of records with a missing type or a new id."""
    silver = read_table(spark, data_dir, "silver_breweries")
    records = filter_untyped_or_new(
        read_table(spark, data_dir, "raw_breweries"), silver
    )
    predictions = TypeModel.fit(get_latest_listings(silver)).predict(records)
    return predictions.select(
        "record_id", "brewery_type", "predicted_type", "confidence"
    )


def location_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four segments by brewery type distribution on the latest run date."""
    silver = read_table(spark, data_dir, "silver_breweries")
    latest_snapshot = silver.filter(
        F.col("run_date").isin(collect_run_dates(silver)[-1:])
    )
    return materialize_step(
        spark, "segments", lambda: segment_locations(to_gold(latest_snapshot))
    )


def _match_latest_listings(
    matcher: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run ``matcher`` on each id's latest listing, keeping the result and deleting intermediates."""
    listings = get_latest_listings(read_table(spark, data_dir, "silver_breweries"))
    return materialize_step(spark, matcher.__name__, lambda: matcher(listings))
