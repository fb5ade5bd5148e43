"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.records import location_partition_value
from hoplake.operators.quality import missing_value_counts, aggregate_by_date_and_field
from hoplake.schema import RECORD_FIELDS

# A sketch size of 2**14 gives distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# Per-task sketches are merged into this many intermediate buckets before the final merge.
_MERGE_BUCKETS = 256


def build_id_sketches(records: DataFrame) -> DataFrame:
    """Build a theta sketch of ids, at most 128 KiB in size, for each run date and location.

    A theta sketch retains the smallest hashes it has seen, so its estimate depends only on the
    set of ids and is unaffected by ordering or duplicates.
    """
    # Hash the id first because sketches ignore empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("id"), _DISTINCT_SKETCH_BITS)
    return (
        records.filter(F.col("id").isNotNull())
        .groupBy("run_date", location_partition_value().alias("state_province"))
        .agg(sketch.alias("ids"))
    )


def estimate_distinct_ids_by_week(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per location and week. A null ``week_start`` covers all dates."""
    week_start = F.date_sub("run_date", F.weekday("run_date"))
    merged_sketch = F.theta_union_agg("ids", _DISTINCT_SKETCH_BITS)
    return (
        sketches.withColumn("week_start", F.explode(F.array(week_start, F.lit(None))))
        .groupBy("state_province", "week_start")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("approx_breweries"))
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute null, empty and approximate distinct counts and max length per run date and field."""

    def build_metrics(field: str) -> list[Column]:
        hashed = F.when(F.col(field).isNotNull(), F.xxhash64(field))
        sketch = F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS).alias("sketch")
        return [
            *missing_value_counts(field),
            F.max(F.length(field)).alias("max_length"),
            sketch,
        ]

    metrics_by_field = {field: build_metrics(field) for field in RECORD_FIELDS}
    partial_aggs = aggregate_by_date_and_field(
        _with_merge_bucket(records), metrics_by_field, "lane"
    )
    return partial_aggs.groupBy("run_date", "field").agg(
        F.sum("n_null").alias("n_null"),
        F.sum("n_empty").alias("n_empty"),
        F.max("max_length").alias("max_length"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
    )


def find_frequent_values(records: DataFrame, min_support: float = 0.003) -> DataFrame:
    """Estimate counts of each field's non-null values found in about ``min_support`` or more of rows.

    Builds a frequent-items sketch per field in a single pass, so raw values are not shuffled. A
    sketch of size m has a maximum error of 3.5 / m of the rows, here a quarter of ``min_support``.
    """
    sketch_size = F.lit(math.ceil(14 / min_support))
    top_k = F.lit(math.ceil(2 / min_support))
    partial_aggs = (
        _with_merge_bucket(records)
        .groupBy("lane")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.call_function(
                    "approx_top_k_accumulate", F.col(field), sketch_size
                ).alias(field)
                for field in RECORD_FIELDS
            ),
        )
    )
    # Group by a constant so tasks with no rows emit no sketch; empty sketches cannot be merged.
    merged = partial_aggs.groupBy(F.lit(True)).agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.call_function(
                "approx_top_k_estimate",
                F.call_function("approx_top_k_combine", F.col(field), sketch_size),
                top_k,
            ).alias(field)
            for field in RECORD_FIELDS
        ),
    )
    return (
        merged.unpivot("n_rows", list(RECORD_FIELDS), "field", "top")
        .select("field", "n_rows", F.inline("top"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("n_rows") * min_support)
        )
        .select(
            "field", F.col("item").alias("value"), F.col("count").alias("approx_rows")
        )
    )


def _with_merge_bucket(records: DataFrame) -> DataFrame:
    return records.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
