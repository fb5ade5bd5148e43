"""Data quality checks: completeness, types, duplicates, volumes and spelling variants."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.geo import COORDINATE_LIMITS, parse_decimal
from hoplake.functions.records import is_invalid, is_missing, concat_matching_names
from hoplake.operators.run_calendar import build_run_calendar
from hoplake.operators.silver import normalize_records, find_duplicate_records
from hoplake.operators.skew import with_group_aggregates
from hoplake.schema import GOLD_KEY, LAYERS, RECORD_FIELDS, REQUIRED_FIELDS, SILVER_KEY


@dataclass(frozen=True)
class VolumeRule:
    """Anomaly thresholds for a feed's daily row count, relative to the median of recent runs."""

    history: int = 7
    min_history: int = 3
    low: float = 0.5
    high: float = 1.5


@dataclass(frozen=True)
class PublishRule:
    """Thresholds for publishing a run date, as percentages of its rows and the previous run's."""

    max_invalid_percent: float = 2
    min_volume_percent: float = 50


def aggregate_by_date_and_field(
    records: DataFrame, measures: dict[str, list[Column]], *extra_keys: str
) -> DataFrame:
    """Return one row per run date and field, computing all aggregates in a single pass."""
    structs = [
        F.struct(F.lit(field).alias("field"), *columns)
        for field, columns in measures.items()
    ]
    aggregated = records.groupBy("run_date", *extra_keys).agg(
        F.array(*structs).alias("fields")
    )
    return aggregated.select("run_date", *extra_keys, F.inline("fields"))


def missing_value_counts(field: str) -> list[Column]:
    """Return the ``n_null`` and ``n_empty`` aggregate expressions for a string field."""
    value = F.col(field)
    return [
        F.count_if(value.isNull()).alias("n_null"),
        F.count_if(value == "").alias("n_empty"),
    ]


def count_missing_required_fields(records: DataFrame) -> DataFrame:
    """Count nulls and empty strings in each required field, per run date."""
    n_rows = F.count("*").alias("n_rows")
    counts = aggregate_by_date_and_field(
        records,
        {field: [n_rows, *missing_value_counts(field)] for field in REQUIRED_FIELDS},
    )
    n_missing = F.col("n_null") + F.col("n_empty")
    return counts.withColumn("missing_share", n_missing / F.col("n_rows"))


def summarize_coordinate_validity(records: DataFrame) -> DataFrame:
    """Count missing, non-numeric, out-of-range and valid values per run date and coordinate."""
    categories = ("missing", "not_numeric", "out_of_range", "valid")
    parsed = records.withColumns(
        {f"{field}_degrees": parse_decimal(F.col(field)) for field in COORDINATE_LIMITS}
    )
    classified = parsed.withColumns(
        {
            field: F.when(is_missing(F.trim(field)), "missing")
            .when(F.col(f"{field}_degrees").isNull(), "not_numeric")
            .when(F.abs(f"{field}_degrees") > limit, "out_of_range")
            .otherwise("valid")
            for field, limit in COORDINATE_LIMITS.items()
        }
    )
    return aggregate_by_date_and_field(
        classified,
        {
            field: [
                F.count_if(F.col(field) == name).alias(f"n_{name}")
                for name in categories
            ]
            for field in COORDINATE_LIMITS
        },
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return ids duplicated within a run date, with their distinct feed and version counts."""
    duplicates = find_duplicate_records(records)
    return duplicates.groupBy(*SILVER_KEY, "n_rows").agg(
        F.count_distinct("feed_id").alias("n_feeds"),
        F.count_distinct(F.struct(*RECORD_FIELDS)).alias("n_versions"),
    )


def count_layer_rows(records: DataFrame) -> DataFrame:
    """Count the rows that ``records`` produces in each layer, per run date, in a single scan."""
    first_record = F.min_by(F.struct("brewery_type", "state_province"), "record_id")
    id_counts = (
        normalize_records(records)
        .groupBy(*SILVER_KEY)
        .agg(first_record.alias("first"), F.count("*").alias("n"))
    )
    group_counts = (
        id_counts.select("run_date", "first.*", "n")
        .groupBy(*GOLD_KEY)
        .agg(F.sum("n").alias("n_records"), F.count("*").alias("n_ids"))
    )
    layer_counts = group_counts.groupBy("run_date").agg(
        F.sum("n_records").alias("bronze"),
        F.sum("n_ids").alias("silver"),
        F.count("*").alias("gold"),
    )
    return layer_counts.unpivot("run_date", list(LAYERS), "layer", "n_rows")


def check_layer_sizes(layer_counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Check each layer's row count per run date against every minimum defined for that layer."""
    passed = F.col("n_rows") >= F.col("min_rows")
    return layer_counts.join(thresholds, "layer").select(
        "run_date",
        "rule_id",
        "layer",
        "severity",
        "min_rows",
        "n_rows",
        passed.alias("passed"),
    )


def count_invalid_records(records: DataFrame) -> DataFrame:
    """Count total rows and rows missing a required field, per run date."""
    return records.groupBy("run_date").agg(
        F.count("*").alias("n_rows"), F.count_if(is_invalid()).alias("n_invalid")
    )


def evaluate_publish_rule(
    daily_counts: DataFrame, rule: PublishRule = PublishRule()
) -> DataFrame:
    """Add ``published`` and the failed checks (``refused_by``) to ``count_invalid_records`` rows."""
    previous_counts = daily_counts.join(
        build_run_calendar(daily_counts), "run_date"
    ).select(
        F.col("next_date").alias("run_date"), F.col("n_rows").alias("previous_rows")
    )
    n_rows = F.col("n_rows")
    failed_checks = concat_matching_names(
        {
            "invalid_share": F.col("n_invalid") * 100
            > n_rows * rule.max_invalid_percent,
            "volume_drop": n_rows * 100
            < F.col("previous_rows") * rule.min_volume_percent,
        }
    )
    return daily_counts.join(previous_counts, "run_date", "left").select(
        "run_date",
        "n_rows",
        "n_invalid",
        (failed_checks == "").alias("published"),
        F.nullif(failed_checks, F.lit("")).alias("refused_by"),
    )


def find_spelling_variants(silver: DataFrame) -> DataFrame:
    """Map locations that differ only in case or space padding to their most frequent spelling."""
    spellings = (
        silver.groupBy("state_province")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("normal_form", F.lower(F.trim("state_province")))
    )
    most_frequent = F.min_by(
        "state_province", F.struct(-F.col("n_rows"), "state_province")
    )
    variants = with_group_aggregates(
        spellings,
        ["normal_form"],
        most_frequent.alias("preferred"),
        F.count_if(F.col("normal_form") != "").alias("n_spellings"),
        spread_by="state_province",
        having=F.col("n_spellings") > 1,
    )
    return variants.select("state_province", "normal_form", "n_rows", "preferred")


def detect_volume_anomalies(
    records: DataFrame, rule: VolumeRule = VolumeRule()
) -> DataFrame:
    """Find run dates where a feed is missing or its row count is far from its rolling median.

    To avoid a cross join of feeds and dates, each count is exploded to its own run and the later
    runs whose baseline includes it. A run that receives no counts has a baseline of 0 and is
    skipped.
    """
    calendar = build_run_calendar(records)
    age = F.col("age")
    count = F.col("count")
    day_no = F.col("day_no")
    daily_counts = (
        records.groupBy("feed_id", "run_date")
        .count()
        .join(calendar, "run_date")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(rule.history))))
        .groupBy("feed_id", (day_no + age).alias("day_no"))
        .agg(
            F.sum(F.when(age == 0, count).otherwise(0)).alias("n_rows"),
            F.sort_array(F.collect_list(F.when(age > 0, count))).alias("recent"),
        )
        .join(calendar, "day_no")
        .filter(day_no >= rule.min_history)
    )
    n_rows = F.col("n_rows")
    baseline = F.col("baseline")
    anomaly_type = (
        F.when(n_rows == 0, "missing")
        .when(n_rows < baseline * rule.low, "low")
        .when(n_rows > baseline * rule.high, "high")
    )
    median = _median_with_zeros(F.col("recent"), F.least(day_no, F.lit(rule.history)))
    return (
        daily_counts.select("feed_id", "run_date", "n_rows", median.alias("baseline"))
        .withColumn("kind", anomaly_type)
        .filter((baseline > 0) & F.col("kind").isNotNull())
    )


def _median_with_zeros(sorted_counts: Column, n: Column) -> Column:
    """Return the median of ascending positive counts, left-padded with zeros to length ``n``."""
    padded = F.concat(
        F.array_repeat(F.lit(0).cast("long"), n - F.size(sorted_counts)), sorted_counts
    )
    return (
        F.get(padded, F.shiftright(n - 1, 1)) + F.get(padded, F.shiftright(n, 1))
    ) / 2
