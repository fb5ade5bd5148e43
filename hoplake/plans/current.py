"""Maintain a current-state table with one row per brewery by upserting incoming records.

A merge keeps the highest-precedence row under a total ordering, and the earliest ``first_seen``.
Merges are therefore idempotent and order-independent: late-arriving old records never overwrite
newer ones. Only the batch is written, without a shuffle; it is merged on read or at compaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.clock import to_utc_date
from hoplake.functions.records import is_missing
from hoplake.operators.silver import normalize_records
from hoplake.schema import RECORD_COLUMNS, RECORD_FIELDS
from hoplake.scratch import materialize_partitions, workspace
from hoplake.sources.lake import Lake
from hoplake.sources.merged_table import MergedTable

_SCHEMA = f"{RECORD_COLUMNS}, run_date DATE, record_id BIGINT, first_seen DATE"
_VALUE_COLUMNS = (
    *(field for field in RECORD_FIELDS if field != "id"),
    "run_date",
    "record_id",
)


def current_table(lake: Lake) -> MergedTable:
    """Return the current-state table. ``record_id`` is null for rows sourced from silver."""
    return MergedTable(
        lake.spark, lake.path("silver/current_breweries"), _SCHEMA, _deduplicate_by_id
    )


def merge_silver(table: MergedTable, silver: DataFrame) -> None:
    """Upsert silver rows, which take precedence over decoded records with the same run date."""
    table.merge(_candidates(silver.withColumn("record_id", F.lit(None).cast("long"))))


def merge_records(table: MergedTable, records: DataFrame) -> None:
    """Upsert decoded records as a single batch."""
    table.merge(_candidates(normalize_records(records)))


def merge_daily_arrivals(table: MergedTable, records: DataFrame) -> None:
    """Upsert decoded records in one batch per UTC day of ``landed_at``, reading them only once."""
    normalized = normalize_records(records).withColumn(
        "landed_on", to_utc_date("landed_at")
    )
    with workspace(table.spark):
        for batch in materialize_partitions(
            _candidates(normalized, "landed_on"), "landed_on"
        ).values():
            table.merge(batch)


def _candidates(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    rows_with_id = df.filter(~is_missing(F.col("id")))
    return rows_with_id.select(
        "id", *_VALUE_COLUMNS, F.col("run_date").alias("first_seen"), *passthrough_cols
    )


def _deduplicate_by_id(candidates: DataFrame) -> DataFrame:
    precedence = F.struct(-F.unix_date("run_date"), "record_id")
    merged = candidates.groupBy("id").agg(
        F.min_by(F.struct(*_VALUE_COLUMNS), precedence).alias("winner"),
        F.min("first_seen").alias("first_seen"),
    )
    return merged.select("id", "winner.*", "first_seen")
