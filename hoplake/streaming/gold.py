"""Incrementally updated gold counts that converge to the results of the daily batch job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoplake.operators.silver import deduplicate_by_id, to_silver
from hoplake.operators.skew import null_safe_join
from hoplake.schema import GOLD_KEY, SILVER_KEY
from hoplake.sources.lake import GOLD_SCHEMA, Lake
from hoplake.streaming.runner import start_foreach_batch

_INPUT_COLUMNS = (
    "record_id",
    "run_date",
    "id",
    "brewery_type",
    "state_province",
    "state",
)


def start_gold_counts(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update gold incrementally. An id can change groups when an earlier record arrives late.

    Streaming aggregations cannot retract a count, so each batch appends its deduplicated records to
    a narrow state table, looks up each id's previous record and applies deltas to the totals.
    """
    candidates = lake.table(
        "state/gold_contenders",
        "run_date DATE, brewery_type STRING, state_province STRING, id STRING, record_id BIGINT, "
        "batch_id BIGINT",
    )
    totals = lake.table("state/gold_totals", f"{GOLD_SCHEMA}, n_rows BIGINT")

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = to_silver(batch_df).select(*GOLD_KEY, "id", "record_id")
        dates = candidates.as_partitioned().append_batch(deduplicated, batch_id)
        source = f"batch {batch_id}"
        # A replayed batch must not apply its deltas twice.
        if pending_dates := [
            day for day in dates if totals.version(day).source != source
        ]:
            existing = candidates.read(pending_dates).filter(
                F.col("batch_id") < batch_id
            )
            deltas = _compute_count_deltas(
                existing, candidates.read_last_write(pending_dates)
            )
            updated_totals = _sum_deltas(totals.read(pending_dates).unionByName(deltas))
            totals.built_from(lambda _: source).replace(updated_totals)
        lake.gold.replace(totals.read(dates).filter(F.col("n_rows") > 0).drop("n_rows"))
        candidates.fold(dates)

    return start_foreach_batch(
        records.select(*_INPUT_COLUMNS), update_counts, lake, "gold_counts", every
    )


def _compute_count_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute group deltas: -1 for each incoming id's previous group and +1 for its current one."""
    ids = incoming.select(*SILVER_KEY)
    previous = deduplicate_by_id(null_safe_join(existing, ids, SILVER_KEY, "left_semi"))
    current = deduplicate_by_id(previous.unionByName(incoming))
    deltas = current.withColumn("n_rows", F.lit(1)).unionByName(
        previous.withColumn("n_rows", F.lit(-1))
    )
    brewery_delta = F.when(F.col("id").isNotNull(), F.col("n_rows")).otherwise(0)
    return _sum_deltas(deltas.withColumn("qtd_breweries", brewery_delta))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*GOLD_KEY).agg(
        F.sum("qtd_breweries").alias("qtd_breweries"), F.sum("n_rows").alias("n_rows")
    )
