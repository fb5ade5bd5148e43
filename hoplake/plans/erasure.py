"""Erasure requests: delete listings from all stored dates in bronze, silver and gold."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.documents import get_nested_field
from hoplake.operators.gold import apply_differences, to_gold
from hoplake.operators.key_filter import (
    MAYBE_MATCH_COLUMN,
    KeyBloomFilter,
    build_key_filter,
    split_possible_matches,
    split_possible_duplicates,
)
from hoplake.operators.run_calendar import collect_run_dates
from hoplake.operators.skew import salted_join
from hoplake.schema import GOLD_KEY, LAYERS, SILVER_KEY
from hoplake.scratch import materialize, workspace
from hoplake.sources.lake import Lake
from hoplake.sources.tables import create_small_df


def erase_ids(lake: Lake, ids: DataFrame) -> list[str]:
    """Erase listings whose ``id`` is in ``ids`` from all three layers and expire old versions.

    Only affected dates are rewritten and, in silver, only affected location partitions. Each
    step derives its remaining work from stored data, so rerunning completes an interrupted erasure.
    Returns directories from earlier runs that may still contain erased records. Readers no longer
    see them, but the erasure is not complete until the storage owner deletes them.
    """
    with workspace(lake.spark):
        ids = materialize(
            ids.select(F.col("id").cast("string")).dropna().distinct(), "ids"
        )
        id_filter = build_key_filter(ids, ["id"], ids.schema)
        _erase_from_bronze(lake, ids, id_filter)
        to_erase, retained = _find_silver_rows_to_erase(lake, ids, id_filter)
        if dates := collect_run_dates(to_erase):
            null_id_rows = retained.filter(F.col("id").isNull())
            _erase_from_gold(lake, to_erase, null_id_rows, lake.gold.dates(dates))
            lake.silver.update(to_erase, lake.silver.read([]), ["id"], dates, retained)
    return [folder for layer in LAYERS for folder in lake.layer(layer).expire(keep=1)]


def compute_layer_totals(lake: Lake, dates: Iterable[date]) -> DataFrame:
    """Count stored ``rows`` and ``breweries`` per date and layer, using 0 for missing data."""
    dates = list(dates)
    layer_dfs = {
        "bronze": _read_bronze_ids(lake, dates),
        "silver": lake.silver.read(dates),
    }
    totals = {layer: _count_rows_and_ids(df) for layer, df in layer_dfs.items()}
    gold_by_date = lake.gold.read(dates).groupBy("run_date")
    totals["gold"] = gold_by_date.agg(F.count("*"), F.sum("qtd_breweries"))
    empty_totals = create_small_df(
        lake.spark,
        ({"run_date": day, "layer": layer} for day in dates for layer in LAYERS),
        "run_date DATE, rows BIGINT, breweries BIGINT, layer STRING",
    )
    labelled = (df.withColumn("layer", F.lit(layer)) for layer, df in totals.items())
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("rows", "breweries")
    )
    return (
        reduce(DataFrame.union, labelled, empty_totals)
        .groupBy("run_date", "layer")
        .agg(*sums)
    )


def _count_rows_and_ids(df: DataFrame) -> DataFrame:
    """Count rows and distinct ids per date, shuffling only ids that may be duplicates."""
    maybe_duplicate = F.col(MAYBE_MATCH_COLUMN)
    id_col = F.col("id")
    n_ids = F.count_distinct(F.when(maybe_duplicate, id_col)) + F.count(
        F.when(~maybe_duplicate, id_col)
    )
    return (
        split_possible_duplicates(df, SILVER_KEY)
        .marked.groupBy("run_date")
        .agg(F.count("*"), n_ids)
    )


def _read_bronze_ids(lake: Lake, dates: list[date] | None = None) -> DataFrame:
    bronze = lake.bronze.with_schema("run_date DATE, record STRUCT<id: STRING>").read(
        dates
    )
    return bronze.select("run_date", "record.id")


def _erase_from_bronze(lake: Lake, ids: DataFrame, id_filter: KeyBloomFilter) -> None:
    """Delete matching bronze lines, rewriting the rest verbatim without re-encoding them."""
    candidate_ids, _ = split_possible_matches(_read_bronze_ids(lake), id_filter, ["id"])
    dates = collect_run_dates(
        candidate_ids.distinct().join(ids.hint("merge"), "id", "semi")
    )
    if dates:
        table = lake.bronze.as_lines().gzipped()
        lines = table.read(dates).withColumn(
            "id", get_nested_field(F.col("line"), "record", "id")
        )
        candidates, unmatched = split_possible_matches(lines, id_filter, ["id"])
        candidates = materialize(candidates, "suspects")
        false_positives = salted_join(
            candidates, ids, ["id"], spread_by="line", how="anti"
        )
        written = table.replace(
            unmatched.union(table.by_folder(false_positives)).drop("id")
        )
        table.withdraw(day for day in dates if day not in written)


def _find_silver_rows_to_erase(
    lake: Lake, ids: DataFrame, id_filter: KeyBloomFilter
) -> tuple[DataFrame, DataFrame]:
    """Return ids and gold keys as (rows to erase, Bloom filter false positives and null ids)."""
    flagged = split_possible_matches(lake.silver.read(), id_filter, ["id"]).marked
    candidates = flagged.filter(
        F.col(MAYBE_MATCH_COLUMN) | F.col("id").isNull()
    ).select("id", *GOLD_KEY)
    ids_to_erase = ids.withColumn("erased", F.lit(True))
    joined = materialize(
        candidates.join(ids_to_erase.hint("merge"), "id", "left"), "found"
    )
    return joined.filter("erased"), joined.filter("erased is null")


def _erase_from_gold(
    lake: Lake, to_erase: DataFrame, null_id_rows: DataFrame, dates: list[date]
) -> None:
    """Subtract the erased rows from the gold counts.

    This runs before the silver update so that a rerun can still find the affected dates in silver.
    Stored counts are reused only if they were built from the current silver version. Corrected
    counts have no source label, so a rerun recomputes them from silver and never subtracts twice.
    """
    if dates:
        # An unversioned directory may have been overwritten without detection.
        labels = lake.labels(
            "silver", [day for day in dates if lake.silver.version(day).number]
        )
        synced_dates = {
            day for day in labels if lake.gold.version(day).source == labels[day]
        }
        recomputed = to_gold(lake.silver.read(set(dates) - synced_dates))
        before = lake.gold.read(synced_dates).unionByName(recomputed)
        after = apply_differences(before, to_erase, null_id_rows)
        written = lake.gold.replace(after.filter(F.col("run_date").isin(dates)))
        lake.gold.withdraw(day for day in dates if day not in written)
