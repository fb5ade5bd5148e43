"""Build gold: counts by type and location for each date, as sorted, unpartitioned Parquet."""

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.gold import apply_differences, to_gold
from hoplake.plans.reports import StepReport, report_failures, sort_by_date, store_layer
from hoplake.plans.silver import SilverChange
from hoplake.sources.lake import Lake


def build_gold(lake: Lake, dates: Iterable[date]) -> list[StepReport]:
    """Build gold for ``dates`` from stored silver. Empty dates are skipped; missing dates fail."""
    dates = set(dates)
    silver_labels = lake.labels("silver", dates)
    external_dates = lake.external_silver.dates(dates.difference(silver_labels))
    failures = report_failures(
        "gold",
        dict.fromkeys(
            dates.difference(silver_labels, external_dates), "silver is missing"
        ),
    )
    if not silver_labels and not external_dates:
        return sort_by_date(failures)
    sources = [
        lake.silver.read(silver_labels),
        *map(lake.external_silver.read, external_dates),
    ]
    silver = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    reports = store_layer(
        "gold",
        lake.gold.built_from(silver_labels.get),
        to_gold(silver),
        [*silver_labels, *external_dates],
    )
    return sort_by_date(reports + failures)


def update_gold(lake: Lake, change: SilverChange) -> list[StepReport]:
    """Incrementally apply the latest silver change to the stored counts, without reading silver.

    Dates with missing or stale gold, e.g. after an interruption between layers, are fully rebuilt.
    """
    base_versions = change.based_on
    synced_dates = [
        day
        for day in base_versions
        if lake.gold.version(day).source == base_versions[day]
    ]
    rebuild_reports = build_gold(lake, set(change.dates).difference(synced_dates))
    if not synced_dates:
        return rebuild_reports
    # A row with a null id adds 0 to the count but keeps its group in gold.
    additions = change.added.unionByName(change.without_id, allowMissingColumns=True)
    counts = apply_differences(lake.gold.read(synced_dates), change.removed, additions)
    gold = lake.gold.built_from(lake.labels("silver", synced_dates).get)
    update_reports = store_layer(
        "gold", gold, counts.filter(F.col("run_date").isin(synced_dates)), synced_dates
    )
    return sort_by_date(update_reports + rebuild_reports)


def gold_from_silver(
    lake: Lake, silver: DataFrame, dates: Iterable[date] = ()
) -> list[StepReport]:
    """Build gold for the dates in ``silver``, reporting any of ``dates`` with no rows as empty."""
    return store_layer("gold", lake.gold, to_gold(silver), dates)
