"""Publish gold behind a quality gate, so that readers fall back to the last good date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.quality import (
    PublishRule,
    evaluate_publish_rule,
    count_invalid_records,
)
from hoplake.operators.silver import to_silver
from hoplake.operators.validation import valid_records
from hoplake.plans.gold import gold_from_silver
from hoplake.sources.lake import Lake
from hoplake.sources.snapshot_table import SnapshotTable
from hoplake.sources.tables import create_small_df

_GATE_SCHEMA = "run_date DATE, n_rows BIGINT, n_invalid BIGINT, published BOOLEAN, refused_by STRING"


def quality_gate_table(lake: Lake) -> SnapshotTable:
    """Return the audit table of the latest gate decision and failed checks for each run date."""
    return lake.snapshot_table("audit/publish_gate", _GATE_SCHEMA)


def publish_gold(
    lake: Lake, records: DataFrame, rule: PublishRule = PublishRule()
) -> None:
    """Publish gold for the dates in ``records`` that pass the quality gate; unpublish the rest.

    Each date is compared with the previous date, whether from this run or an earlier one.
    """
    gate_table = quality_gate_table(lake)
    prior_decisions = {
        row.run_date: row.asDict() for row in gate_table.read().collect()
    }
    counts = {
        row.run_date: row.asDict() for row in count_invalid_records(records).collect()
    }
    history = create_small_df(
        lake.spark, (prior_decisions | counts).values(), _GATE_SCHEMA
    )
    results = evaluate_publish_rule(history, rule).filter(
        F.col("run_date").isin(list(counts))
    )
    decisions = {row.run_date: row.asDict() for row in results.collect()}

    passed_dates = [
        run_date for run_date, decision in decisions.items() if decision["published"]
    ]
    lake.gold.withdraw(decisions.keys() - passed_dates)
    accepted = valid_records(records).filter(F.col("run_date").isin(passed_dates))
    gold_from_silver(lake, to_silver(accepted))
    gate_table.write(
        create_small_df(
            lake.spark, (prior_decisions | decisions).values(), _GATE_SCHEMA
        )
    )


def read_served_gold(lake: Lake, as_of: date) -> DataFrame:
    """Read gold for the latest published date on or before ``as_of``."""
    served_date = _latest_published_date(lake.gold.dates(), as_of)
    return lake.gold.read([served_date] if served_date else [])


def get_serving_status(lake: Lake) -> DataFrame:
    """Return each gate decision with the date served to readers and its total brewery count."""
    decisions = quality_gate_table(lake).read().collect()
    published_dates = lake.gold.dates()
    rows = (
        row.asDict()
        | {"served_date": _latest_published_date(published_dates, row.run_date)}
        for row in decisions
    )
    totals = (
        lake.gold.read()
        .groupBy(F.col("run_date").alias("served_date"))
        .agg(F.sum("qtd_breweries").alias("served_breweries"))
    )
    status = create_small_df(lake.spark, rows, f"{_GATE_SCHEMA}, served_date DATE")
    return status.join(totals, "served_date", "left").select(
        *status.columns, "served_breweries"
    )


def _latest_published_date(published_dates: list[date], as_of: date) -> date | None:
    return max(
        (run_date for run_date in published_dates if run_date <= as_of), default=None
    )
