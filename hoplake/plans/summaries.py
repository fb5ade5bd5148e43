"""Materialized summaries for querying across dates without rescanning the records."""

from pyspark.sql import DataFrame

from hoplake.functions.geo import COORDINATE_LIMITS
from hoplake.operators.cleaning import clean_listings
from hoplake.operators.history import validity_periods
from hoplake.operators.sketches import build_id_sketches
from hoplake.schema import RECORD_FIELDS
from hoplake.sources.dated_table import DatedTable
from hoplake.sources.lake import Lake
from hoplake.sources.snapshot_table import SnapshotTable


def history_table(lake: Lake) -> SnapshotTable:
    """Return the SCD Type 2 table that tracks each brewery's name, type and location."""
    return lake.snapshot_table(
        "gold/brewery_history",
        "id STRING, version INT, name STRING, brewery_type STRING, state_province STRING, "
        "valid_from DATE, valid_to DATE",
    )


def store_history(lake: Lake, silver: DataFrame) -> None:
    """Rebuild the history table from all daily snapshots."""
    history_table(lake).write(validity_periods(silver))


def id_sketch_table(lake: Lake) -> DatedTable:
    """Return the table of mergeable id sketches per run date and location."""
    return lake.table(
        "gold/id_sketches", "run_date DATE, state_province STRING, ids BINARY"
    )


def store_id_sketches(lake: Lake, records: DataFrame) -> None:
    """Overwrite the sketches for the dates in ``records``."""
    id_sketch_table(lake).replace(build_id_sketches(records))


def clean_listing_table(lake: Lake) -> DatedTable:
    """Return the table of silver listings cleaned for analysis."""
    fields = (
        f"{f} {'DOUBLE' if f in COORDINATE_LIMITS else 'STRING'}" for f in RECORD_FIELDS
    )
    schema = f"run_date DATE, {', '.join(fields)}, n_rejected INT"
    return lake.table("silver/clean_listings", schema)


def store_clean_listings(lake: Lake, silver: DataFrame) -> None:
    """Overwrite the cleaned listings for the dates in ``silver``.

    Canonical spellings are chosen across all of those dates.
    """
    clean_listing_table(lake).as_partitioned().replace(clean_listings(silver))
