"""Tests for the silver-to-gold aggregation job."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoplake.errors import StepFailedError
from hoplake.plans.jobs import run_gold
from tests.comparing import to_sorted_rows
from tests.rows import MONDAY, TUESDAY, make_timestamp, snapshot


def test_counts_are_written_without_subpartitions_and_sorted_nulls_first(
    spark, lake, table
):
    listings = [
        snapshot("a", state_province="b", brewery_type="nano"),
        snapshot("b", state_province="b", brewery_type="nano"),
        snapshot("", state_province="b", brewery_type="large"),
        snapshot(None, state_province="b", brewery_type=None),
        snapshot("e", state_province="Z", brewery_type="nano"),
        snapshot("f", state_province=None, brewery_type="taproom"),
    ]
    lake.silver.replace(table("silver_breweries", [*listings, snapshot("g", TUESDAY)]))
    run_gold(spark, lake.base, make_timestamp(MONDAY, hours=6))
    files = sorted(Path(lake.gold.folder(MONDAY)).glob("*.parquet"))
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [tuple(row.values()) for row in stored_rows] == [
        ("taproom", None, 1),
        ("nano", "Z", 1),
        (None, "b", 0),
        ("large", "b", 1),
        ("nano", "b", 2),
    ]
    assert lake.gold.dates() == [MONDAY]


@pytest.mark.parametrize("partition_by", [None, "state_province"])
@pytest.mark.parametrize(
    "folder, id_type", [(f"run_date={MONDAY}", "string"), (MONDAY, "bigint")]
)
def test_accepts_externally_written_silver(
    spark, lake, table, folder, id_type, partition_by
):
    listings = [
        snapshot(n, state_province=state) for n, state in enumerate(["01", "01", "2"])
    ]
    silver_df = table("id INT, brewery_type STRING, state_province STRING", listings)
    silver_df = silver_df.withColumn("id", silver_df.id.cast(id_type))
    silver_df.write.parquet(f"{lake.silver.root}/{folder}", partitionBy=partition_by)
    run_gold(spark, lake.base, MONDAY)
    assert to_sorted_rows(lake.gold.read()) == [
        ("nano", "01", 2, MONDAY),
        ("nano", "2", 1, MONDAY),
    ]


@pytest.mark.parametrize("folder", [f"run_date={MONDAY}", MONDAY])
def test_empty_silver_is_skipped(spark, lake, table, folder):
    silver_df = table("silver_breweries", []).drop("run_date")
    silver_df.write.parquet(
        f"{lake.silver.root}/{folder}", partitionBy="state_province"
    )
    (report,) = run_gold(spark, lake.base, MONDAY)
    assert (report.outcome, lake.gold.dates()) == ("empty", [])


def test_missing_silver_raises_error(spark, lake):
    with pytest.raises(StepFailedError, match="silver is missing"):
        run_gold(spark, lake.base, MONDAY)
