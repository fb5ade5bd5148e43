"""Tests for jobs that modify stored data: reruns, late records, compaction, upserts, publishing."""

from datetime import timedelta
from pathlib import Path

import pytest

from hoplake.errors import LakeError
from hoplake.plans import current, publish
from hoplake.plans.compaction import compact_silver
from hoplake.plans.gold import build_gold
from hoplake.plans.refresh import (
    merge_late_records,
    load_landing_days,
    rebuild_from_files,
)
from hoplake.plans.silver import silver_from_records
from hoplake.sources import merged_table
from hoplake.sources.lake import Lake
from tests.comparing import to_sorted_rows
from tests.rows import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    make_timestamp,
    bronze_file,
    make_listing,
    make_record,
    snapshot,
)


def list_partition_files(lake, run_date) -> list[Path]:
    partition_dirs = (
        Path(layer.folder(run_date)) for layer in (lake.silver, lake.gold)
    )
    return sorted(
        file for directory in partition_dirs for file in directory.rglob("*.parquet")
    )


def test_rerun_overwrites_partition_unless_input_is_empty_or_corrupt(lake, table):
    run_dates = [MONDAY, TUESDAY, THURSDAY]

    def run_rebuild(*contents):
        files = [
            bronze_file(i, content, run_dates[i]) for i, content in enumerate(contents)
        ]
        return rebuild_from_files(lake, table("bronze_files", files))

    run_rebuild(*[[make_listing("a", state="Gone")]] * 3)
    files_before = list_partition_files(lake, TUESDAY) + list_partition_files(
        lake, THURSDAY
    )
    # The truncated file is synthetic test data.
    reports = run_rebuild([make_listing("a", state="New")], "[]", "[{")
    assert [(report.layer, report.outcome) for report in reports] == [
        ("silver", "written"),
        ("gold", "written"),
        ("silver", "empty"),
        ("silver", "failed"),
    ]
    assert to_sorted_rows(lake.gold.read([MONDAY]).select("state_province")) == [
        ("New",)
    ]
    assert not Path(lake.silver.folder(MONDAY), "state_province=Gone").exists()
    assert (
        list_partition_files(lake, TUESDAY) + list_partition_files(lake, THURSDAY)
        == files_before
    )


def test_late_record_merge_matches_full_rebuild(spark, lake, table):
    on_time_records = [
        make_record(5, "displaced", state="Old"),
        make_record(6, "blank", state_province="", state="Not used"),
        make_record(7, "other date", TUESDAY),
    ]
    late_records = [
        make_record(1, "displaced", state="New"),
        make_record(9, "blank", state="Too late"),
    ]
    silver_from_records(lake, table("raw_breweries", on_time_records))
    build_gold(lake, [MONDAY, TUESDAY])
    files_before = list_partition_files(lake, TUESDAY)

    changes_df = merge_late_records(lake, table("raw_breweries", late_records))
    assert to_sorted_rows(changes_df) == [
        (MONDAY, "nano", "New", 0, 1),
        (MONDAY, "nano", "Old", 1, 0),
    ]
    assert (
        to_sorted_rows(merge_late_records(lake, table("raw_breweries", late_records)))
        == []
    )
    rebuilt_lake = Lake.scratch(spark)
    silver_from_records(
        rebuilt_lake, table("raw_breweries", on_time_records + late_records)
    )
    assert to_sorted_rows(lake.silver.read()) == to_sorted_rows(
        rebuilt_lake.silver.read()
    )
    assert list_partition_files(lake, TUESDAY) == files_before


def test_late_record_merge_rewrites_only_partitions_with_replaced_rows(lake, table):
    on_time_records = [
        make_record(5, "a", state="A"),
        make_record(6, "b", state="B"),
        make_record(7, "c", state="B"),
    ]
    silver_from_records(lake, table("raw_breweries", on_time_records))
    files_before = set(lake.silver.read().inputFiles())
    late_records = [
        make_record(1, "b", state="C"),
        make_record(8, "a", state="C"),
        make_record(9, "d", state="A"),
    ]
    merge_late_records(lake, table("raw_breweries", late_records))
    (unchanged_file,) = files_before & set(lake.silver.read().inputFiles())
    assert "=A/" in unchanged_file
    assert to_sorted_rows(lake.silver.read().select("record_id")) == [
        (1,),
        (5,),
        (7,),
        (9,),
    ]


def test_repeated_loads_create_one_version_per_landing_day(lake, table):
    records = [
        make_record(record_id, "a", landed_at=make_timestamp(day))
        for record_id, day in [(5, MONDAY), (9, TUESDAY)]
    ]
    load_landing_days(lake, table("raw_breweries", records))
    lake.silver.expire(keep=1)
    records.append(make_record(1, "a", landed_at=make_timestamp(THURSDAY)))
    load_landing_days(lake, table("raw_breweries", records))
    versions = [(v.number, v.source) for v in lake.silver.log(MONDAY).readable()]
    assert versions == [(3, str(THURSDAY)), (2, str(TUESDAY))]
    assert lake.silver.read_versions({MONDAY: 2}).first().record_id == 5
    assert lake.silver.read().first().record_id == 1


def test_upsert_writes_only_incoming_batch(lake, table):
    target_table = current.current_table(lake)
    current.merge_silver(target_table, table("silver_breweries", map(snapshot, "abc")))
    files_before = set(target_table.read().inputFiles())
    current.merge_records(
        target_table, table("raw_breweries", [make_record(1, "a", TUESDAY)])
    )
    assert (
        lake.spark.read.parquet(
            *set(target_table.read().inputFiles()) - files_before
        ).count()
        == 1
    )
    assert target_table.read().count() == 3


def test_upsert_compaction_preserves_rows_and_lets_old_parts_expire(
    lake, table, monkeypatch
):
    monkeypatch.setattr(merged_table, "MAX_PARTS", 2)
    current.merge_silver(
        current.current_table(lake), table("silver_breweries", [snapshot("a")])
    )
    target_table = current.current_table(lake)
    (previous_run_dir,) = Path(target_table.root).glob("write=*")
    for record_id, brewery_id in enumerate("abc"):
        current.merge_records(
            target_table,
            table("raw_breweries", [make_record(record_id, brewery_id, TUESDAY)]),
        )
    assert target_table.expire(keep=1) == [str(previous_run_dir)]
    assert len(list(Path(target_table.root).glob("write=*"))) == 3
    first_seen = dict(to_sorted_rows(target_table.read().select("id", "first_seen")))
    assert first_seen == {"a": MONDAY, "b": TUESDAY, "c": TUESDAY}


def test_late_record_merge_rejects_silver_written_by_another_tool(lake, table):
    table("silver_breweries", [snapshot("a")]).write.parquet(
        f"{lake.silver.root}/{MONDAY}"
    )
    with pytest.raises(LakeError, match="another tool"):
        merge_late_records(lake, table("raw_breweries", [make_record(1, "b")]))
    assert lake.silver.dates() == []


def test_compaction_reduces_file_count_and_preserves_rows_and_columns(
    spark, lake, table
):
    schema = "run_date DATE, id STRING, state_province STRING, taps INT"
    for batch_index in range(4):
        locations = enumerate(["Large"] * 60 + ["01", None])
        rows = (
            snapshot(f"{batch_index}-{i}", state_province=location, taps=i)
            for i, location in locations
        )
        lake.silver.append(table(schema, rows))
    rows_before = to_sorted_rows(lake.silver.with_schema(schema).read())

    partition_stats_df = compact_silver(lake, rows_per_file=100)
    null_stats, small_stats, large_stats = to_sorted_rows(
        partition_stats_df.drop("run_date", "n_ids")
    )
    assert [null_stats, small_stats] == [(None, 4, 4, 1), ("01", 4, 4, 1)]
    assert large_stats[:3] == ("Large", 240, 4) and large_stats[3] <= 3
    assert to_sorted_rows(lake.silver.with_schema(schema).read()) == rows_before


def test_upserts_are_order_independent_and_idempotent(spark, table):
    silver_df = table(
        "silver_breweries", [snapshot("a", TUESDAY, name="silver"), snapshot("")]
    )
    batches = [
        [
            make_record(1, "a", TUESDAY, name="same date"),
            make_record(4, "b", THURSDAY, name="later record"),
        ],
        [
            make_record(2, "a", MONDAY, name="late and old"),
            make_record(3, "b", THURSDAY, name=None),
        ],
    ]
    for batch_order in ([0, 1], [1, 0, 1]):
        target_table = current.current_table(Lake.scratch(spark))
        current.merge_silver(target_table, silver_df)
        for batch_index in batch_order:
            current.merge_records(
                target_table, table("raw_breweries", batches[batch_index])
            )
        assert to_sorted_rows(
            target_table.read().select("id", "name", "run_date", "first_seen")
        ) == [
            ("a", "silver", TUESDAY, MONDAY),
            ("b", None, THURSDAY, THURSDAY),
        ]


def test_serves_latest_date_that_passed_quality_gate(lake, table):
    def publish_batch(run_date, n_valid, n_invalid):
        ids = [*map(str, range(n_valid)), *[None] * n_invalid]
        records = [
            make_record(i, brewery_id, run_date) for i, brewery_id in enumerate(ids)
        ]
        publish.publish_gold(lake, table("raw_breweries", records))

    def get_served_counts(as_of_date):
        return to_sorted_rows(
            publish.read_served_gold(lake, as_of_date).select(
                "run_date", "qtd_breweries"
            )
        )

    publish_batch(MONDAY, 98, 2)
    publish_batch(TUESDAY, 50, 0)
    publish_batch(THURSDAY, 24, 0)
    assert get_served_counts(THURSDAY) == [(TUESDAY, 50)]
    publish_batch(TUESDAY, 97, 3)
    assert get_served_counts(THURSDAY) == [(MONDAY, 98)]
    assert get_served_counts(MONDAY - timedelta(days=1)) == []
    assert to_sorted_rows(
        publish.quality_gate_table(lake).read().select("run_date", "refused_by")
    ) == [
        (MONDAY, None),
        (TUESDAY, "invalid_share"),
        (THURSDAY, "volume_drop"),
    ]
