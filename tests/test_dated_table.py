"""Tests for atomic writes: readers see only complete dates or versions, even after a failure."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hoplake.errors import LakeError
from hoplake.sources.dated_table import MAX_PARTS
from hoplake.sources.filesystem import FileSystem
from hoplake.sources.lake import Lake
from hoplake.sources.versions import Version
from tests.comparing import to_sorted_rows
from tests.rows import MONDAY, TUESDAY

SCHEMA = "run_date DATE, place STRING, n INT"


@pytest.fixture
def places(lake):
    return lake.table("places", SCHEMA, "place")


@pytest.fixture
def rows(table):
    def make_df(*names, day=MONDAY):
        return table(
            SCHEMA, [{"run_date": day, "place": name, "n": 1} for name in names]
        )

    return make_df


def read_stored_rows(lake_table) -> list[tuple]:
    return to_sorted_rows(lake_table.read().select("run_date", "place"))


def test_replace_drops_old_partitions_and_preserves_other_dates(places, rows):
    places.replace(rows("a", "b").union(rows("c", day=TUESDAY)))
    counts = places.replace(rows("b", "d", "d"), in_d=F.col("place") == "d")
    assert counts == {MONDAY: {"rows": 3, "in_d": 2}}
    assert read_stored_rows(places) == [
        (MONDAY, "b"),
        (MONDAY, "d"),
        (MONDAY, "d"),
        (TUESDAY, "c"),
    ]


def list_data_files(lake_table) -> set[Path]:
    return set(Path(lake_table.root).rglob("*.parquet"))


def test_new_version_preserves_existing_files_and_allows_time_travel(places, rows):
    places.built_from(lambda day: f"input of {day}").replace(rows("old"))
    old_files = list_data_files(places)
    old_df = places.read()
    places.replace(places.read().withColumn("place", F.lit("new")))
    assert read_stored_rows(places) == [
        (MONDAY, "new")
    ] and old_files < list_data_files(places)
    assert (
        to_sorted_rows(old_df)
        == to_sorted_rows(places.read_versions({MONDAY: 1}))
        == [(1, MONDAY, "old")]
    )
    assert [v.source for v in places.log(MONDAY).history()] == [
        None,
        "input of 2024-02-26",
    ]


def test_expire_deletes_own_unreferenced_files_and_reports_others(
    spark, lake, places, rows
):
    Lake(spark, lake.base).table("places", SCHEMA, "place").replace(rows("earlier run"))
    previous_run_folder = places.folder(MONDAY)
    places.replace(rows("a", "b"))
    places.update(rows("a"), rows("c"), ["place"], [MONDAY])
    places.append(rows("d"))

    assert lake.expire(keep=2) == [previous_run_folder]
    remaining_partitions = sorted(
        file.parent.name.removeprefix("place=") for file in list_data_files(places)
    )
    assert remaining_partitions == ["b", "c", "d", "earlier run"]
    assert to_sorted_rows(places.read_versions({MONDAY: 3}).select("place")) == [
        ("b",),
        ("c",),
    ]
    with pytest.raises(LakeError, match="expired"):
        places.read_versions({MONDAY: 2})


def test_update_rewrites_only_partitions_with_stale_rows(places, table):
    names = ["a", "a", None, None, "*{[?", "x" * 300, "y" * 300]
    rows = [{"run_date": MONDAY, "place": name, "n": n} for n, name in enumerate(names)]
    places.replace(table(SCHEMA, rows))
    files_before = set(places.read().inputFiles())
    places.update(table(SCHEMA, rows[::3]), table(SCHEMA, []), ["n"], [MONDAY])
    assert to_sorted_rows(places.read().select("n", "place")) == [
        (n, names[n]) for n in (1, 2, 4, 5)
    ]
    assert len(files_before & set(places.read().inputFiles())) == 1


def test_partition_values_invalid_as_directory_names_are_preserved(places, rows):
    names = [
        "霧" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "__OTHER__",
        "nul\0",
        "/" * 72,
        "plain",
    ]
    places.replace(rows(None, *names))
    assert read_stored_rows(places) == [
        (MONDAY, name) for name in (None, *sorted(names))
    ]
    assert places.read().filter(F.col("place") == names[0]).count() == 1


@pytest.mark.parametrize(
    "names",
    [
        ["01", "2"],
        ["2024-01-01"],
        [" ", "..", "a/b: c=%41", "*{[?", "São 霧\n", "tx", "TX"],
    ],
)
def test_partition_values_round_trip_as_strings(places, rows, names):
    places.replace(rows(*names))
    assert read_stored_rows(places) == [(MONDAY, name) for name in sorted(names)]


def test_failed_write_leaves_table_unchanged_without_orphan_files(places, rows):
    places.replace(rows("old"))
    with pytest.raises(PySparkException):
        places.replace(
            rows("new").repartition(1).withColumn("n", F.col("place").cast("int"))
        )
    assert read_stored_rows(places) == [(MONDAY, "old")]
    assert len(list(Path(places.root).glob("write=*"))) == 1


def test_retried_task_writes_and_counts_rows_exactly_once(spark, lake):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            yield batch

    numbers_table = lake.json_table("numbers", "run_date DATE, id BIGINT")
    flaky_df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id BIGINT"
    )
    counts = numbers_table.replace(flaky_df.withColumn("run_date", F.lit(MONDAY)))
    assert counts == {MONDAY: {"rows": 60_000}}
    assert to_sorted_rows(numbers_table.read().select("id")) == [
        (n,) for n in range(60_000)
    ]


@pytest.mark.parametrize(
    "written, seen", [(None, "old"), (0, "old"), (0.9, "old"), (1, "new")]
)
def test_interrupted_publish_is_atomic(places, rows, monkeypatch, written, seen):
    original_write_text = FileSystem.write_text

    def write_and_interrupt(fs, path, text, **options):
        if written is not None:
            original_write_text(fs, path, text[: int(written * len(text))], **options)
        raise InterruptedError

    places.replace(rows("old"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "write_text", write_and_interrupt)
        places.replace(rows("new"))
    assert read_stored_rows(places) == [(MONDAY, seen)]

    places.replace(rows("newer"))
    assert read_stored_rows(places) == [(MONDAY, "newer")]
    places.withdraw([MONDAY])
    assert read_stored_rows(places) == []


def test_two_writers_cannot_publish_the_same_version(places):
    places.log(MONDAY).publish(Version(1))
    with pytest.raises(LakeError, match="Another writer"):
        places.log(MONDAY).publish(Version(1))


def test_batch_replay_is_idempotent_and_compaction_bounds_file_count(lake, rows):
    batch_table = lake.table("batches", f"{SCHEMA}, batch_id BIGINT").as_partitioned()
    for batch_id in sorted([*range(20), 1, MAX_PARTS + 1]):
        batch_table.fold(batch_table.append_batch(rows(str(batch_id)), batch_id))
        assert len(batch_table.read().inputFiles()) <= MAX_PARTS + 1
    assert to_sorted_rows(batch_table.read().select("batch_id", "place")) == [
        (n, str(n)) for n in range(20)
    ]


def test_snapshot_table_reads_latest_committed_version(lake, rows):
    snapshots = lake.snapshot_table("snapshots", SCHEMA)
    assert read_stored_rows(snapshots) == []
    snapshots.write(rows("old"))
    with pytest.raises(PySparkException):
        snapshots.write(snapshots.read().withColumn("n", F.col("place").cast("int")))
    assert read_stored_rows(snapshots) == [(MONDAY, "old")]
    snapshots.write(rows("new"))
    assert read_stored_rows(snapshots) == [(MONDAY, "new")]


def test_snapshot_table_deletes_only_its_own_versions(lake, rows):
    lake.snapshot_table("snapshots", SCHEMA).write(rows("earlier run"))
    snapshots = lake.snapshot_table("snapshots", SCHEMA)
    for name in "abc":
        snapshots.write(rows(name))
    remaining_versions = sorted(
        folder.name for folder in Path(snapshots.root).iterdir()
    )
    assert remaining_versions == ["version=1", "version=3", "version=4"]
