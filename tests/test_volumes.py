"""How much the jobs read, shuffle and write. All listings are made up for the tests."""

import json
from collections import Counter
from contextlib import contextmanager
from random import Random

import pytest
from pyspark.sql import functions as F

from hoplake.operators import skew
from hoplake.queries import history, layers, quality, silver, sql, streams
from hoplake.sources.tables import read_table
from tests.comparing import assert_same_result, run_sql
from tests.rows import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    make_timestamp,
    bronze_file,
    make_listing,
    make_record,
    snapshot,
    write_tables,
)


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory) -> str:
    """Long records, of which a few are repeated, closed, or displaced by a late one."""
    random = Random(3)

    def wide(record_id, number, day, **fields):
        usual = {
            "address_2": random.randbytes(1000).hex(),
            "state": f"S{record_id % 3}",
        }
        return make_record(
            record_id, str(number) if number else None, day, **usual | fields
        )

    rows = []
    for first, day in [(0, MONDAY), (10_000, TUESDAY)]:
        rows += (
            wide(first + n, 2 * n, day, landed_at=make_timestamp(THURSDAY))
            for n in range(6)
        )
        rows += (wide(first + 100 + n, n % 990, day) for n in range(1000))
        rows += (
            wide(first + 2000 + n, 2000 + n, day, brewery_type="closed")
            for n in range(6)
        )
    folder = tmp_path_factory.mktemp("wide")
    return write_tables(folder, raw_breweries=rows, silver_breweries=[snapshot("1")])


@pytest.fixture(scope="module")
def logged_bytes(spark, tmp_path_factory):
    """Counts a block's bytes ``shuffled`` and ``written``, and rows ``read``, from an event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    @contextmanager
    def count():
        folder = tmp_path_factory.mktemp("events")
        totals = Counter()
        settings = context.getConf().set("spark.eventLog.compress", "false")
        settings.set("spark.eventLog.rolling.enabled", "false")
        place = ("log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()))
        log = jvm.org.apache.spark.scheduler.EventLoggingListener(*place, settings)
        log.start()
        context.addSparkListener(log)
        try:
            yield totals
        finally:
            context.listenerBus().waitUntilEmpty(60_000)
            context.removeSparkListener(log)
            log.stop()
        for event in map(json.loads, (folder / "log").read_bytes().splitlines()):
            if task := event.get("Task Metrics"):
                totals["shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals["written"] += task["Output Metrics"]["Bytes Written"]
                totals["read"] += task["Input Metrics"]["Records Read"]

    return count


@pytest.fixture
def copies(spark, wide_dir, logged_bytes, monkeypatch):
    """Checks a query's rows, and tells how many copies of its input it shuffled and wrote.

    The limits are lowered so far that the jobs treat the table as a large one.
    """
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 512)
    monkeypatch.setattr("hoplake.plans.silver.LARGE_DATE_ROWS", 500, raising=False)
    with logged_bytes() as once:
        records = read_table(spark, wide_dir, "raw_breweries").repartition(F.col("id"))
        records.write.format("noop").mode("append").save()

    def measure(query, statement: str | None = None) -> dict[str, float]:
        expected = run_sql(wide_dir, statement or sql.load_statement(query.__name__))
        with logged_bytes() as used:
            assert_same_result(query(spark, wide_dir), expected)
        return {kind: n_bytes / once["shuffled"] for kind, n_bytes in used.items()}

    return measure


def test_dropped_records_are_found_without_shuffling_the_others(copies):
    assert copies(silver.dedup_dropped_records)["shuffled"] < 0.25


def test_duplicates_are_counted_without_shuffling_the_other_records(copies):
    assert copies(quality.quality_duplicates)["shuffled"] < 0.25


def test_a_resumed_run_builds_silver_where_it_reads_bronze(copies):
    assert copies(layers.resume_stopped_run)["shuffled"] < 0.25


def test_logged_counts_cover_the_shuffled_and_the_unshuffled_records(copies):
    counts = (
        "SELECT run_date, layer, rows_out::BIGINT AS rows_out "
        "FROM (SELECT DISTINCT run_date FROM raw_breweries), "
        "(VALUES ('bronze', 1009), ('silver', 995), ('gold', 6)) AS steps(layer, rows_out)"
    )

    def logged(spark, data_dir):
        return layers.run_metrics_log(spark, data_dir).select(
            "run_date", "layer", "rows_out"
        )

    used = copies(logged, counts)
    assert used["shuffled"] < 0.25 and used["written"] < 1.5


def test_late_records_do_not_shuffle_the_stored_ones_again(copies):
    assert copies(layers.late_rows_refresh)["shuffled"] < 1.5


def test_upserted_records_are_shuffled_once(copies):
    assert copies(history.current_table_upsert)["shuffled"] < 1.25


def test_streamed_records_are_shuffled_once(copies):
    columns = "run_date, id, record_id, name, brewery_type, state_province"
    first = f"SELECT {columns} FROM ({sql.load_statement('backfill_silver')})"
    assert copies(streams.stream_silver_dedup, first)["shuffled"] < 1.5


def test_a_backfill_shuffles_its_records_once(copies):
    assert copies(layers.backfill_silver)["shuffled"] < 1.5


def test_file_verdicts_are_read_without_the_records(spark, tmp_path, logged_bytes):
    many = [make_listing(n % 990 or None) for n in range(1000)]
    contents = [many, [{}], [make_listing("7", state=""), make_listing("")], [], " "]
    files = [bronze_file(n, content, feed_id=n) for n, content in enumerate(contents)]
    # The corrupt file is made up for the test.
    files += [
        bronze_file(8, "[{", TUESDAY),
        bronze_file(9, [make_listing("a")], TUESDAY, feed_id=2),
    ]
    folder = write_tables(tmp_path, bronze_files=files)
    expected = run_sql(folder, sql.load_statement("transform_silver"))
    with logged_bytes() as used:
        assert_same_result(layers.transform_silver(spark, folder), expected)
    assert used["read"] < 4.5 * len(many)
