"""Tests for erasure, typed fields and the star schema. The corrupt file is synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hoplake.operators.typed_fields import flatten_scalars
from hoplake.plans import chain, erasure, star_schema
from hoplake.plans.bronze import convert_array_files
from hoplake.plans.jobs import run_export
from hoplake.plans.typed_silver import build_typed_silver, read_typed_silver
from hoplake.queries import sql
from hoplake.schema import RECORD_FIELDS
from hoplake.sources.dated_table import DatedTable
from hoplake.sources.lake import Lake
from tests.comparing import to_sorted_rows
from tests.rows import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    bronze_file,
    make_listing,
    make_record,
    snapshot,
)


def test_rerun_completes_interrupted_erasure_and_purges_data_files(
    spark, lake, table, monkeypatch
):
    def build_lake(target: Lake, records: list[dict]) -> None:
        step = chain.bronze_step_from_records(target, table("raw_breweries", records))
        chain.run_layers(target, [MONDAY, TUESDAY, THURSDAY], step)

    records_to_keep = [
        make_record(1, "a", state="A"),
        make_record(2, None, state="B"),
        make_record(3, "a", THURSDAY),
    ]
    records_to_erase = [
        make_record(4, "erased", state="A"),
        make_record(5, "erased"),
        make_record(6, "erased", TUESDAY),
    ]
    build_lake(
        lake,
        [*records_to_keep, *records_to_erase, make_record(7, "erased too", state="C")],
    )
    ids_df = table("id STRING", [{"id": "erased"}, {"id": "erased too"}, {"id": None}])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(DatedTable, "update")
        erasure.erase_ids(lake, ids_df)
    assert erasure.erase_ids(lake, ids_df) == []

    expected_lake = Lake.scratch(spark)
    build_lake(expected_lake, records_to_keep)
    for layer in ("bronze", "silver", "gold"):
        assert to_sorted_rows(lake.layer(layer).read()) == to_sorted_rows(
            expected_lake.layer(layer).read()
        )
        assert lake.layer(layer).version(THURSDAY).number == 1
    for file in Path(lake.base).rglob("part-*"):
        content = (
            pq.ParquetFile(file).read().to_pylist()
            if file.suffix == ".parquet"
            else None
        )
        assert "erased" not in str(content or file.read_bytes())
        assert file.suffix != ".gz" or b"erased" not in gzip.decompress(
            file.read_bytes()
        )


def test_erasure_matches_numeric_ids_by_literal_text(lake, table):
    content = '[{"id": 1.50}, {"id": 1.5}, {"id": 7}, {"owner": {"id": 7}, "id": "a"}, {"ID": 7}]'
    convert_array_files(lake, table("bronze_files", [bronze_file(1, content)]))
    erasure.erase_ids(lake, table("id STRING", [{"id": "1.50"}, {"id": "7"}]))
    assert to_sorted_rows(lake.bronze.read().select("position")) == [(2,), (4,), (5,)]


def test_infers_new_field_types_from_all_values(lake, table):
    new_fields = {
        "ok": True,
        "n": 1,
        "x": 1,
        "Name": "cased",
        "a/b~": [[1], None],
        "empty": {},
    }
    monday_listings = [
        make_listing(
            "a",
            **new_fields,
            mixed={"k": 1.5},
            owner={"id": 3, "ID": [{"q.r": "s"}]},
            write=None
        ),
        make_listing("a", x=2**70, mixed="text"),
    ]
    files = [monday_listings, [make_listing("a")], "[{"]
    files = map(bronze_file, range(3), files, [MONDAY, TUESDAY, THURSDAY])
    reports = build_typed_silver(lake, table("bronze_files", files))
    assert [report.outcome for report in reports] == ["written", "written", "failed"]
    assert "a/b~:array<array<bigint>>" in reports[0].schema
    assert sorted(read_typed_silver(lake, TUESDAY).columns) == sorted(
        ["run_date", *RECORD_FIELDS]
    )
    assert to_sorted_rows(flatten_scalars(read_typed_silver(lake, MONDAY))) == [
        ("/Name", None, None, None, "cased"),
        ("/a~1b~0/0/0", None, 1, None, None),
        ("/mixed", None, None, None, '{"k":1.5}'),
        ("/n", None, 1, None, None),
        ("/ok", True, None, None, None),
        ("/owner/ID/0/q.r", None, None, None, "s"),
        ("/owner/id", None, 3, None, None),
        ("/x", None, None, 1.0, None),
    ]


def test_surrogate_keys_are_stable_across_incremental_and_repeated_loads(lake, table):
    def load_cities(day, *cities) -> dict:
        rows = (snapshot(str(n), day, city=city) for n, city in enumerate(cities))
        star_schema.load_star(lake, table("silver_breweries", rows))
        places = star_schema.PLACE_DIMENSION.table(lake).read().collect()
        return {place.city: (place.place_key, place.place_since) for place in places}

    monday_keys = load_cities(MONDAY, "Vale", None)
    tuesday_keys = load_cities(TUESDAY, "", "Vale", "Vale")
    assert (
        monday_keys.items() < tuesday_keys.items()
        and load_cities(TUESDAY, "", "Vale", "Vale") == tuesday_keys
    )
    facts_df = star_schema.read_star(lake).select("run_date", "city", "qtd_breweries")
    assert to_sorted_rows(facts_df) == [
        (MONDAY, None, 1),
        (MONDAY, "Vale", 1),
        (TUESDAY, "", 1),
        (TUESDAY, "Vale", 2),
    ]
