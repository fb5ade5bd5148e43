"""Tests that JSON parsing matches Python's parser. The malformed inputs are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from hoplake.functions.documents import (
    STRING_MAP_TYPE,
    VARIANT_MAP_TYPE,
    element_texts,
    to_json_line,
    object_texts,
    parse_array,
    string_struct_schema,
)
from hoplake.queries import ingestion, layers, streams
from tests.odd_tables import EDGE_CASE_BODIES, EDGE_CASE_LISTINGS
from tests.rows import bronze_file, make_page_responses, write_tables

NUMBERS = [
    "0.0005",
    "12345678.5",
    "12.0",
    "-122.12345678901234567",
    "1e400",
    "1.50",
    "-0",
    "2E+3",
]


def generate_corrupted_json(n: int) -> list[str]:
    """Generate ``n`` strings by deleting, replacing or inserting characters in valid JSON."""
    rng = Random(3)
    valid_json = [
        '[{"id": "a", "n": [1, {"x": null}]}, {"y": true}]',
        '[{"id": 1.5}, null]',
        "[]",
        "{}",
    ]
    texts = []
    for _ in range(n):
        text = rng.choice(valid_json)
        start = rng.randint(0, len(text))
        insertion = rng.choice(["", "", *"[]{},:\"\\' 0\n", "],[", "}]", ",1", "//"])
        texts.append(
            text[:start] + insertion + text[start + rng.choice([0, 0, 1, 2, 99]) :]
        )
    return texts


def summarize_python_parse(text: str) -> tuple:
    """Return (is valid, is empty, per-element object flags) according to ``json.loads``."""
    try:
        value = json.loads(text)
    except ValueError:
        return False, False, None
    object_flags = (
        [isinstance(item, dict) for item in value] if isinstance(value, list) else None
    )
    return True, not value, object_flags


@pytest.mark.parametrize(
    "object_type", [STRING_MAP_TYPE, VARIANT_MAP_TYPE, string_struct_schema(["id"])]
)
def test_parse_array_matches_strict_parser(table, object_type):
    texts = [*EDGE_CASE_BODIES, *generate_corrupted_json(3_000)]
    df = table("text STRING", ({"text": text} for text in texts))
    parsed_df = df.select(
        "text", F.inline(F.array(parse_array(F.col("text"), object_type)))
    )
    summary_df = parsed_df.withColumn(
        "elements", F.transform("elements", lambda e: e.isNotNull())
    )
    assert {row.text: row[1:] for row in summary_df.collect()} == {
        t: summarize_python_parse(t) for t in texts
    }


@pytest.mark.parametrize(
    "text", [None, "[NaN]", '[{"id": Infinity}]', '[],[{"id":"0"}]]', "[{1.5: 2}]"]
)
def test_rejects_null_and_nonstandard_json(table, text):
    parsed_col = parse_array(F.col("text"), STRING_MAP_TYPE)
    assert table("text STRING", [{"text": text}]).select(parsed_col).first()[0] == (
        False,
        False,
        None,
    )


def test_non_string_values_are_returned_as_json_text(table):
    texts = [
        "7",
        "12.0",
        "-0.0005",
        "12345678901234567890",
        "false",
        '{"z":1,"a":["é"]}',
    ]
    members = "".join(f'"{n}": {text}, ' for n, text in enumerate(texts))
    df = table("text STRING", [{"text": f'[{{{members}"s": "5.0E-4\\n", "S": null}}]'}])
    (fields,) = df.select(
        parse_array(F.col("text"), STRING_MAP_TYPE)["elements"]
    ).first()[0]
    assert fields == {str(n): text for n, text in enumerate(texts)} | {
        "s": "5.0E-4\n",
        "S": None,
    }


@pytest.mark.parametrize("split", [element_texts, object_texts])
def test_json_line_preserves_record(table, split):
    df = table(
        "text STRING, file STRING",
        [{"text": json.dumps(EDGE_CASE_LISTINGS), "file": "}"}],
    )
    records_df = df.withColumn("record", F.explode(split(F.col("text"))))
    lines = records_df.select(to_json_line(["file"], F.col("record"))).collect()
    assert [json.loads(line) for (line,) in lines] == [
        {"file": "}", "record": record} for record in EDGE_CASE_LISTINGS
    ]


@pytest.mark.parametrize("neighbour", ["", ", 1.5", ', "1.5\\" 2.5"'])
@pytest.mark.parametrize(
    "object_type", [STRING_MAP_TYPE, string_struct_schema(["id", "deep"])]
)
def test_numeric_literals_are_preserved_regardless_of_adjacent_elements(
    table, object_type, neighbour
):
    objects = [
        f'{{"id":{number},"deep":{{"z":[{number}],"a":"2.50"}}}}' for number in NUMBERS
    ]
    json_col = F.lit(f"[{', '.join(objects)}{neighbour}]")
    columns = parse_array(json_col, object_type)["elements"], element_texts(json_col)
    elements, texts = table("n INT", [{}]).select(*columns).first()
    assert [f'{{"id":{e["id"]},"deep":{e["deep"]}}}' for e in elements if e] == objects
    assert texts[: len(objects)] == objects


@pytest.mark.parametrize(
    "query, column",
    [
        (layers.transform_silver, "id"),
        (layers.daily_lake_run, "brewery_type"),
        (layers.rerun_date_overwrite, "brewery_type"),
        (ingestion.paged_source_records, "id"),
        (ingestion.bronze_to_json_lines, "id"),
        (streams.stream_pages_to_bronze, "id"),
        (streams.stream_files_to_silver, "id"),
    ],
)
def test_jobs_preserve_numeric_literals(spark, tmp_path, query, column):
    objects = (
        f'{{"id": {number}, "name": "x", "brewery_type": {number}}}'
        for number in NUMBERS
    )
    text = f"[{', '.join(objects)}]"
    tables = {
        "api_pages": make_page_responses(text, []),
        "bronze_files": [bronze_file(1, text)],
    }
    data_dir = write_tables(tmp_path, **tables)
    assert sorted(row[column] for row in query(spark, data_dir).collect()) == sorted(
        NUMBERS
    )
