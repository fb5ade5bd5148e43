"""Factories for test input rows. All listings, phone numbers and addresses are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoplake.schema import INPUT_SCHEMAS
from hoplake.sources.tables import create_small_df

MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)
THURSDAY = date(2024, 2, 29)


def make_timestamp(day: date, **offset: float) -> datetime:
    """Return the start of ``day`` in UTC plus ``offset``."""
    return datetime.combine(day, time(), UTC) + timedelta(**offset)


def make_listing(brewery_id, **fields) -> dict:
    """Build a listing with valid defaults, overridden by ``fields``."""
    return {
        "id": brewery_id,
        "name": f"Kettle {brewery_id}",
        "brewery_type": "nano",
    } | fields


def make_record(record_id: int, brewery_id, day: date = MONDAY, **fields) -> dict:
    """Build a decoded record with ingestion metadata."""
    metadata = {
        "feed_id": 1,
        "page": 1,
        "fetched_at": make_timestamp(day),
        "landed_at": make_timestamp(day, minutes=1),
    }
    return (
        {"record_id": record_id, "run_date": day}
        | metadata
        | make_listing(brewery_id, **fields)
    )


def snapshot(brewery_id, day: date = MONDAY, **fields) -> dict:
    """Build a silver snapshot row."""
    return {"run_date": day, "state_province": "Norland"} | make_listing(
        brewery_id, **fields
    )


def make_response(page: int, body, day: date = MONDAY, **fields) -> dict:
    """Build an API response log row. A list ``body`` is JSON-encoded; a string is used as is."""
    return {
        "run_date": day,
        "feed_id": 1,
        "attempt": 1,
        "page": page,
        "requested_at": make_timestamp(day),
        "landed_at": make_timestamp(day, seconds=page * 37 % 100),
        "elapsed_ms": 100 + page % 7,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
    } | fields


def make_page_responses(*bodies, **fields) -> list[dict]:
    """Build one response per body, with pages numbered from 1."""
    return [make_response(page, body, **fields) for page, body in enumerate(bodies, 1)]


def make_json_array_text(content) -> str:
    """Serialize a list as a multiline JSON array, or return a string unchanged."""
    if isinstance(content, str):
        return content
    return json.dumps(content, indent=2, ensure_ascii=False)


def bronze_file(file_id: int, content, day: date = MONDAY, feed_id: int = 1) -> dict:
    """Build a ``bronze_files`` row containing a JSON array file."""
    row = {
        "file_id": file_id,
        "run_date": day,
        "feed_id": feed_id,
        "written_at": make_timestamp(day),
    }
    return row | {"content": make_json_array_text(content)}


def make_task_attempt(
    feed_id: int, task: str, day: date = MONDAY, seconds: float = 10, **fields
) -> dict:
    """Build a scheduler log row: a successful first attempt unless overridden by ``fields``."""
    return {
        "feed_id": feed_id,
        "run_date": day,
        "task": task,
        "try_number": 1,
        "status": "success",
        "started_at": make_timestamp(day, hours=1),
        "ended_at": make_timestamp(day, hours=1, seconds=seconds),
        "logged_at": make_timestamp(day, hours=2),
        "worker_pool": "standard",
        "rows_in": 100,
    } | fields


def as_table(
    spark: SparkSession, name_or_schema: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return create_small_df(
        spark, rows, INPUT_SCHEMAS.get(name_or_schema, name_or_schema)
    )


def append_input_file(input_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` as one Parquet file to the table ``table_name`` in ``input_dir``."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    staging_path = table_dir / "_landing"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), staging_path)
    staging_path.rename(final_path)


def write_tables(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``input_dir``. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        append_input_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)
