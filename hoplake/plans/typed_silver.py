"""A silver variant that stores extra source fields as typed columns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.documents import parse_object_fields
from hoplake.operators.silver import to_silver, unpack_records
from hoplake.operators.typed_fields import infer_extra_field_shapes, typed_columns
from hoplake.plans.bronze import validate_and_parse_array_files
from hoplake.plans.reports import StepReport, report_failures, sort_by_date, store_layer
from hoplake.schema import RECORD_COLUMNS, RECORD_FIELDS
from hoplake.scratch import materialize_partitions, workspace
from hoplake.sources.dated_table import RESERVED_COLUMNS, DatedTable
from hoplake.sources.lake import Lake

_KNOWN_COLUMNS = ("run_date", *RECORD_FIELDS)


def typed_silver_table(lake: Lake) -> DatedTable:
    """Return the table with the schema common to all dates. ``read_typed_silver`` adds the rest."""
    schema = f"run_date DATE, {RECORD_COLUMNS}"
    return lake.table("silver/typed_breweries", schema, "state_province")


def build_typed_silver(lake: Lake, files: DataFrame) -> list[StepReport]:
    """Build typed silver from array files with a schema per date. A corrupt file fails its date."""
    with workspace(lake.spark):
        raw_records, errors = validate_and_parse_array_files(lake, files, as_text=True)
        reports = report_failures(
            "silver", {day: error for day, error in errors.items() if error}
        )
        valid_dates = [day for day, error in errors.items() if error is None]
        raw_records = raw_records.filter(F.col("run_date").isin(valid_dates))
        shapes = infer_extra_field_shapes(raw_records)
        records = raw_records.withColumn("record", parse_object_fields(F.col("record")))
        silver = to_silver(unpack_records(records))
        partitions = materialize_partitions(
            silver.withColumn("day", F.col("run_date")), "day"
        )
        for day in valid_dates:
            extra_columns = typed_columns(
                F.col("extra_fields"), shapes[day], (*_KNOWN_COLUMNS, *RESERVED_COLUMNS)
            )
            df = partitions.get(str(day), silver.limit(0)).select(
                *_KNOWN_COLUMNS, *extra_columns
            )
            reports += store_layer("silver", typed_silver_table(lake), df, [day])
    return sort_by_date(reports)


def read_typed_silver(lake: Lake, run_date: date) -> DataFrame:
    """Read one run date with its full stored schema."""
    table = typed_silver_table(lake)
    return table.with_schema(table.stored_schema([run_date])).read([run_date])
