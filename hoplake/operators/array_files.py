"""Parse and audit bronze files, given as rows whose ``content`` is one JSON array of records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.documents import (
    JSON_TYPES,
    STRING_MAP_TYPE,
    VARIANT_MAP_TYPE,
    is_blank,
    variant_to_json_type,
    object_texts,
    string_struct_schema,
)
from hoplake.functions.records import concat_matching_names
from hoplake.operators.decoding import decode_arrays
from hoplake.operators.run_calendar import build_run_calendar
from hoplake.schema import DELIVERY_KEY
from hoplake.scratch import materialize_split

# The cheapest schema that still distinguishes objects from other array elements.
_MINIMAL_OBJECT_SCHEMA = string_struct_schema(["id"])


def is_corrupt() -> Column:
    """Return whether ``verdict`` marks a file as neither empty nor an array of objects."""
    return ~F.col("verdict").isin("ok", "empty")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the last file written for each run date and feed."""
    return files.join(
        _select_file_id_per_delivery(files, F.max("file_id")), "file_id", "left_semi"
    )


def get_earliest_files(files: DataFrame) -> DataFrame:
    """Return the first file written for each run date and feed."""
    return files.join(
        _select_file_id_per_delivery(files, F.min("file_id")), "file_id", "left_semi"
    )


def decode_files(
    files: DataFrame, object_type: str = _MINIMAL_OBJECT_SCHEMA
) -> DataFrame:
    """Add the ``decode_arrays`` columns and each file's validation status as ``verdict``."""
    return decode_arrays(files, F.col("content"), object_type).withColumn(
        "verdict",
        F.when(
            ~F.col("is_json"),
            F.when(is_blank(F.col("content")), "empty").otherwise("not_json"),
        )
        .when(F.col("n_elements") == 0, "empty")
        .when(F.col("elements").isNull(), "not_list")
        .when(F.col("first_non_object").isNotNull(), "bad_element")
        .otherwise("ok"),
    )


def split_verdicts_and_records(
    files: DataFrame, as_text: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return each file's ``verdict``, and each ``record`` of the valid files with its ``position``.

    Both are materialized in a single pass over the files and can be read independently. A record is
    a map of its fields, or one line of JSON if ``as_text`` is set.
    """
    lineage_columns = [
        name for name in ("file_id", "source_file", "feed_id") if name in files.columns
    ]
    decoded = decode_files(
        files, _MINIMAL_OBJECT_SCHEMA if as_text else STRING_MAP_TYPE
    )
    elements = object_texts(F.col("content")) if as_text else F.col("elements")
    # Position 0 represents the file itself. A file without records gets only a null position.
    valid_elements = F.when(F.col("verdict") == "ok", F.array_prepend(elements, None))
    exploded = F.posexplode_outer(valid_elements).alias("position", "record")
    rows = decoded.select("run_date", *lineage_columns, "verdict", exploded)
    records, verdicts = materialize_split(rows, F.col("position") > 0, "file-records")
    return verdicts.drop("position", "record"), records.drop("verdict")


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's verdict and size, and whether it is current or superseded by a rerun."""
    audited = decode_files(files).select(
        "file_id",
        *DELIVERY_KEY,
        "verdict",
        F.when(~is_corrupt(), F.coalesce("n_elements", F.lit(0)))
        .cast("long")
        .alias("n_records"),
        F.octet_length("content").cast("long").alias("n_bytes"),
    )
    current_ids = _select_file_id_per_delivery(files, F.max("file_id")).withColumn(
        "is_current", F.lit(True)
    )
    return audited.join(current_ids, "file_id", "left").fillna({"is_current": False})


def infer_schema(files: DataFrame) -> DataFrame:
    """Return counts and the inferred type per run date and top-level field of the valid files."""
    observed_types = F.col("kinds")
    inferred_type = F.when(observed_types.isin(*JSON_TYPES), observed_types).otherwise(
        "string"
    )
    fields = profile_field_types(files).filter(F.col("field").isNotNull())
    return fields.withColumn("inferred_kind", inferred_type)


def profile_field_types(files: DataFrame) -> DataFrame:
    """Return counts and JSON types per run date and field. Empty records have a null ``field``."""
    valid_files = decode_files(files, VARIANT_MAP_TYPE).filter(F.col("verdict") == "ok")
    records = valid_files.select("run_date", F.explode("elements").alias("record"))
    values = records.select(
        "run_date", F.explode_outer("record").alias("field", "value")
    )
    typed_values = values.withColumn("type", F.schema_of_variant("value"))
    type_counts = typed_values.groupBy(
        "run_date", "field", variant_to_json_type(F.col("type")).alias("kind")
    ).count()
    json_type = F.col("kind")
    return type_counts.groupBy("run_date", "field").agg(
        F.sum("count").alias("n_present"),
        F.sum(F.when(json_type.isNull(), F.col("count")).otherwise(0)).alias("n_null"),
        concat_matching_names(
            {name: F.bool_or(json_type == name) for name in JSON_TYPES}
        ).alias("kinds"),
    )


def detect_schema_drift(fields: DataFrame) -> DataFrame:
    """Return the fields added, removed or retyped since the previous run date.

    ``fields`` is the output of ``profile_field_types``.
    """
    calendar = build_run_calendar(fields)
    daily_fields = fields.filter(F.col("field").isNotNull()).join(calendar, "run_date")
    current = daily_fields.select("day_no", "field", F.col("kinds").alias("new_kinds"))
    previous = daily_fields.select(
        (F.col("day_no") + 1).alias("day_no"),
        "field",
        F.col("kinds").alias("old_kinds"),
    )
    change = (
        F.when(F.col("old_kinds").isNull(), "added")
        .when(F.col("new_kinds").isNull(), "removed")
        .when(F.col("old_kinds") != F.col("new_kinds"), "retyped")
    )
    return (
        current.join(previous, ["day_no", "field"], "full")
        .join(calendar, "day_no")
        .select(
            "run_date",
            "field",
            "previous_date",
            change.alias("change"),
            "old_kinds",
            "new_kinds",
        )
        .dropna(subset=["previous_date", "change"])
    )


def _select_file_id_per_delivery(files: DataFrame, file_id_agg: Column) -> DataFrame:
    # Select files by id alone to avoid reading or shuffling their content.
    return (
        files.groupBy(*DELIVERY_KEY).agg(file_id_agg.alias("file_id")).select("file_id")
    )
