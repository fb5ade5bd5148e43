"""Silver transformations: fill missing locations and keep the first record per run date and id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.documents import STRING_MAP_TYPE
from hoplake.functions.records import (
    differing_fields,
    coalesce_location,
    location_partition_value,
)
from hoplake.operators.dedup import top_n_per_key, keep_first_per_key
from hoplake.operators.key_filter import split_possible_duplicates
from hoplake.operators.skew import salted_join, with_group_aggregates
from hoplake.schema import (
    ARRIVAL_ORDER,
    ARRIVAL_TIMES,
    RECORD_FIELDS,
    SILVER_KEY,
    UNKNOWN_LOCATION,
)
from hoplake.scratch import materialize


def unpack_records(bronze: DataFrame) -> DataFrame:
    """Flatten the ``record`` map into one column per known field, plus a map of all other keys.

    ``extra_fields`` lets the source add keys, even ones that differ from a known field only in
    case, without a schema inference pass or schema drift between run dates.
    """
    record = F.col("record")
    columns = {field: record[field] for field in RECORD_FIELDS}
    columns["extra_fields"] = F.map_filter(
        record, lambda key, _: ~key.isin(*RECORD_FIELDS)
    )
    return bronze.withColumns(columns).drop("record")


def pack_extra_fields(records: DataFrame) -> DataFrame:
    """Drop the arrival timestamps and move any unknown columns into ``extra_fields`` as strings."""
    records = records.drop(*ARRIVAL_TIMES)
    known_cols = {"run_date", "extra_fields", *ARRIVAL_ORDER, *RECORD_FIELDS}
    unknown_cols = [name for name in records.columns if name not in known_cols]
    if not unknown_cols:
        return records
    extra_fields = F.from_json(
        F.to_json(F.struct(*unknown_cols), {"ignoreNullFields": "false"}),
        STRING_MAP_TYPE,
    )
    if "extra_fields" in records.columns:
        extra_fields = F.coalesce(
            F.map_concat("extra_fields", extra_fields), extra_fields
        )
    return records.withColumn("extra_fields", extra_fields).drop(*unknown_cols)


def normalize_records(records: DataFrame) -> DataFrame:
    """Cast record fields to string, add missing fields as null and fill ``state_province``."""
    _require_any_column(records, ["id"])
    dtypes = dict(records.dtypes)
    string_casts = {
        field: (F.col(field) if field in dtypes else F.lit(None)).cast("string")
        for field in RECORD_FIELDS
        if dtypes.get(field) != "string"
    }
    return records.withColumns(string_casts).withColumn(
        "state_province", location_partition_value()
    )


def deduplicate_by_id(records: DataFrame) -> DataFrame:
    """Keep the earliest record per run date and id. Null ids are treated as equal."""
    _require_any_column(records, ["id"])
    return keep_first_per_key(
        records, SILVER_KEY, _require_any_column(records, ARRIVAL_ORDER)
    )


def to_silver(records: DataFrame) -> DataFrame:
    """Deduplicate and normalize decoded records into silver rows, without validating them."""
    return normalize_records(deduplicate_by_id(records))


def to_silver_parts(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``to_silver`` in two parts: unshuffled unique rows and the deduplicated remainder."""
    _require_any_column(records, ["id"])
    possible_duplicates, unique_records = split_possible_duplicates(records, SILVER_KEY)
    return normalize_records(unique_records), to_silver(possible_duplicates)


def count_unknown_locations(records: DataFrame) -> DataFrame:
    """Count deduplicated rows and those with a null, empty or unknown location, per run date."""
    location = coalesce_location()
    return (
        deduplicate_by_id(records)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(location.isNull()).alias("null_location_rows"),
            F.count_if(location == "").alias("empty_location_rows"),
            F.count_if(location == UNKNOWN_LOCATION).alias("unknown_location_rows"),
        )
    )


def audit_filled_locations(records: DataFrame) -> DataFrame:
    """Return records with a null ``state_province``, with the fill value and its source."""
    return records.filter(F.col("state_province").isNull()).select(
        "record_id",
        *SILVER_KEY,
        coalesce_location().alias("filled_location"),
        F.when(F.col("state").isNull(), "default")
        .otherwise("state")
        .alias("filled_from"),
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return records that share a run date and id, with ``n_rows`` and ``kept_record_id``."""
    possible_duplicates, _ = split_possible_duplicates(records, SILVER_KEY)
    return with_group_aggregates(
        possible_duplicates,
        SILVER_KEY,
        F.count("*").alias("n_rows"),
        F.min("record_id").alias("kept_record_id"),
        spread_by="record_id",
        having=F.col("n_rows") > 1,
    )


def find_dropped_duplicates(records: DataFrame) -> DataFrame:
    """Return the dropped duplicates and the fields that differ from the retained record."""
    duplicates = materialize(
        find_duplicate_records(records.drop(*ARRIVAL_TIMES)), "repeated"
    )
    is_retained = F.col("record_id") == F.col("kept_record_id")
    retained = duplicates.filter(is_retained).select(
        "kept_record_id", F.struct(*RECORD_FIELDS).alias("kept")
    )
    joined = salted_join(
        duplicates.filter(~is_retained),
        retained,
        ["kept_record_id"],
        spread_by="record_id",
    )
    differences = differing_fields(F.col("kept"), RECORD_FIELDS).alias(
        "differing_fields"
    )
    return joined.select("record_id", *SILVER_KEY, "kept_record_id", differences)


def preview_records(records: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` raw records per run date, with the columns used to fill locations."""
    first_records = top_n_per_key(records, ["run_date"], ["record_id"], n)
    return first_records.select(
        "run_date", "position", "id", "name", "state_province", "state"
    )


def _require_any_column(records: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` that are columns of ``records``, or raise ``ValueError`` if none are."""
    present_cols = [name for name in names if name in records.columns]
    if not present_cols:
        raise ValueError(f"Records need a column named {' or '.join(names)}")
    return present_cols
