"""Column expressions for validating, normalizing and comparing listing fields."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoplake.schema import REQUIRED_FIELDS, UNKNOWN_LOCATION

MIN_PHONE_DIGITS = 7


def is_missing(value: Column) -> Column:
    """Return whether a value is null or ''. Nothing is trimmed; ' ', 0 and false are present."""
    return value.isNull() | (value.cast("string") == "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or '' if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _missing_field_conditions(record: Column | None) -> dict[str, Column]:
    return {
        field: is_missing(F.col(field) if record is None else record[field])
        for field in REQUIRED_FIELDS
    }


def is_invalid(record: Column | None = None) -> Column:
    """Return whether the ``record`` struct (default: the row) is missing a required field."""
    return reduce(or_, _missing_field_conditions(record).values())


def missing_fields(record: Column | None = None) -> Column:
    """Return the required fields missing from the ``record`` struct (default: the row)."""
    return concat_matching_names(_missing_field_conditions(record))


def coalesce_location() -> Column:
    """Coalesce ``state_province``, ``state`` and 'Unknown'. Empty strings are preserved."""
    candidates = (F.col(name).cast("string") for name in ("state_province", "state"))
    return F.coalesce(*candidates, F.lit(UNKNOWN_LOCATION))


def location_partition_value() -> Column:
    """Return the coalesced location for silver, with '' as null: partition paths conflate them."""
    return F.nullif(coalesce_location(), F.lit(""))


def is_unknown_location(location: Column) -> Column:
    """Return whether a stored location is null, blank or the ``UNKNOWN_LOCATION`` default."""
    return is_missing(F.trim(location)) | (location == UNKNOWN_LOCATION)


def normalize_phone() -> Column:
    """Return the ASCII digits of ``phone``, or null if fewer than ``MIN_PHONE_DIGITS``."""
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def differing_fields(other: Column, fields: Iterable[str]) -> Column:
    """Return the ``fields`` that differ between the row and the ``other`` struct (null-safe)."""
    return concat_matching_names(
        {field: ~F.col(field).eqNullSafe(other[field]) for field in fields}
    )
