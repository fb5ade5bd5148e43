"""Clean raw silver strings for analysis. Invalid values never fail the job or drop a row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.geo import COORDINATE_LIMITS, parse_coordinate
from hoplake.functions.records import normalize_phone
from hoplake.operators.skew import lookup_join
from hoplake.schema import RECORD_FIELDS, UNKNOWN_LOCATION


def clean_listings(silver: DataFrame) -> DataFrame:
    """Normalize whitespace, brewery types, locations, coordinates and phone numbers.

    Locations that differ only in case take their most frequent spelling. Coordinates are cast to
    numbers if both are valid, and phone numbers are reduced to digits. ``n_rejected`` counts the
    values that were present but unusable and have been set to null.
    """
    normalized = silver.withColumns(
        {
            field: _normalize_whitespace(field)
            for field in RECORD_FIELDS
            if field != "id"
        }
    )
    location = F.coalesce("state_province", F.lit(UNKNOWN_LOCATION))
    normalized = normalized.withColumns(
        {"state_province": location, "place": F.lower(location)}
    )
    most_frequent = F.min(F.struct(-F.col("count"), "state_province"))[
        "state_province"
    ].alias("spelling")
    spellings = (
        normalized.groupBy("place", "state_province")
        .count()
        .groupBy("place")
        .agg(most_frequent)
    )

    has_coordinates = (
        parse_coordinate("longitude").isNotNull()
        & parse_coordinate("latitude").isNotNull()
    )
    validated = {
        field: F.when(has_coordinates, parse_coordinate(field))
        for field in COORDINATE_LIMITS
    }
    validated["phone"] = normalize_phone()
    rejected_flags = (
        F.col(field).isNotNull() & value.isNull() for field, value in validated.items()
    )
    cleaned_columns = validated | {
        "brewery_type": F.lower("brewery_type"),
        "state_province": F.col("spelling"),
        "n_rejected": sum(flag.cast("int") for flag in rejected_flags),
    }
    joined = lookup_join(normalized, spellings, ["place"], spread_by="id")
    return joined.withColumns(cleaned_columns).select(
        "run_date", *RECORD_FIELDS, "n_rejected"
    )


def _normalize_whitespace(field: str) -> Column:
    return F.nullif(F.trim(F.regexp_replace(field, r"[ \t\n\r]+", " ")), F.lit(""))
