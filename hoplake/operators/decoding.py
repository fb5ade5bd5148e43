"""Decode strings expected to hold JSON arrays of objects. Shared by pages and array files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.documents import parse_array


def decode_arrays(df: DataFrame, text: Column, object_type: str) -> DataFrame:
    """Add the fields of ``parse_array`` as columns, plus two columns that are null for non-arrays.

    * ``n_elements``: the array's length.
    * ``first_non_object``: the 1-based position of the first non-object element, if any.
    """
    # Catalyst inlines a projected expression into every filter on it; a generator prevents that.
    parsed = df.select("*", F.inline(F.array(parse_array(text, object_type))))
    return parsed.withColumns(
        {
            "n_elements": F.array_size("elements"),
            "first_non_object": first_true_position(
                F.transform("elements", lambda e: e.isNull())
            ),
        }
    )


def first_true_position(flags: Column) -> Column:
    """Return the 1-based position of the first true value in an array, or null if there is none."""
    return F.nullif(F.array_position(flags, True), F.lit(0)).cast("int")


def explode_with_position(
    df: DataFrame, array: Column | str, output_column: str
) -> DataFrame:
    """Explode ``array`` into ``output_column`` and add each element's 1-based ``position``."""
    exploded = df.select("*", F.posexplode(array).alias("position", output_column))
    return exploded.withColumn("position", F.col("position") + 1)
