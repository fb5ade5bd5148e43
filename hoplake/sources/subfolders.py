"""Helpers for partitioning by a string column with arbitrary values.

Values that are unsafe as directory names go to an overflow partition and are stored in its files.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FULL_VALUE_COLUMN = "_full_folder_value"

_OVERFLOW_PARTITION = "__OTHER__"
# Spark's partition name for nulls and empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Escaping can triple a value's length, and file systems limit names to 255 bytes.
_MAX_PARTITION_VALUE_BYTES = 72


def to_partition_value(value: Column) -> Column:
    """Map a column value to a partition value that is safe to use in a directory name."""
    is_unsafe = (
        (F.octet_length(value) > _MAX_PARTITION_VALUE_BYTES)
        | value.isin(_OVERFLOW_PARTITION, _NULL_PARTITION)
        | value.contains("\0")
    )
    return F.when(is_unsafe, _OVERFLOW_PARTITION).otherwise(F.nullif(value, F.lit("")))


def parse_partition_value(dir_name: str) -> str | None:
    """Parse a partition directory name into the value produced by ``to_partition_value``."""
    value = unquote(dir_name.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def overflow_partition_name(column: str) -> str:
    return f"{column}={_OVERFLOW_PARTITION}"


def with_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Prepare ``column`` for partitioning, moving unsafe values to ``FULL_VALUE_COLUMN``."""
    partition_value = to_partition_value(F.col(column))
    return df.withColumns(
        {
            column: partition_value,
            FULL_VALUE_COLUMN: F.when(
                partition_value == _OVERFLOW_PARTITION, F.col(column)
            ),
        }
    )


def restore_original_values(df: DataFrame, column: str) -> DataFrame:
    """Reverse ``with_partition_values`` while preserving partition pruning on ``column``."""
    is_overflow = F.col(column).eqNullSafe(_OVERFLOW_PARTITION)
    restored_df = df.filter(is_overflow).withColumn(column, F.col(FULL_VALUE_COLUMN))
    return df.filter(~is_overflow).unionByName(restored_df).drop(FULL_VALUE_COLUMN)


def literal_path(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
