"""Run date helpers. Results have at most one entry per day, regardless of table size."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def count_rows_by_date(df: DataFrame) -> dict[date, int]:
    """Return the row count for each run date, in date order."""
    return dict(sorted(df.groupBy("run_date").count().collect()))


def build_run_calendar(df: DataFrame) -> DataFrame:
    """Return each ``run_date`` with its 0-based ``day_no``, ``previous_date`` and ``next_date``.

    Days without a run are omitted, so consecutive runs have consecutive numbers. The result has a
    broadcast hint, since its size is bounded by the number of days rather than the data volume.
    """
    dates = df.agg(F.sort_array(F.collect_set("run_date")).alias("dates"))
    numbered = dates.select("dates", F.posexplode("dates").alias("day_no", "run_date"))
    return F.broadcast(
        numbered.select(
            "run_date",
            "day_no",
            F.get("dates", F.col("day_no") - 1).alias("previous_date"),
            F.get("dates", F.col("day_no") + 1).alias("next_date"),
        )
    )
