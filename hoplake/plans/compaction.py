"""Compact the small files created by appends to silver into fewer, larger files."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.skew import null_safe_join, lookup_join
from hoplake.scratch import materialize
from hoplake.sources.lake import Lake

_PARTITION_COLUMNS = ("run_date", "state_province")


def compact_silver(
    lake: Lake, dates: Iterable[date] | None = None, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Compact ``dates`` (default: all); return per-partition row and before/after file counts.

    A partition's target file count is based on its row count and capped at its current file count.
    Large partitions use one write task per file. Readers see the old files until the write completes.
    """
    dates = lake.silver.versions(dates)
    stats_before = materialize(
        compute_partition_stats(lake.silver.read(dates)), "folder-sizes"
    )
    if not stats_before.isEmpty():
        silver = lake.silver.with_schema(lake.silver.stored_schema(dates))
        silver = silver.built_from(lambda run_date: dates[run_date].source)
        n_files = F.least(F.ceil(F.col("n_rows") / rows_per_file), F.col("n_files"))
        large_partitions = stats_before.select(
            *_PARTITION_COLUMNS, n_files.alias("_files")
        ).filter(F.col("_files") > 1)
        file_number = F.pmod(F.xxhash64("id"), F.col("_files"))
        df = lookup_join(
            silver.read(dates),
            large_partitions,
            _PARTITION_COLUMNS,
            spread_by="id",
            how="left",
        )
        silver.as_partitioned().replace(
            df.repartition(*_PARTITION_COLUMNS, file_number).drop("_files")
        )

    stats_after = compute_partition_stats(lake.silver.read(dates)).withColumnRenamed(
        "n_files", "files_after"
    )
    files_before = stats_before.select(
        *_PARTITION_COLUMNS, F.col("n_files").alias("files_before")
    )
    return null_safe_join(stats_after, files_before, _PARTITION_COLUMNS).select(
        *_PARTITION_COLUMNS, "n_rows", "n_ids", "files_before", "files_after"
    )


def compute_partition_stats(silver: DataFrame) -> DataFrame:
    """Count rows, non-null ids and data files per run date and location in a silver table scan."""
    location = F.nullif(F.col("state_province"), F.lit("")).alias("state_province")
    file_stats = (
        silver.select("run_date", location, "id", F.input_file_name().alias("file"))
        .groupBy(*_PARTITION_COLUMNS, "file")
        .agg(F.count("*").alias("n_rows"), F.count("id").alias("n_ids"))
    )
    return file_stats.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_ids").alias("n_ids"),
        F.count("*").alias("n_files"),
    )
