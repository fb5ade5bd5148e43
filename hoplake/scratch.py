"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from hoplake.errors import LakeError
from hoplake.session import temporary_settings
from hoplake.sources.filesystem import FileSystem, sorting_settings

# Parquet files of full records are a third smaller with zstd than with Spark's default codec.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}

_workspace: ContextVar[str] = ContextVar("workspace", default="hoplake")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise LakeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hoplake-"))
    return sc.getCheckpointDir()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for the block's intermediate results and delete it on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    name = f"hoplake/job-{uuid.uuid4().hex}"
    workspace_dir = f"{get_scratch_root(spark)}/{name}"
    token = _workspace.set(name)
    try:
        yield
    finally:
        _workspace.reset(token)
        FileSystem(spark, workspace_dir).remove(workspace_dir)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{_workspace.get()}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, write it to scratch storage and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_split(
    df: DataFrame, condition: Column, label: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` in one pass, partitioned by ``condition``; return matching rows and the rest."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    flagged_df = df.withColumn("meets", condition.eqNullSafe(True))
    settings = {
        # Avoid a sort: a task falls back to sorting at this many open files, and it needs only two.
        "spark.sql.maxConcurrentOutputFileWriters": "3",
        # Each task writes two files, so pack small input files into fewer tasks.
        "spark.sql.files.openCostInBytes": "1m",
    }
    with temporary_settings(spark, settings):
        flagged_df.write.partitionBy("meets").parquet(path)
    stored_df = spark.read.schema(flagged_df.schema).parquet(path)
    return stored_df.filter("meets").drop("meets"), stored_df.filter("not meets").drop(
        "meets"
    )


def materialize_step(
    spark: SparkSession, label: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``step``, materialize its result and delete its intermediate files."""
    path = scratch_path(spark, label)
    with workspace(spark):
        df = step()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, partition_col: str, *subpartition_cols: str
) -> dict[str, DataFrame]:
    """Write ``df`` in one pass and return a DataFrame per ``partition_col`` value, in string order.

    Each partition is subpartitioned by ``subpartition_cols`` to allow partition pruning on them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, partition_col)
    with sorting_settings(spark):
        df.write.options(**PARQUET_WRITE_OPTIONS).partitionBy(
            partition_col, *subpartition_cols
        ).parquet(path)
    partition_dirs = sorted(FileSystem(spark, path).glob(path, f"{partition_col}=*"))
    reader = spark.read.schema(df.drop(partition_col).schema)
    return {
        directory.rpartition("=")[2]: reader.parquet(directory)
        for directory in partition_dirs
    }
