"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoplake.schema import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of JSON documents with at least one partition per core."""
    return ensure_min_parallelism(read_table(spark, data_dir, name))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has fewer partitions than the cluster has cores.

    JSON compresses well, so even a few input splits can be expensive to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Read an input table as a file stream, in order of arrival.

    A backlog is processed in micro-batches of up to ``bytes_per_batch``, but at least one file.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # The streaming file source only accepts a single file as a glob pattern, hence the braces.
    path = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
