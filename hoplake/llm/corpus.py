"""What all corpus operators share on the Spark side: their input, and their stored results."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoplake.scratch import materialize_step
from hoplake.session import temporary_settings

_BLOCKS_PER_PARTITION = 4


def select_texts(docs: DataFrame, *others: Column | str) -> DataFrame:
    """``doc_id``, ``text`` and ``others`` of the rows that have an id, with '' for a null text."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *others,
    )


def struct_other_columns(rows: DataFrame, *names: str) -> Column:
    """The other columns in one struct ``carried``, where no working column can clash with them."""
    quoted = (name.replace("`", "``") for name in rows.drop(*names).columns)
    return F.struct(*(f"`{name}`" for name in quoted)).alias("carried")


def total_text_bytes(docs: DataFrame) -> int:
    """The UTF-8 size of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def low_disk_usage(spark: SparkSession) -> AbstractContextManager:
    """Inside the block, tables are written small, and shuffle files go once a table is written."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return temporary_settings(spark, settings)


def store(spark: SparkSession, label: str, step: Callable[[], DataFrame]) -> DataFrame:
    """Run a step, store its result in the shared folder, and free all other disk that it used."""
    with low_disk_usage(spark):
        return materialize_step(spark, label, step)


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step whose first argument is a DataFrame run at once, through ``store``."""

    @wraps(step)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        label = step.__name__.strip("_")
        return store(rows.sparkSession, label, partial(step, rows, *args, **options))

    return run


def with_group_index(
    rows: DataFrame, group: str, order: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows from 0 without gaps, in an order fixed by their ``order`` columns.

    A group is hashed into blocks that are numbered apart, so no task holds all of a large one.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = partitions * _BLOCKS_PER_PARTITION
    # Blocks are ranges of the hash, so the numbers do not depend on how many blocks there are.
    hashed = rows.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(*order), 32))
    blocked = hashed.withColumn("_block", F.shiftright(F.col("_hash") * blocks, 32))
    sizes = blocked.groupBy(group, "_block").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(group).orderBy("_block")) - F.col(
        "_size"
    )
    offsets = sizes.select(group, "_block", before.alias("_before"))
    within = (
        F.row_number().over(
            Window.partitionBy(group, "_block").orderBy("_hash", *order)
        )
        - 1
    )
    return (
        blocked.join(offsets.hint("shuffle_hash"), [group, "_block"])
        .withColumn(name, F.col("_before") + within)
        .drop("_hash", "_block", "_before")
    )
