"""Helpers for starting streaming queries that checkpoint to the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hoplake.scratch import workspace
from hoplake.sources.lake import Lake


def start(
    writer: DataStreamWriter, lake: Lake, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. '1 minute'), or ``availableNow`` if None.

    The checkpoint is stored alongside its tables, so a restart needs only the lake.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    checkpoint_path = lake.path(f"_checkpoints/{name}")
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    lake: Lake,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Like ``start``, but use ``foreachBatch`` and clean up scratch data after each batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(lake.spark):
            process_batch(batch_df, batch_id)

    return start(
        stream_df.writeStream.foreachBatch(process_with_cleanup), lake, name, every
    )


def start_stateful(
    writer: DataStreamWriter,
    lake: Lake,
    name: str,
    every: str | None,
    state_partitions: int,
) -> StreamingQuery:
    """Like ``start``, for state that needs far fewer partitions than the session's batch jobs.

    Each batch commits one state store per shuffle partition, and the count is fixed on first start.
    """
    conf_key = "spark.sql.shuffle.partitions"
    conf = lake.spark.conf
    original_partitions = conf.get(conf_key)
    conf.set(conf_key, state_partitions)
    try:
        return start(writer, lake, name, every)
    finally:
        conf.set(conf_key, original_partitions)
