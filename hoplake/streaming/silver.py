"""Streaming jobs that incrementally update silver from array files or decoded records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoplake.operators.array_files import get_latest_files, split_verdicts_and_records
from hoplake.operators.dedup import filter_new_records
from hoplake.operators.run_calendar import collect_run_dates
from hoplake.operators.silver import (
    pack_extra_fields,
    to_silver_parts,
    to_silver,
    unpack_records,
)
from hoplake.operators.skew import null_safe_join, lookup_join
from hoplake.plans.silver import silver_from_records
from hoplake.schema import DELIVERY_KEY, RECORD_COLUMNS, SILVER_KEY
from hoplake.scratch import materialize
from hoplake.sources.dated_table import DatedTable
from hoplake.sources.lake import Lake
from hoplake.sources.tables import ensure_min_parallelism
from hoplake.streaming.runner import start_foreach_batch

_FILE_COLUMNS = "run_date DATE, file_id BIGINT, feed_id BIGINT"
_FILE_STREAM_SOURCE = "streamed files"


def arrived_file_table(lake: Lake) -> DatedTable:
    """Return the audit table of received files and their verdicts. Only 'ok' files are loaded."""
    return lake.table(
        "audit/arrived_files", f"{_FILE_COLUMNS}, verdict STRING, batch_id BIGINT"
    )


def id_index_table(lake: Lake) -> DatedTable:
    """Return the compact index of silver ids. Each date's source is the indexed silver version."""
    return lake.table("state/silver_ids", "run_date DATE, id STRING")


def start_files_to_silver(
    lake: Lake, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update silver as files arrive, matching a full rebuild from each feed's latest valid file.

    Only ids in a feed's old and new files are recomputed, and only the location partitions that
    contained them are rewritten. Decoded records from all valid files are retained, because a
    record dropped as a duplicate of one in another file is restored when that file is replaced.
    """
    file_log = arrived_file_table(lake)
    records = lake.table(
        "state/file_records",
        f"{_FILE_COLUMNS}, position INT, {RECORD_COLUMNS}, extra_fields MAP<STRING, STRING>",
    )

    def read_valid_files(dates: list[date]) -> DataFrame:
        return file_log.read(dates).filter(F.col("verdict") == "ok")

    def read_records(selected_files: DataFrame, dates: list[date]) -> DataFrame:
        ids = selected_files.select("file_id")
        return lookup_join(
            records.read(dates), ids, ["file_id"], spread_by="position", how="semi"
        )

    def merge_changes(dates: list[date], batch_id: int) -> None:
        current_files = get_latest_files(read_valid_files(dates))
        old_files = get_latest_files(
            read_valid_files(dates).filter(F.col("batch_id") < batch_id)
        )
        new_files = current_files.filter(F.col("batch_id") == batch_id)
        changed_files = new_files.unionByName(
            old_files.join(new_files, list(DELIVERY_KEY), "semi")
        )
        ids = materialize(
            read_records(changed_files, dates).select(*SILVER_KEY).distinct(), "ids"
        )
        current_records = read_records(current_files, dates)
        candidates = lookup_join(
            current_records, ids, SILVER_KEY, spread_by="position", how="semi"
        )
        stale = null_safe_join(lake.silver.read(dates), ids, SILVER_KEY, "semi")
        stale = materialize(stale.select(*SILVER_KEY, "state_province"), "stale")
        lake.silver.update(stale, to_silver(candidates), SILVER_KEY, dates)

    def ingest_files(batch_df: DataFrame, batch_id: int) -> None:
        verdicts, decoded = split_verdicts_and_records(ensure_min_parallelism(batch_df))
        all_dates = file_log.append_batch(verdicts, batch_id)
        dates = records.as_partitioned().append_batch(unpack_records(decoded), batch_id)
        incremental_dates = [
            day
            for day in dates
            if lake.silver.version(day).source == _FILE_STREAM_SOURCE
        ]
        if rebuild_dates := [day for day in dates if day not in incremental_dates]:
            current_records = read_records(
                get_latest_files(read_valid_files(rebuild_dates)), rebuild_dates
            )
            silver_from_records(
                lake, current_records, source_of=lambda _: _FILE_STREAM_SOURCE
            )
        if incremental_dates:
            merge_changes(incremental_dates, batch_id)
        file_log.fold(all_dates)
        records.fold(dates)
        lake.silver.fold(dates)

    return start_foreach_batch(files, ingest_files, lake, "files_to_silver", every)


def start_records_to_silver(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first record that arrives for each run date and id.

    Each batch is deduplicated against the id index for its dates. The index is rebuilt whenever it
    lags the latest silver version, either after a failure between the two writes or after another
    job modifies the date. This makes batch replays idempotent.
    """
    index = id_index_table(lake).built_from(
        lambda day: lake.labels("silver", [day])[day]
    )

    def append_new_ids(batch_df: DataFrame, _: int) -> None:
        versions = lake.labels("silver", collect_run_dates(batch_df))
        if stale_dates := [
            day for day in versions if index.version(day).source != versions[day]
        ]:
            index.replace(lake.silver.read(stale_dates).select(*SILVER_KEY))
        unique, deduplicated = to_silver_parts(pack_extra_fields(batch_df))
        incoming = unique.unionByName(deduplicated)
        dates = lake.silver.append(
            filter_new_records(incoming, index.read(versions), SILVER_KEY)
        )
        lake.silver.fold(dates)
        index.withdraw(day for day in dates if day not in versions)
        index.append(lake.silver.read_last_write(dates).select(*SILVER_KEY))
        index.fold(dates)

    return start_foreach_batch(
        records, append_new_ids, lake, "records_to_silver", every
    )
