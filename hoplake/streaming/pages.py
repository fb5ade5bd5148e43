"""Streaming jobs for logged responses, which may be late, out of order or duplicated.

The state is one small row per page. It lives in a table partitioned by run date instead of Spark's
state store, so each batch reads only its own dates and old dates add no overhead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoplake.operators import paging
from hoplake.operators.decoding import explode_with_position
from hoplake.operators.dedup import filter_new_records
from hoplake.operators.run_calendar import collect_run_dates
from hoplake.operators.skew import lookup_join
from hoplake.plans.bronze import to_bronze_lines
from hoplake.schema import FETCH_KEY, PAGE_KEY
from hoplake.scratch import materialize
from hoplake.sources.dated_table import DatedTable
from hoplake.sources.lake import Lake
from hoplake.sources.tables import ensure_min_parallelism
from hoplake.streaming.runner import start_foreach_batch

_FETCH_COLUMNS = "run_date DATE, feed_id BIGINT, attempt INT"
_PAGE_COLUMNS = f"{_FETCH_COLUMNS}, page INT"


def response_log_table(lake: Lake) -> DatedTable:
    """Return the log of ingested pages and verdicts, with bodies of failed or undecodable pages."""
    schema = f"{_PAGE_COLUMNS}, http_status INT, verdict STRING, body STRING, batch_id BIGINT"
    return lake.table("audit/responses", schema)


def element_quarantine_table(lake: Lake) -> DatedTable:
    """Return the quarantine table for invalid page elements, with the reason in ``problem``."""
    schema = f"{_PAGE_COLUMNS}, position INT, id STRING, problem STRING, element STRING"
    return lake.table("quarantine/elements", f"{schema}, batch_id BIGINT")


def fetch_status_table(lake: Lake) -> DatedTable:
    """Return the table that tracks whether each fetch is complete and ready for the silver step."""
    return lake.table(
        "audit/fetch_status",
        f"{_FETCH_COLUMNS}, n_pages BIGINT, end_page INT, complete BOOLEAN, n_records BIGINT, "
        "completed_at TIMESTAMP",
    )


def start_pages_to_bronze(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append valid records from new pages to bronze and quarantine the invalid elements."""
    log = response_log_table(lake)
    quarantine = element_quarantine_table(lake)

    def route_pages(batch_df: DataFrame, batch_id: int) -> None:
        processed = log.read(collect_run_dates(batch_df)).filter(
            F.col("batch_id") < batch_id
        )
        new_pages = filter_new_records(
            batch_df.dropDuplicates(list(PAGE_KEY)), processed, PAGE_KEY
        )
        pages = paging.decode_pages(new_pages).select(
            *PAGE_KEY,
            "http_status",
            "verdict",
            F.when(F.col("elements").isNull(), F.col("body")).alias("body"),
            F.arrays_zip(
                paging.page_elements_as_json().alias("record"),
                F.col("elements")["id"].alias("id"),
                F.transform("elements", paging.describe_problem).alias("problem"),
            ).alias("items"),
        )
        pages = materialize(pages, "pages")
        items = explode_with_position(pages, "items", "item")
        items = items.select(*PAGE_KEY, "position", "item.*")
        is_valid = F.col("problem").isNull()
        bronze_lines = to_bronze_lines(items.filter(is_valid).drop("id", "problem"))
        invalid_items = items.filter(~is_valid).withColumnRenamed("record", "element")
        lake.streamed_bronze.as_lines().append_batch(bronze_lines, batch_id)
        quarantine.append_batch(invalid_items, batch_id)
        log.fold(log.append_batch(pages.drop("items"), batch_id))

    return start_foreach_batch(responses, route_pages, lake, "pages_to_bronze", every)


def start_fetch_completion(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the fetch status table, recomputing only the fetches that have new pages."""
    status = fetch_status_table(lake)
    summaries = lake.table(
        "state/page_summaries",
        f"{_PAGE_COLUMNS}, landed_at TIMESTAMP, verdict STRING, n_elements INT, "
        "first_invalid INT, problem STRING, batch_id BIGINT",
    )

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        dates = summaries.append_batch(
            paging.summarize_pages(ensure_min_parallelism(batch_df)), batch_id
        )
        fetch_keys = summaries.read_last_write(dates).select(*FETCH_KEY).distinct()
        pages = lookup_join(
            summaries.read(dates), fetch_keys, FETCH_KEY, spread_by="page", how="semi"
        )
        updated = paging.compute_fetch_completion(
            paging.with_pagination_state(pages.drop("batch_id").distinct())
        )
        unchanged = status.read(dates).join(fetch_keys, list(FETCH_KEY), "anti")
        status.replace(unchanged.unionByName(updated))
        summaries.fold(dates)

    return start_foreach_batch(
        responses, update_status, lake, "fetch_completion", every
    )
