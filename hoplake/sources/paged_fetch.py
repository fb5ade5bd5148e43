"""Parallel fetching of paginated feeds whose page counts are not known in advance."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoplake.operators import paging
from hoplake.scratch import materialize
from hoplake.sources.http_client import PagedService

_RESPONSE_SCHEMA = (
    "feed_id BIGINT, page INT, requested_at TIMESTAMP, landed_at TIMESTAMP, elapsed_ms INT, "
    "http_status INT, body STRING"
)

# The number of page ranges per feed grows by this factor with each batch.
_BATCH_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class LiveFeeds:
    """Reader for the API feeds listed in the ``feed_id`` column of ``feeds``.

    A task fetches a range of ``stretch_pages`` pages in order, stopping at the first empty page.
    The first batch assigns one range per feed, so short feeds incur no extra requests. Each later
    batch assigns more ranges to the unfinished feeds, so the largest feed quickly uses all
    ``connections``, at the cost of one wasted request per range past its last page.
    """

    service: PagedService
    feeds: DataFrame
    connections: int | None = None
    stretch_pages: int = 16

    def responses(self, run_date: date) -> DataFrame:
        """Fetch the responses for every feed, up to at least its first page with no records.

        Each batch is materialized so that it survives executor loss and all downstream steps see
        the same responses. Failures are recorded rather than raised: those past a feed's last page
        are harmless, and ``validate_fetches`` detects the rest.
        """
        pending_feeds_df = self.feeds.select("feed_id").distinct()
        pages = range(1, 1 + self.stretch_pages)
        batches = []
        while not batches or not pending_feeds_df.isEmpty():
            batches.append(
                materialize(self._request(pending_feeds_df, pages), "responses")
            )
            non_empty_df = paging.decode_pages(batches[-1]).where(
                paging.is_non_empty_page()
            )
            unfinished_df = (
                non_empty_df.groupBy("feed_id")
                .count()
                .where(F.col("count") == len(pages))
            )
            pending_feeds_df = materialize(unfinished_df, "open-feeds")
            pages = range(pages.stop, pages.stop + _BATCH_GROWTH_FACTOR * len(pages))
        return reduce(DataFrame.unionByName, batches).withColumns(
            {"run_date": F.lit(run_date), "attempt": F.lit(1)}
        )

    def records(self, run_date: date) -> DataFrame:
        """Fetch numbered records as JSON strings. Raise on HTTP, connection or decoding errors."""
        responses_df = self.responses(run_date)
        page_index_df = paging.build_page_index(responses_df)
        paging.require_valid_fetches(
            paging.validate_fetches(page_index_df).where(F.col("status") == "failed")
        )
        return paging.extract_page_records(responses_df, page_index_df)

    def _request(self, feeds_df: DataFrame, pages: range) -> DataFrame:
        service = self.service
        range_size = self.stretch_pages
        schema = StructType.fromDDL(_RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_page_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    page_range = range(
                        row["first_page"], row["first_page"] + range_size
                    )
                    responses = service.read_pages(row["feed_id"], page_range)
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

        first_pages = F.sequence(F.lit(pages[0]), F.lit(pages[-1]), F.lit(range_size))
        page_ranges_df = feeds_df.select(
            "feed_id", F.explode(first_pages).alias("first_page")
        )
        num_partitions = (
            self.connections or feeds_df.sparkSession.sparkContext.defaultParallelism
        )
        repartitioned_df = page_ranges_df.repartition(
            num_partitions, "feed_id", "first_page"
        )
        return repartitioned_df.mapInArrow(fetch_page_ranges, schema)
