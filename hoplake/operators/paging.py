"""Record extraction from logged, paginated HTTP responses.

A fetch is identified by run date, feed and attempt. Its records come from pages 1, 2, ... up to
the first page with no records: a partial page does not end pagination, and pages past the end are
ignored. Responses are decoded independently rather than sequentially. A page is reachable when the
number of preceding non-empty pages is one less than its page number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.errors import FetchError, InvalidRecordError
from hoplake.functions.documents import (
    element_texts,
    object_texts,
    parse_array,
    string_struct_schema,
)
from hoplake.functions.records import is_invalid, missing_fields
from hoplake.operators.decoding import (
    decode_arrays,
    explode_with_position,
    first_true_position,
)
from hoplake.operators.numbering import with_prefix_sums
from hoplake.schema import DELIVERY_KEY, FETCH_KEY, PAGE_KEY, REQUIRED_FIELDS
from hoplake.scratch import materialize

FIRST_ERROR_STATUS = 400
_REQUIRED_STRUCT = string_struct_schema(REQUIRED_FIELDS)


def is_non_empty_page() -> Column:
    """Return whether a page's ``verdict`` indicates a non-empty array response."""
    return F.col("verdict").isin("ok", "bad_element")


def page_elements_as_json() -> Column:
    """Return a page's elements as single-line JSON strings. Requires the ``verdict`` column."""
    body, verdict = F.col("body"), F.col("verdict")
    return F.when(verdict == "ok", object_texts(body)).when(
        is_non_empty_page(), element_texts(body)
    )


def describe_problem(required: Column) -> Column:
    """Return an element's validation error, given its required fields (null for a non-object)."""
    return F.when(required.isNull(), "is not an object").when(
        is_invalid(required),
        F.concat(F.lit("is missing required fields: "), missing_fields(required)),
    )


def decode_pages(responses: DataFrame) -> DataFrame:
    """Add each response's ``verdict`` and the columns produced by ``decode_arrays``."""
    status = F.col("http_status")
    body = F.when(status < FIRST_ERROR_STATUS, F.col("body"))
    return decode_arrays(responses, body, _REQUIRED_STRUCT).withColumn(
        "verdict",
        F.when(status.isNull(), "no_connection")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(~F.col("is_json"), "not_json")
        .when(F.col("is_empty"), "empty")
        .when(F.col("elements").isNull(), "not_list")
        .when(F.col("first_non_object").isNotNull(), "bad_element")
        .otherwise("ok"),
    )


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return one summary row per distinct page. Bodies are decoded map-side and never shuffled."""
    first_invalid = F.col("first_invalid")
    problem = describe_problem(F.get("elements", first_invalid - 1))
    return (
        decode_pages(responses)
        .withColumn(
            "first_invalid", first_true_position(F.transform("elements", is_invalid))
        )
        .select(
            *PAGE_KEY,
            "landed_at",
            "verdict",
            F.when(is_non_empty_page(), F.col("n_elements")).alias("n_elements"),
            "first_non_object",
            "first_invalid",
            F.when(first_invalid.isNotNull(), problem).alias("problem"),
        )
        .distinct()
    )


def with_pagination_state(summaries: DataFrame) -> DataFrame:
    """Add ``reached`` (whether a page is reachable from page 1) and its ``records_before``."""
    has_next_page = is_non_empty_page() & (F.col("page") >= 1)
    with_offsets = with_prefix_sums(
        summaries,
        FETCH_KEY,
        "page",
        pages_before=has_next_page.cast("int"),
        records_before=F.when(has_next_page, F.col("n_elements")),
    )
    return with_offsets.withColumn(
        "reached", F.col("pages_before") + 1 == F.col("page")
    )


def build_page_index(responses: DataFrame) -> DataFrame:
    """Materialize page summaries with pagination state, so callers need not reparse bodies."""
    return materialize(with_pagination_state(summarize_pages(responses)), "pages")


def summarize_fetches(pages: DataFrame) -> DataFrame:
    """Aggregate the page index into one row per fetch.

    ``complete`` is true if pagination reached an empty page. ``n_records``, ``first_bad_record``,
    its ``problem`` and ``completed_at`` cover only reachable pages; ``n_pages`` and ``end_page``
    cover all pages.
    """
    is_reached = F.col("reached")
    is_empty = F.col("verdict") == "empty"
    bad_record_no = F.when(is_reached, F.col("records_before") + F.col("first_invalid"))
    return pages.groupBy(*FETCH_KEY).agg(
        F.count("*").alias("n_pages"),
        F.min(F.when(is_empty & (F.col("page") >= 1), F.col("page"))).alias("end_page"),
        F.bool_or(is_reached & is_empty).alias("complete"),
        F.count_if(is_reached & is_non_empty_page()).alias("pages_taken"),
        F.coalesce(F.sum(F.when(is_reached, F.col("n_elements"))), F.lit(0)).alias(
            "n_records"
        ),
        F.min(bad_record_no).alias("first_bad_record"),
        F.min_by("problem", bad_record_no).alias("problem"),
        F.max(F.when(is_reached & ~is_non_empty_page(), F.col("verdict"))).alias(
            "last_verdict"
        ),
        F.max(F.when(is_reached, F.col("landed_at"))).alias("completed_at"),
    )


def compute_fetch_completion(pages: DataFrame) -> DataFrame:
    """Return whether each fetch is complete and, if so, its record count and completion time."""
    return summarize_fetches(pages).select(
        *FETCH_KEY,
        "n_pages",
        "end_page",
        "complete",
        F.when(F.col("complete"), F.col("n_records")).alias("n_records"),
        F.when(F.col("complete"), F.col("completed_at")).alias("completed_at"),
    )


def validate_fetches(pages: DataFrame) -> DataFrame:
    """Return each fetch's ``status``, ``failure`` reason and ``stored`` flag.

    The status is 'empty', 'invalid' or 'valid' if the fetch ended on an empty page, and 'failed'
    otherwise. A feed has only a few attempts per date; ``stored`` marks the latest valid one.
    """
    status = F.col("status")
    last_valid_attempt = F.max(F.when(status == "valid", F.col("attempt")))
    page_failure = F.format_string(
        "page %d: %s",
        F.col("pages_taken") + 1,
        F.coalesce("last_verdict", F.lit("missing")),
    )
    record_failure = F.format_string("record %d %s", "first_bad_record", "problem")
    return (
        summarize_fetches(pages)
        .withColumn(
            "status",
            F.when(~F.col("complete"), "failed")
            .when(F.col("n_records") == 0, "empty")
            .when(F.col("first_bad_record").isNotNull(), "invalid")
            .otherwise("valid"),
        )
        .select(
            *FETCH_KEY,
            "status",
            "n_records",
            F.when(status == "invalid", F.col("first_bad_record")).alias(
                "first_bad_record"
            ),
            last_valid_attempt.over(Window.partitionBy(*DELIVERY_KEY))
            .eqNullSafe(F.col("attempt"))
            .alias("stored"),
            F.when(status == "failed", page_failure)
            .when(status == "invalid", record_failure)
            .alias("failure"),
        )
    )


def require_valid_fetches(fetches: DataFrame) -> None:
    """Raise for the first failed or invalid fetch in the output of ``validate_fetches``."""
    failed = fetches.filter(F.col("failure").isNotNull()).orderBy(*FETCH_KEY).first()
    if failed is not None:
        error_cls = FetchError if failed.status == "failed" else InvalidRecordError
        raise error_cls(
            f"Feed {failed.feed_id} on {failed.run_date}, attempt {failed.attempt}: {failed.failure}"
        )


def extract_page_records(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Explode reachable ``pages`` into JSON ``record`` strings, each with its ``record_no``."""
    return _explode_page_elements(responses, pages, page_elements_as_json())


def extract_page_listings(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Like ``extract_page_records``, but return the required fields as columns instead of JSON."""
    fields = parse_array(F.col("body"), _REQUIRED_STRUCT)["elements"]
    return (
        _explode_page_elements(responses, pages, fields)
        .select("*", "record.*")
        .drop("record")
    )


def _explode_page_elements(
    responses: DataFrame, pages: DataFrame, elements: Column
) -> DataFrame:
    # Deduplication and the page index join share a single shuffle of the response bodies.
    reachable = pages.filter(F.col("reached") & is_non_empty_page())
    page_metadata = reachable.select(*PAGE_KEY, "verdict", "records_before")
    bodies = responses.select(*PAGE_KEY, "body").dropDuplicates(list(PAGE_KEY))
    joined = bodies.join(page_metadata.hint("merge"), list(PAGE_KEY))
    return explode_with_position(joined, elements, "record").select(
        *FETCH_KEY,
        (F.col("records_before") + F.col("position")).alias("record_no"),
        "page",
        "position",
        "record",
    )
