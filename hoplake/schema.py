"""Field names, keys and declared schemas of the brewery directory."""

# Listing fields, in the order they appear in reports.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "city",
    "state_province",
    "state",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
)

# Fields required for a valid listing, in the order they appear in errors.
REQUIRED_FIELDS = ("id", "name", "brewery_type")

# Fallback location for a listing that has neither a state_province nor a state.
UNKNOWN_LOCATION = "Unknown"

LAYERS = ("bronze", "silver", "gold")

DELIVERY_KEY = ("run_date", "feed_id")
FETCH_KEY = (*DELIVERY_KEY, "attempt")
PAGE_KEY = (*FETCH_KEY, "page")
SILVER_KEY = ("run_date", "id")
GOLD_KEY = ("run_date", "brewery_type", "state_province")
GOLD_ORDER = ("state_province", "brewery_type")
TASK_KEY = ("feed_id", "run_date", "task")
TRY_KEY = (*TASK_KEY, "try_number")

# Sort key for arrival order within a date. Each source populates only its own columns: record_id
# for decoded rows, file and position for array files, and feed, page and position for pages.
ARRIVAL_ORDER = (
    "record_id",
    "file_id",
    "source_file",
    "feed_id",
    "page",
    "position",
    "attempt",
)

# Request and arrival timestamps of a record. Retained in bronze and dropped in silver.
ARRIVAL_TIMES = ("fetched_at", "landed_at")

RECORD_COLUMNS = ", ".join(f"{field} STRING" for field in RECORD_FIELDS)

# Schemas of the input tables for reports and jobs, keyed by table name.
INPUT_SCHEMAS = {
    "api_pages": (
        "feed_id BIGINT, run_date DATE, attempt INT, page INT, requested_at TIMESTAMP, "
        "landed_at TIMESTAMP, elapsed_ms INT, http_status INT, body STRING"
    ),
    "bronze_files": (
        "file_id BIGINT, run_date DATE, feed_id BIGINT, written_at TIMESTAMP, content STRING"
    ),
    "raw_breweries": (
        "record_id BIGINT, run_date DATE, feed_id BIGINT, page INT, fetched_at TIMESTAMP, "
        f"landed_at TIMESTAMP, {RECORD_COLUMNS}"
    ),
    "silver_breweries": f"run_date DATE, {RECORD_COLUMNS}",
    "task_runs": (
        "feed_id BIGINT, run_date DATE, task STRING, try_number INT, status STRING, "
        "started_at TIMESTAMP, ended_at TIMESTAMP, logged_at TIMESTAMP, worker_pool STRING, "
        "rows_in BIGINT, error_text STRING"
    ),
    "layer_thresholds": "rule_id BIGINT, layer STRING, severity STRING, min_rows BIGINT",
}
