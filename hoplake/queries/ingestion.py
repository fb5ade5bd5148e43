"""Bronze ingestion queries: pagination, validation, raw JSON storage and schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.functions.documents import parse_object_fields, string_struct_schema
from hoplake.operators import array_files, paging, validation
from hoplake.operators.silver import preview_records
from hoplake.plans import bronze
from hoplake.schema import DELIVERY_KEY, FETCH_KEY, PAGE_KEY, RECORD_FIELDS
from hoplake.scratch import materialize
from hoplake.sources.lake import BRONZE_ENVELOPE, Lake
from hoplake.sources.tables import read_documents, read_table


def extract_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's latest fully valid fetch to bronze and return the status of every fetch."""
    lake = Lake.scratch(spark)
    bronze.extract(lake, read_documents(spark, data_dir, "api_pages"))
    fetches = bronze.fetch_validation_table(lake).read()
    return fetches.select(
        *FETCH_KEY, "status", "n_records", "first_bad_record", "stored"
    )


def paged_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each fetch's pages into numbered records, stopping at the first empty page."""
    responses = read_documents(spark, data_dir, "api_pages")
    return paging.extract_page_listings(responses, paging.build_page_index(responses))


def page_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response is a JSON array of objects and report the reason if it is not."""
    pages = paging.summarize_pages(read_documents(spark, data_dir, "api_pages"))
    first_bad_position = F.col("first_non_object").alias("first_bad_position")
    return pages.select(*PAGE_KEY, "verdict", "n_elements", first_bad_position)


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records to bronze, quarantine the rest and return the quarantined records."""
    lake = Lake.scratch(spark)
    bronze.store_or_quarantine(lake, read_table(spark, data_dir, "raw_breweries"))
    quarantine = bronze.quarantine_table(lake).read()
    return quarantine.select(
        "record_id", *DELIVERY_KEY, "record_no", "id", "missing_fields"
    )


def first_invalid_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each feed's daily delivery and report its first invalid record."""
    return validation.assess_deliveries(read_table(spark, data_dir, "raw_breweries"))


def bronze_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write decoded records as JSON Lines and read them back. The round trip is lossless."""
    lake = Lake.scratch(spark)
    bronze.store_records(lake, read_table(spark, data_dir, "raw_breweries"))
    table = lake.bronze.with_schema(
        f"{BRONZE_ENVELOPE}, record {string_struct_schema(RECORD_FIELDS)}"
    )
    return table.read().select("record_id", "run_date", "record.*")


def bronze_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` records of each run date to preview the silver job's input."""
    return preview_records(read_table(spark, data_dir, "raw_breweries"), n)


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify empty, corrupt or superseded bronze files before the silver job reads them."""
    return array_files.audit_files(read_documents(spark, data_dir, "bronze_files"))


def bronze_to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the current JSON array files to JSON Lines, which can be read in parallel."""
    lake = Lake.scratch(spark)
    bronze.convert_array_files(lake, _read_current_files(spark, data_dir))
    json_lines = lake.bronze.with_schema(f"{BRONZE_ENVELOPE}, record STRING").read()
    return json_lines.withColumn("fields", parse_object_fields(F.col("record"))).select(
        "file_id",
        "position",
        "run_date",
        F.col("fields")["id"].alias("id"),
        F.size("fields").alias("n_keys"),
        F.col("record").alias("record_json"),
    )


def bronze_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each date's fields and their JSON types to reveal inconsistently typed fields."""
    return array_files.infer_schema(_read_current_files(spark, data_dir))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source fields that were added, dropped or changed type from one run date to the next."""
    field_types = array_files.profile_field_types(_read_current_files(spark, data_dir))
    return array_files.detect_schema_drift(materialize(field_types, "fields"))


def _read_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return array_files.get_latest_files(read_documents(spark, data_dir, "bronze_files"))
