"""Data lake layout, with tables at ``<base>/<layer>/<dataset>/`` under any Hadoop URI."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from hoplake.schema import GOLD_ORDER, RECORD_COLUMNS
from hoplake.scratch import scratch_path
from hoplake.sources.array_files import ArrayFiles
from hoplake.sources.dated_table import DatedTable
from hoplake.sources.external_silver import ExternalSilver
from hoplake.sources.snapshot_table import SnapshotTable
from hoplake.sources.versions import WriteTracker

_LINEAGE_COLUMNS = (
    "record_id BIGINT, file_id BIGINT, source_file STRING, feed_id BIGINT, attempt INT, "
    "page INT, position INT"
)

# Bronze nests the raw record in its own field so its keys cannot collide with lineage columns.
BRONZE_ENVELOPE = f"run_date DATE, {_LINEAGE_COLUMNS}"
BRONZE_SCHEMA = f"{BRONZE_ENVELOPE}, record MAP<STRING, STRING>"
SILVER_SCHEMA = f"{BRONZE_ENVELOPE}, {RECORD_COLUMNS}, extra_fields MAP<STRING, STRING>"
GOLD_SCHEMA = (
    "run_date DATE, brewery_type STRING, state_province STRING, qtd_breweries BIGINT"
)

# Write null fields explicitly, preserve microsecond precision, and fail on a malformed line with
# an error that names the file.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


class Lake:
    """The bronze, silver and gold layers under ``base``, plus factories for job-specific tables."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._own_writes = WriteTracker()
        self.array_files = ArrayFiles(spark, self.path("bronze/breweries"))
        self.bronze = self.json_table("bronze/brewery_records", BRONZE_SCHEMA)
        self.streamed_bronze = self.json_table("bronze/streamed_records", BRONZE_SCHEMA)
        self.silver = self.table("silver/breweries", SILVER_SCHEMA, "state_province")
        self.external_silver = ExternalSilver(spark, self.silver.root)
        self.gold = replace(
            self.table("gold/brewery_summary", GOLD_SCHEMA), sort_by=GOLD_ORDER
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the full path of ``name`` within the lake."""
        return f"{self.base}/{name}"

    def layer(self, name: str) -> DatedTable:
        """Return the table for the 'bronze', 'silver' or 'gold' layer."""
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}[name]

    def labels(self, layer: str, dates: Iterable[date]) -> dict[date, str]:
        """Return a lineage label for each stored date's current version, for downstream tables."""
        versions = self.layer(layer).versions(dates)
        return {
            day: f"{layer} version {version.number}"
            for day, version in versions.items()
        }

    def expire(self, keep: int) -> list[str]:
        """Apply ``DatedTable.expire`` to every table partitioned by run date."""
        patterns = (["*"] * depth + ["_versions", "run_date=*"] for depth in (1, 2))
        logs = (
            log
            for pattern in patterns
            for log in self.bronze.files.glob(self.base, *pattern)
        )
        names = sorted(
            {log[len(self.base) + 1 :].partition("/_versions/")[0] for log in logs}
        )
        return [
            path
            for name in names
            for path in self.table(name, "run_date DATE").expire(keep)
        ]

    def table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> DatedTable:
        """Return a Parquet table partitioned by run date and, optionally, by a string column."""
        table = DatedTable(
            self.spark, self.path(name), schema, own_writes=self._own_writes
        )
        return replace(table, partition_by=partition_by)

    def json_table(self, name: str, schema: str) -> DatedTable:
        """Return a JSON Lines table partitioned by run date and written without a shuffle."""
        table = self.table(name, schema).as_partitioned()
        return replace(table, file_format="json", options=_JSON_OPTIONS)

    def snapshot_table(self, name: str, schema: str) -> SnapshotTable:
        """Return a Parquet table that is fully replaced on every write."""
        return SnapshotTable(self.spark, self.path(name), schema)
