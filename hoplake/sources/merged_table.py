"""A merge-on-read table with one row per key, which accepts batches without a full rewrite."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoplake.scratch import PARQUET_WRITE_OPTIONS
from hoplake.sources.filesystem import FileSystem, sorting_settings
from hoplake.sources.tables import create_small_df
from hoplake.sources.versions import (
    WRITE_COLUMN,
    WriteTracker,
    Part,
    Version,
    VersionLog,
)

MAX_PARTS = 6


class MergedTable:
    """A Parquet base part with one row per key, plus delta parts merged on read by ``combine``.

    ``combine`` reduces rows to one per key, and its result must not depend on how they are batched.
    Each batch after the first is written as a new part without a shuffle. Small parts are
    compacted once there are too many.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._combine = combine
        self._files = FileSystem(spark, root)
        self._log = VersionLog(self._files, f"{root}/_versions")
        self._own_writes = WriteTracker()
        self._folded: Sequence[Part] = ()

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self._read(self._log.latest().parts)

    def merge(self, rows: DataFrame) -> None:
        """Merge a batch. Readers see the previous version until the new one is committed."""
        latest = self._log.latest()
        parts = (
            *latest.parts,
            self._write(rows if latest.parts else self._combine(rows)),
        )
        if small_parts := Version(parts=parts).parts_to_fold(MAX_PARTS):
            parts = (*parts[: -len(small_parts)], self._write(self._read(small_parts)))
            # Readers may still be using this compaction's inputs, so delete the previous one's.
            for part in self._folded:
                self._own_writes.remove(self._files, f"{self.root}/{part.write}")
            self._folded = small_parts
        self._log.publish(Version(latest.number + 1, parts=parts))

    def expire(self, keep: int) -> list[str]:
        """Clean up parts unreferenced by the last ``keep`` versions. See ``DatedTable.expire``."""
        versions = self._log.expire(keep)
        referenced = {
            f"{self.root}/{part.write}"
            for version in versions
            for part in version.parts
        }
        unreferenced = (
            set(self._files.glob(self.root, f"{WRITE_COLUMN}=*")) - referenced
        )
        return sorted(
            path
            for path in unreferenced
            if not self._own_writes.remove(self._files, path)
        )

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], self.schema)
        paths = (f"{self.root}/{part.write}" for part in parts)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if len(parts) == 1 else self._combine(df)

    def _write(self, rows: DataFrame) -> Part:
        observation = Observation()
        with sorting_settings(self.spark), self._own_writes.new(
            self._files, self.root
        ) as write:
            writer = rows.observe(observation, F.count("*").alias("rows")).write
            writer.options(**PARQUET_WRITE_OPTIONS).parquet(f"{self.root}/{write}")
        return Part(write, observation.get.get("rows", 0))
