"""A table that is fully replaced on each write, while readers always see a complete snapshot."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.sources.filesystem import FileSystem
from hoplake.sources.tables import create_small_df

_VERSION_PREFIX = "version="


class SnapshotTable:
    """Parquet snapshots in ``<root>/version=<n>/``, where the latest completed version is current.

    A write never modifies the version it reads from, so that version survives an interrupted job.
    Each instance retains the last two versions it wrote and never deletes those of other writers.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._files = FileSystem(spark, root)
        self._written: list[str] = []

    def read(self) -> DataFrame:
        """Read the latest completed version, or return an empty DataFrame if there is none."""
        for directory in map(self._folder, reversed(self._versions())):
            if self._files.is_finished(directory):
                return self.spark.read.schema(self.schema).parquet(directory)
        return create_small_df(self.spark, [], self.schema)

    def write(self, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        directory = self._folder(max(self._versions(), default=0) + 1)
        df.write.parquet(directory)
        if not self._files.is_finished(directory):
            self._files.mark_finished(directory)
        self._written.append(directory)
        if len(self._written) > 2:
            self._files.remove(self._written.pop(0))

    def _folder(self, version: int) -> str:
        return f"{self.root}/{_VERSION_PREFIX}{version}"

    def _versions(self) -> list[int]:
        names = (
            n for n in self._files.children(self.root) if n.startswith(_VERSION_PREFIX)
        )
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)
