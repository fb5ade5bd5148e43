"""Reader for silver data written by an external job to ``<root>/<date>/`` directories."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.sources.filesystem import FileSystem
from hoplake.sources.tables import create_small_df

_GOLD_INPUT_COLUMNS = ("id", "brewery_type", "state_province")
_SCHEMA = ", ".join(
    ["run_date DATE", *(f"{name} STRING" for name in _GOLD_INPUT_COLUMNS)]
)


@dataclass(frozen=True)
class ExternalSilver:
    """Parquet data, optionally partitioned by location, whose column types may vary by date."""

    spark: SparkSession
    root: str

    def dates(self, candidates: Iterable[date]) -> list[date]:
        """Return the candidate dates whose directory has a success marker, in order."""
        fs = FileSystem(self.spark, self.root)
        return sorted(day for day in candidates if fs.is_finished(f"{self.root}/{day}"))

    def read(self, run_date: date) -> DataFrame:
        """Read the columns required by the gold layer for one date, cast to strings."""
        directory = f"{self.root}/{run_date}"
        if not FileSystem(self.spark, directory).glob(directory, "[^_.]*"):
            return create_small_df(self.spark, [], _SCHEMA)
        schema = self.spark.read.parquet(directory, recursiveFileLookup=True).schema
        if "state_province" not in schema.names:
            schema = schema.add("state_province", "string")
        df = self.spark.read.schema(schema).parquet(directory)
        string_columns = (F.col(name).cast("string") for name in _GOLD_INPUT_COLUMNS)
        return df.select(F.lit(run_date).alias("run_date"), *string_columns)
