"""Bronze array files: one multi-line JSON array per file and one directory per run date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.operators.skew import lookup_join
from hoplake.schema import DELIVERY_KEY
from hoplake.sources.dated_table import DatedTable
from hoplake.sources.filesystem import file_listing_settings
from hoplake.sources.tables import create_small_df

_SCHEMA = (
    "run_date DATE, file_id BIGINT, feed_id BIGINT, source_file STRING, content STRING"
)
_DATE_FOLDER_PATTERN = r".*/(?:run_date=)?(\d{4}-\d{2}-\d{2})/"
_FILE_PER_ROW_OPTIONS = {"wholetext": "true", "maxRecordsPerFile": "1", "lineSep": "\n"}


class ArrayFiles:
    """JSON array files written to ``<root>/<date>/`` by an extractor or added through ``add``.

    An extractor replaces a file by overwriting it. Added files are append-only, and a catalog
    tracks the latest for each feed. Array files are not splittable, so each is read by a single
    task; use the JSON Lines bronze table for large sources.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._texts = DatedTable(
            spark,
            f"{root}/added",
            "run_date DATE, content STRING",
            file_format="text",
            rebalance=False,
            options=_FILE_PER_ROW_OPTIONS,
        )
        self._catalog = DatedTable(
            spark,
            f"{root}/catalog",
            "run_date DATE, file_id BIGINT, feed_id BIGINT, name STRING",
        )

    def dates(self, candidates: Iterable[date]) -> list[date]:
        """Return the dates in ``candidates`` that have files."""
        return [
            day
            for day in candidates
            if self._folders([day]) or self._catalog.dates([day])
        ]

    def read(self, dates: Iterable[date]) -> DataFrame:
        """Return one row per current file for ``dates``, with its ``source_file`` and ``content``.

        Spark's multi-line JSON reader is not used because it does not expose array positions,
        treats a top-level object as an array, and fails all dates if one file is malformed.
        """
        dates = list(dates)
        files = create_small_df(self.spark, [], _SCHEMA)
        if folders := self._folders(dates):
            files = files.unionByName(
                self._read_delivered(folders), allowMissingColumns=True
            )
        if catalog_dates := self._catalog.dates(dates):
            files = files.unionByName(self._read_added(catalog_dates))
        return files

    def add(self, files: DataFrame) -> None:
        """Write each row's ``content`` as a file. The highest ``file_id`` per feed and date is current.

        Spark generates the file names, so files are joined to their ids by content hash. The
        content itself is never shuffled.
        """
        dates = self._texts.append(files.select("run_date", "content"))
        written_files = self._texts.read_last_write(dates).select(
            "run_date",
            F.sha2("content", 256).alias("digest"),
            _file_name().alias("name"),
        )
        file_names = written_files.groupBy("run_date", "digest").agg(
            F.min("name").alias("name")
        )
        digest = F.sha2(
            F.concat("content", F.lit(_FILE_PER_ROW_OPTIONS["lineSep"])), 256
        ).alias("digest")
        file_ids = files.select(*DELIVERY_KEY, "file_id", digest)
        self._catalog.append(
            file_ids.join(file_names.hint("merge"), ["run_date", "digest"]).drop(
                "digest"
            )
        )

    def _read_delivered(self, folders: list[str]) -> DataFrame:
        with file_listing_settings(self.spark, self._texts.files):
            contents = self.spark.read.text(
                folders, wholetext=True, recursiveFileLookup=True
            )
        path = F.col("_metadata.file_path")
        return contents.select(
            F.regexp_extract(path, _DATE_FOLDER_PATTERN, 1)
            .cast("date")
            .alias("run_date"),
            path.alias("source_file"),
            F.col("value").alias("content"),
        )

    def _read_added(self, dates: list[date]) -> DataFrame:
        deliveries = self._catalog.read(dates).groupBy(*DELIVERY_KEY)
        latest_files = deliveries.agg(
            F.max("file_id").alias("file_id"), F.max_by("name", "file_id").alias("name")
        )
        contents = self._texts.read(dates).withColumns(
            {"source_file": F.input_file_name(), "name": _file_name()}
        )
        return lookup_join(
            contents, latest_files, ["run_date", "name"], spread_by="name"
        ).drop("name")

    def _folders(self, dates: Iterable[date]) -> list[str]:
        paths = (
            f"{self.root}/{prefix}{day}"
            for day in dates
            for prefix in ("", "run_date=")
        )
        return [folder for folder in paths if self._texts.files.exists(folder)]


def _file_name() -> Column:
    return F.substring_index(F.input_file_name(), "/", -1)
