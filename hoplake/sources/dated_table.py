"""A versioned table partitioned by run date, with atomic commits per date."""

import dataclasses
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoplake.errors import LakeError
from hoplake.operators.key_filter import build_key_filter, split_possible_matches
from hoplake.operators.skew import null_safe_join
from hoplake.scratch import PARQUET_WRITE_OPTIONS, workspace
from hoplake.sources import subfolders
from hoplake.sources.filesystem import (
    FileSystem,
    file_listing_settings,
    partitioned_write_settings,
    sorting_settings,
)
from hoplake.sources.tables import create_small_df
from hoplake.sources.versions import (
    WRITE_COLUMN,
    WriteTracker,
    Part,
    Version,
    VersionLog,
)

# Metrics for each written date: the "rows" total, plus any counts requested by the caller.
DateCounts = dict[date, dict[str, int]]
DateParts = Mapping[date, Sequence[Part]]
# Partition values that select a subset of each date's subpartitions.
DatePartitions = Mapping[date, set[str | None]]

# Maximum number of parts (appends and updates) per date before the newest are compacted.
MAX_PARTS = 6
# Internal column names that a table schema must not use.
RESERVED_COLUMNS = (WRITE_COLUMN, subfolders.FULL_VALUE_COLUMN)

_DATE_PREFIX = "run_date="
# Sentinel for a completed ``<root>/run_date=<date>`` directory written by a plain Spark job.
_UNVERSIONED_PART = Part(write="", rows=2**62)
# A frequent-items sketch is exact as long as it has a slot per item. This covers 270 years.
_DATE_SLOTS = 100_000
# Gzip files are not splittable, so cap the records per file to keep reads parallel.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "200000"}


@dataclasses.dataclass(frozen=True)
class DatedTable:
    """A table stored in ``<root>/write=<id>/run_date=<date>/``, with version logs in ``_versions``.

    A job writes any number of dates to a new directory, then commits one manifest per date.
    Different dates can be written concurrently. A date with no versions falls back to the
    unversioned directory ``<root>/run_date=<date>/``, provided it has a success marker.
    """

    spark: SparkSession
    root: str
    schema: str | StructType
    file_format: str = "parquet"
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = True
    options: Mapping[str, str] = dataclasses.field(default_factory=dict)
    own_writes: WriteTracker = dataclasses.field(default_factory=WriteTracker)
    source_of: Callable[[date], str | None] | None = None

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    @cached_property
    def columns(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def log(self, run_date: date) -> VersionLog:
        return VersionLog(self.files, f"{self.root}/_versions/{_DATE_PREFIX}{run_date}")

    def version(self, run_date: date) -> Version:
        """Return the latest version of a date. It has no parts if the date is not stored."""
        latest = self.log(run_date).latest()
        if not latest.number and self.files.is_finished(
            self._folder(run_date, _UNVERSIONED_PART.write)
        ):
            return Version(parts=(_UNVERSIONED_PART,))
        return latest

    def versions(self, candidates: Iterable[date] | None = None) -> dict[date, Version]:
        """Return each stored date's latest version in date order, limited to any ``candidates``."""
        latest = {day: self.version(day) for day in self._candidates(candidates)}
        return {day: version for day, version in latest.items() if version.parts}

    def dates(self, candidates: Iterable[date] | None = None) -> list[date]:
        """Return the stored dates in order, optionally limited to ``candidates``."""
        return list(self.versions(candidates))

    def folder(self, run_date: date) -> str:
        """Return the directory of the most recent write for a stored date."""
        return self._folder(run_date, self.version(run_date).parts[-1].write)

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read all stored dates, or only ``dates``, without listing any other directories.

        The explicit schema prevents a partition value such as '01' from being inferred as a number.
        """
        return self._read(
            {day: version.parts for day, version in self.versions(dates).items()}
        )

    def read_last_write(self, dates: Iterable[date]) -> DataFrame:
        """Read the rows added by the most recent write to each of ``dates``."""
        return self._read(
            {day: latest.parts[-1:] for day, latest in self.versions(dates).items()}
        )

    def read_versions(self, version_numbers: Mapping[date, int]) -> DataFrame:
        """Read each date as of the given version number, which must not have expired."""
        parts = {}
        for day, number in version_numbers.items():
            readable = {version.number: version for version in self.log(day).readable()}
            if number not in readable:
                raise LakeError(
                    f"Version {number} of {day} in {self.root} is expired or unknown."
                )
            parts[day] = readable[number].parts
        return self._read(parts)

    def with_schema(self, schema: str | StructType) -> "DatedTable":
        """Return a copy of this table that reads with a different schema."""
        return dataclasses.replace(self, schema=schema)

    def stored_schema(self, dates: Iterable[date]) -> StructType:
        """Return the merged schema of the Parquet files for ``dates``, plus partition columns."""
        versions = self.versions(dates).items()
        paths = [
            p for day, v in versions for part in v.parts for p in self._paths(day, part)
        ]
        df = self._scan(paths, None, recursiveFileLookup="true", mergeSchema="true")
        file_schema = df.drop(subfolders.FULL_VALUE_COLUMN).schema
        partition_fields = (
            self.columns[name]
            for name in self._folder_columns
            if name not in file_schema.names
        )
        return StructType([*file_schema, *partition_fields])

    def as_lines(self) -> "DatedTable":
        """Return a copy of this JSON Lines table that reads each ``line`` as raw text."""
        return dataclasses.replace(
            self, file_format="text", schema="run_date DATE, line STRING"
        )

    def as_partitioned(self) -> "DatedTable":
        """Return a copy of this table that skips the rebalance shuffle on write."""
        return dataclasses.replace(self, rebalance=False)

    def gzipped(self) -> "DatedTable":
        """Return a copy of this JSON Lines table that writes gzip. Plain files remain readable."""
        return dataclasses.replace(self, options={**self.options, **_GZIP_OPTIONS})

    def by_folder(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that a small partition goes to one task and a skewed one is split."""
        return rows.hint("rebalance", *self._folder_columns)

    def built_from(
        self, source_of: Callable[[date], str | None] | None
    ) -> "DatedTable":
        """Return a copy of this table that records each date's lineage in new versions."""
        return dataclasses.replace(self, source_of=source_of)

    def replace(self, rows: DataFrame, **counted: Column) -> DateCounts:
        """Overwrite the dates present in ``rows``, which may safely be read from this table.

        Return the number of rows written per date, and how many match each ``counted`` condition.
        """
        table = self if self.source_of else self.built_from(lambda _: None)
        return table._commit(rows, lambda *_: (), counted=counted)

    def append(self, rows: DataFrame) -> DateCounts:
        """Append ``rows`` to their date partitions."""
        return self._commit(rows, lambda _, version: version.parts)

    def append_batch(self, rows: DataFrame, batch_id: int) -> DateCounts:
        """Append a micro-batch, setting any ``batch_id`` column. A replay overwrites the batch."""
        source = f"batch {batch_id}"
        if "batch_id" in self.columns.names:
            rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        return self.built_from(lambda _: source)._commit(
            rows,
            lambda _, version: (
                version.parts[:-1] if version.source == source else version.parts
            ),
        )

    def update(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        keys: Sequence[str],
        dates: Iterable[date],
        spared: DataFrame | None = None,
    ) -> None:
        """Commit a version of ``dates`` with ``deletes_df`` removed and ``inserts_df`` added.

        ``deletes_df`` must contain the ``keys`` and the partition column. Only its partitions are
        rewritten, and retained rows are written back without a shuffle. A second scan recovers
        the key filter's false positives.

        If ``deletes_df`` was found using ``split_possible_matches`` on the same ``keys``, pass all
        remaining possible matches as ``spared``. No other row can be a false positive, so the
        second scan is limited to the partitions where one of these matches the filter.
        """
        with workspace(self.spark):
            key_filter = build_key_filter(deletes_df, keys, self.columns)
            false_positives_df, _ = split_possible_matches(
                deletes_df.limit(0) if spared is None else spared, key_filter, keys
            )
            affected_partitions, rescan_partitions = self._subfolders_of(
                deletes_df, false_positives_df
            )
            versions = self.versions(affected_partitions)
            rewrite_parts, retained_parts = self._divide(
                {day: v.parts for day, v in versions.items()}, affected_partitions
            )
            candidates_df, unmatched_df = split_possible_matches(
                self._read(rewrite_parts), key_filter, keys
            )
            if spared is not None:
                rescan_parts, _ = self._divide(rewrite_parts, rescan_partitions)
                candidates_df, _ = split_possible_matches(
                    self._read(rescan_parts), key_filter, keys
                )
            recovered_df = null_safe_join(
                candidates_df, deletes_df.select(*keys).hint("merge"), keys, "anti"
            )
            rebalanced_df = self.by_folder(
                recovered_df.unionByName(inserts_df, allowMissingColumns=True)
            )
            self.as_partitioned()._commit(
                unmatched_df.unionByName(rebalanced_df, allowMissingColumns=True),
                lambda day, version: (
                    retained_parts[day] if day in rewrite_parts else version.parts
                ),
                also=dates,
            )

    def fold(self, dates: Iterable[date]) -> None:
        """Compact the small parts of dates that have too many, to keep reads fast.

        The last part is excluded because a replayed batch may still need to replace it.
        """
        versions = self.versions(dates)
        eligible = {
            day: Version(parts=version.parts[:-1]) for day, version in versions.items()
        }
        small_parts = {
            day: parts
            for day in eligible
            if (parts := eligible[day].parts_to_fold(MAX_PARTS))
        }
        if not small_parts:
            return
        write, counts = dataclasses.replace(self, rebalance=True)._write(
            self._read(small_parts), {}
        )
        for day, parts in small_parts.items():
            latest = versions[day]
            compacted_part = Part(write, counts[day]["rows"])
            parts = (*latest.parts[: -1 - len(parts)], compacted_part, latest.parts[-1])
            self.log(day).publish(Version(latest.number + 1, latest.source, parts))

    def withdraw(self, dates: Iterable[date]) -> None:
        """Soft-delete ``dates``. Their files are retained until the old versions expire."""
        for day, version in self.versions(dates).items():
            self.log(day).publish(Version(version.number + 1))

    def expire(self, keep: int, dates: Iterable[date] | None = None) -> list[str]:
        """Expire all but each date's last ``keep`` versions and clean up unreferenced directories.

        Directories written by this run are deleted. Those from other runs, including aborted ones,
        are returned for the storage owner to delete. Must not run concurrently with a write.
        """
        unreferenced = self.files.glob(self.root, f"{WRITE_COLUMN}=*", "_temporary")
        for day in self._candidates(dates):
            versions = self.log(day).expire(keep) or [
                Version(parts=(_UNVERSIONED_PART,))
            ]
            referenced = {
                path
                for v in versions
                for part in v.parts
                for path in self._paths(day, part)
            }
            name = f"{_DATE_PREFIX}{day}"
            versioned_dirs = self.files.glob(self.root, f"{WRITE_COLUMN}=*", name)
            for directory in (
                set(versioned_dirs + self.files.glob(self.root, name)) - referenced
            ):
                children = {
                    f"{directory}/{child}" for child in self.files.children(directory)
                }
                unreferenced += (
                    children - referenced if children & referenced else [directory]
                )
        return sorted(
            path
            for path in unreferenced
            if not self.own_writes.remove(self.files, path)
        )

    @property
    def _folder_columns(self) -> list[str]:
        return ["run_date", self.partition_by] if self.partition_by else ["run_date"]

    def _candidates(self, dates: Iterable[date] | None) -> list[date]:
        if dates is None:
            names = self.files.children(self.root) + self.files.children(
                f"{self.root}/_versions"
            )
            names = (name for name in names if name.startswith(_DATE_PREFIX))
            dates = (
                date.fromisoformat(name.removeprefix(_DATE_PREFIX)) for name in names
            )
        return sorted(set(dates))

    def _folder(self, run_date: date, write: str) -> str:
        return "/".join(filter(None, (self.root, write, f"{_DATE_PREFIX}{run_date}")))

    def _subfolders(self, run_date: date, write: str) -> list[str]:
        return [
            name
            for name in self.files.children(self._folder(run_date, write))
            if "=" in name
        ]

    def _subfolders_of(self, *dfs: DataFrame) -> list[DatePartitions]:
        """Collect the distinct partition values per date for each DataFrame in a single job."""
        partition_expr = subfolders.to_partition_value(F.col(self.partition_by))
        tagged_dfs = (
            df.select(F.lit(i), "run_date", partition_expr) for i, df in enumerate(dfs)
        )
        partitions = [{} for _ in dfs]
        for i, day, partition_value in (
            reduce(DataFrame.union, tagged_dfs).distinct().collect()
        ):
            partitions[i].setdefault(day, set()).add(partition_value)
        return partitions

    def _divide(
        self, parts: DateParts, partitions: DatePartitions
    ) -> tuple[DateParts, DateParts]:
        """Split the parts of each date in ``partitions`` into selected and remaining subpartitions.

        Parts with no subpartitions are always selected.
        """
        selected = defaultdict(list)
        remaining = defaultdict(list)
        for day, values in partitions.items():
            for part in parts.get(day, ()):
                names = part.only or self._subfolders(day, part.write)
                matched = {
                    name
                    for name in names
                    if subfolders.parse_partition_value(name) in values
                }
                if matched or not names:
                    selected[day].append(
                        dataclasses.replace(part, only=sorted(matched) or None)
                    )
                if unmatched := [name for name in names if name not in matched]:
                    remaining[day].append(
                        dataclasses.replace(part, only=unmatched) if matched else part
                    )
        return selected, remaining

    def _paths(self, run_date: date, part: Part) -> list[str]:
        directory = self._folder(run_date, part.write)
        return (
            [f"{directory}/{name}" for name in part.only] if part.only else [directory]
        )

    def _read(self, parts: DateParts) -> DataFrame:
        """Read with one scan per directory layout, as unversioned dates may lack subpartitions."""
        paths_by_layout = defaultdict(list)
        has_overflow = False
        for day, part in ((day, part) for day in parts for part in parts[day]):
            is_nested = bool(part.write or self._subfolders(day, part.write))
            paths_by_layout[bool(part.write), is_nested] += self._paths(day, part)
            if self.partition_by and not has_overflow:
                overflow_dir = subfolders.overflow_partition_name(self.partition_by)
                has_overflow = self.files.exists(
                    f"{self._folder(day, part.write)}/{overflow_dir}"
                )
        if not paths_by_layout:
            return create_small_df(self.spark, [], self.columns)
        schema = StructType([*self.columns])
        if has_overflow:
            schema.add(subfolders.FULL_VALUE_COLUMN, "string")
        scans = (
            self._scan(paths, schema, basePath=self.root).drop(WRITE_COLUMN)
            for paths in paths_by_layout.values()
        )
        df = reduce(DataFrame.unionByName, scans)
        return (
            subfolders.restore_original_values(df, self.partition_by)
            if has_overflow
            else df
        )

    def _scan(
        self, paths: list[str], schema: StructType | None, **options: str
    ) -> DataFrame:
        with file_listing_settings(self.spark, self.files):
            reader = self.spark.read.format(self.file_format).options(
                **self.options, **options
            )
            return reader.load(
                sorted(map(subfolders.literal_path, paths)), schema=schema
            )

    def _commit(
        self,
        rows: DataFrame,
        get_retained_parts: Callable[[date, Version], Sequence[Part]],
        *,
        also: Iterable[date] = (),
        counted: Mapping[str, Column] | None = None,
    ) -> DateCounts:
        """Commit ``rows`` with the retained parts, for each written date and those in ``also``."""
        write, counts = self._write(rows, counted or {})
        for day in sorted({*counts, *also}):
            latest = self.version(day)
            new_parts = [Part(write, counts[day]["rows"])] if day in counts else []
            source = self.source_of(day) if self.source_of else latest.source
            self.log(day).publish(
                Version(
                    latest.number + 1,
                    source,
                    (*get_retained_parts(day, latest), *new_parts),
                )
            )
        return counts

    def _write(
        self, rows: DataFrame, counted: Mapping[str, Column]
    ) -> tuple[str, DateCounts]:
        if self.partition_by:
            rows = subfolders.with_partition_values(rows, self.partition_by)
        if self.sort_by:
            rows = rows.orderBy(*self._folder_columns, *self.sort_by)
        elif self.rebalance:
            rows = self.by_folder(rows)
        conditions = {"rows": F.lit(True), **counted}
        observation = Observation()
        rows = rows.observe(
            observation,
            *(_count_by_date(cond).alias(name) for name, cond in conditions.items()),
        )
        settings = (
            partitioned_write_settings(rows.sparkSession)
            if self.partition_by
            else nullcontext()
        )
        options = {
            **(PARQUET_WRITE_OPTIONS if self.file_format == "parquet" else {}),
            **self.options,
        }
        with settings, self.own_writes.new(self.files, self.root) as write:
            writer = rows.write.options(**options).partitionBy(self._folder_columns)
            with sorting_settings(rows.sparkSession):
                writer.save(f"{self.root}/{write}", self.file_format)
        counts = _parse_observed_counts(observation.get)
        if not counts:
            self.own_writes.remove(self.files, f"{self.root}/{write}")
        return write, counts


def _count_by_date(condition: Column) -> Column:
    """Count matching rows per run date in one aggregate, as observed metrics cannot be grouped."""
    slots = F.lit(_DATE_SLOTS)
    return F.call_function(
        "approx_top_k", F.when(condition, F.col("run_date")), slots, slots
    )


def _parse_observed_counts(metrics: Mapping[str, list]) -> DateCounts:
    counts_by_metric = {name: dict(pairs) for name, pairs in metrics.items()}
    return {
        run_date: {
            name: counts.get(run_date, 0) for name, counts in counts_by_metric.items()
        }
        for run_date in sorted(counts_by_metric.get("rows", ()))
    }
