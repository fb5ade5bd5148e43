"""File system operations not provided by Spark's readers and writers, for any Hadoop URI."""

from contextlib import AbstractContextManager, closing
from functools import cached_property

from py4j.java_gateway import get_java_class
from pyspark.sql import SparkSession

from hoplake.session import temporary_settings

SUCCESS_MARKER = "_SUCCESS"


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    @cached_property
    def is_local(self) -> bool:
        return self._hadoop.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        paths = self._paths_of(self._hadoop.listStatus(self._path(directory)))
        return sorted(path.rpartition("/")[2] for path in paths)

    def glob(self, directory: str, *patterns: str) -> list[str]:
        """Return the paths under ``directory`` that match ``patterns``, one pattern per level."""
        matches = self._paths_of(
            self._hadoop.globStatus(self._path("/".join((directory, *patterns))))
        )
        return [
            "/".join((directory, *path.split("/")[-len(patterns) :]))
            for path in matches
        ]

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        with closing(self._plain.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        """Write a small file in place. The write is atomic on object stores."""
        with closing(self._plain.create(self._path(path), overwrite)) as stream:
            stream.write(bytearray(text.encode()))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        destination = self._path(target)
        self._hadoop.mkdirs(destination.getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), destination
        ):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory, which the caller must have created during this run."""
        self._hadoop.delete(self._path(directory), True)

    def mark_finished(self, directory: str) -> None:
        self._hadoop.create(self._path(f"{directory}/{SUCCESS_MARKER}")).close()

    def is_finished(self, directory: str) -> bool:
        return self.exists(f"{directory}/{SUCCESS_MARKER}")

    @cached_property
    def _plain(self):
        """The raw file system, which bypasses the checksum files Hadoop keeps on local disks."""
        checksum_fs_class = getattr(
            self._jvm, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        has_checksums = get_java_class(checksum_fs_class).isInstance(self._hadoop)
        return self._hadoop.getRawFileSystem() if has_checksums else self._hadoop

    def _paths_of(self, statuses) -> list[str]:
        """Convert file statuses to paths in bulk, avoiding a JVM round trip per entry."""
        if not statuses:
            return []
        return self._as_sequence(self._to_paths(statuses)).mkString("\0").split("\0")

    @cached_property
    def _to_paths(self):
        return getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths

    @cached_property
    def _as_sequence(self):
        return getattr(self._jvm, "scala.Predef").genericWrapArray


def partitioned_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Limit AQE coalescing to use all cores, since opening files dominates a partitioned write."""
    conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
    return temporary_settings(spark, conf)


def sorting_settings(spark: SparkSession) -> AbstractContextManager:
    """Use smaller input splits, since sorting a normal split of compressed records would spill."""
    conf = {
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.files.openCostInBytes": "1m",
    }
    return temporary_settings(spark, conf)


def file_listing_settings(
    spark: SparkSession, fs: FileSystem
) -> AbstractContextManager:
    """List local directories on the driver, which is faster than launching a listing job."""
    conf = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}
    return temporary_settings(spark, conf if fs.is_local else {})
