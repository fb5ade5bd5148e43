"""Spark session settings. Library functions use the caller's session and never stop it."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default of 4,096 rows does not fit in memory when each row is a whole JSON file.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # A micro-batch or search iteration reuses more generated classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# S3A options for a self-hosted, S3-compatible store: path-style access, 10 MiB upload parts,
# bulk deletes, and a committer that does not rename task output.
OBJECT_STORE_SETTINGS = {
    "spark.hadoop.fs.s3a.path.style.access": "true",
    "spark.hadoop.fs.s3a.fast.upload": "true",
    "spark.hadoop.fs.s3a.multiobjectdelete.enable": "true",
    "spark.hadoop.fs.s3a.multipart.size": "10485760",
    "spark.hadoop.fs.s3a.committer.name": "directory",
    "spark.hadoop.fs.s3a.committer.magic.enabled": "false",
}


def session_settings(object_store_endpoint: str | None = None) -> dict[str, str]:
    """Return the Spark settings for jobs, plus S3A settings if an object store endpoint is given.

    Credentials are not included: S3A resolves them through its own credential providers, such as
    the ``AWS_ACCESS_KEY_ID`` and ``AWS_SECRET_ACCESS_KEY`` environment variables.
    """
    if object_store_endpoint is None:
        return dict(SESSION_SETTINGS)
    endpoint_setting = {"spark.hadoop.fs.s3a.endpoint": object_store_endpoint}
    return SESSION_SETTINGS | OBJECT_STORE_SETTINGS | endpoint_setting


def build_session(
    app_name: str, object_store_endpoint: str | None = None
) -> SparkSession:
    """Get or create a session for the CLI. Master and resources are left to ``spark-submit``."""
    settings = session_settings(object_store_endpoint)
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
