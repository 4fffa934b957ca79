"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_REQUIRED_SETTINGS = {
    # Use UTC so that a sale's date doesn't depend on the host's time zone.
    "spark.sql.session.timeZone": "UTC",
    # The default timestamp encoding has no statistics, which prevents row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, resources and credentials are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    # Capturing the Python call site of every column slows down plan construction.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the required settings, plus tuning defaults that the deployment hasn't overridden."""
    defaults = {
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # By default Spark lists files with one task per partition; one per core is faster.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset | _REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
