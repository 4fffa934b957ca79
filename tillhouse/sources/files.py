"""Helpers for small control files and scratch folders on any Hadoop-compatible file system."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import scoped_settings

# Shuffle files are no longer needed once the result has been written to shared storage.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the full URI, since catalogs resolve relative paths against their own warehouse."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder doesn't exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Return each entry's modification time in epoch seconds, by the file system's clock."""
    file_system, hadoop_path = _resolve(spark, folder)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in file_system.listStatus(hadoop_path)
    }


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ManagedFile:
    """A new, empty file with a unique name."""

    def __init__(self, spark: SparkSession, parent: str, suffix: str) -> None:
        self.name = f"{uuid4().hex}.{suffix}"
        self._file_system, self._location = _resolve(spark, f"{parent}/{self.name}")
        self.touch()

    def touch(self) -> None:
        self._file_system.create(self._location).close()

    def delete(self) -> None:
        self._file_system.delete(self._location, False)


class ManagedFolder:
    """A new folder with a unique name. This library deletes only these and `ManagedFile` paths."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = uuid4().hex
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)

    def delete(self) -> None:
        self._file_system.delete(self._location, True)

    def delete_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder that all executors can access and that is deleted on application exit."""
    folder = ManagedFolder(spark, _checkpoint_dir(spark))
    folder.delete_on_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed only once.

    The result survives executor loss and later changes to its sources. Unlike a checkpoint, it
    also has accurate size statistics, so Spark broadcasts it only if it really is small.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark).path
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Steps:
    """Materializes a job's intermediate results and deletes them when the `with` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def __enter__(self) -> "Steps":
        self._folder = create_scratch_folder(self._spark)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.delete()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is only read inside the `with` block."""
        path = f"{self._folder.path}/{uuid4().hex}"
        with scoped_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that stays readable after the `with` block exits."""
        with scoped_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return materialize(df)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
