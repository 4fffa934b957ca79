"""Namespace and table management for a single catalog and warehouse."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillhouse.schemas import TableSpec
from tillhouse.session import prepare_session
from tillhouse.sources import files
from tillhouse.sources.iceberg import IcebergTable
from tillhouse.sources.journal import WriteAheadLog
from tillhouse.sources.locks import TableLock
from tillhouse.sources.parquet import ParquetTable
from tillhouse.sources.tables import Table

SESSION_CATALOG = "spark_catalog"
TABLE_FORMATS = ("parquet", "iceberg")


class TableNotFoundError(LookupError):
    """An input table is missing: it has never been written, or the warehouse path is wrong."""


class Lakehouse:
    """Creates and looks up tables by their spec.

    `warehouse` is any Hadoop path or URI. `prefix` is prepended to every namespace, which lets
    several environments share a catalog: with "dev_", raw tables live in `dev_raw`.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        catalog: str = SESSION_CATALOG,
        table_format: str = "parquet",
        prefix: str = "",
    ) -> None:
        if table_format not in TABLE_FORMATS:
            raise ValueError(
                f"The table format must be one of {TABLE_FORMATS}: {table_format!r}"
            )
        if not re.fullmatch(r"\w+", catalog + prefix):
            raise ValueError(
                "Catalog and prefix may hold only letters, digits and underscores."
            )
        prepare_session(spark)
        self.spark = spark
        self.warehouse = files.qualify_path(spark, warehouse)
        self.catalog = catalog
        self.table_format = table_format
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in shared scratch storage, deleted on application exit."""
        folder = files.create_scratch_folder(spark)
        return cls(spark, folder.path, prefix=f"scratch_{folder.name}_")

    def namespace(self, name: str) -> str:
        """Return a namespace's fully qualified name."""
        return f"{self.catalog}.{self.prefix}{name}"

    def namespace_path(self, name: str) -> str:
        return f"{self.warehouse}/{self.prefix}{name}"

    def create_namespace(self, name: str) -> None:
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(name)}"
        if self.table_format == "iceberg":
            self.spark.sql(statement)
        else:
            self.spark.sql(
                f"{statement} LOCATION :path", args={"path": self.namespace_path(name)}
            )

    def table(self, spec: TableSpec) -> Table:
        """Return a table for writing, creating it and its namespace if they don't exist."""
        table = self._handle(spec)
        self.create_namespace(spec.namespace)
        table.create()
        return table

    def has(self, spec: TableSpec) -> bool:
        return self._handle(spec).exists()

    def existing_table(self, spec: TableSpec) -> Table:
        """Return a table for reading, or raise `TableNotFoundError` if it doesn't exist."""
        if not self.has(spec):
            raise TableNotFoundError(
                f"{self.warehouse} has no table {self.prefix}{spec.qualified_name}."
            )
        return self.table(spec)

    def list_tables(self, namespace: str) -> list[str]:
        """Return the sorted names of a namespace's permanent tables."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.namespace(namespace)}")
        return sorted(
            row.tableName for row in tables_df.filter(~col("isTemporary")).collect()
        )

    def topic_path(self, topic: str) -> str:
        return f"{self.warehouse}/topics/{topic}"

    def checkpoint_path(self, stream: str) -> str:
        return f"{self.warehouse}/checkpoints/{self.prefix}{stream}"

    def _handle(self, spec: TableSpec) -> Table:
        name = f"{self.namespace(spec.namespace)}.{spec.name}"
        folder = f"{self.prefix}{spec.namespace}/{spec.name}"
        journal = WriteAheadLog(self.spark, f"{self.warehouse}/journals/{folder}")
        lock = TableLock(self.spark, f"{journal.folder}/leases", name)
        if self.table_format == "iceberg":
            return IcebergTable(self.spark, spec, name, lock)
        return ParquetTable(
            self.spark, spec, name, f"{self.warehouse}/{folder}", journal, lock
        )
