"""Data retention jobs: partition archival, named loads and rollbacks, and customer erasure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull

from tillhouse import mart_upkeep, retention, schemas
from tillhouse.functions.times import Period
from tillhouse.operators.marts import sale_date
from tillhouse.operators.messages import decode_for_table
from tillhouse.schemas import TableSpec
from tillhouse.workspace import SALES_MARTS, Source, open_workspace

_DEFAULT_TABLE = schemas.TILL_TRANSACTIONS.qualified_name


def archive_raw_days(
    spark: SparkSession, source: Source, *, keep_from: date, table: str = _DEFAULT_TABLE
) -> DataFrame:
    """Move raw partitions before `keep_from` to the archive. The daily mart retains their history.

    Returns the resulting raw and archived row counts per store and day.
    """
    workspace = open_workspace(spark, source)
    raw_spec, _ = _resolve_raw_and_mart_specs(table)
    raw_table = workspace.loaded_table(raw_spec)
    archive = workspace.lake.table(schemas.ARCHIVES[raw_spec])
    retention.archive_days(raw_table, archive, keep_from)
    is_archived = isnotnull("archive_run")
    return (
        archive.read()
        .unionByName(raw_table.read(), allowMissingColumns=True)
        .groupBy("store_id", sale_date())
        .agg(
            count_if(~is_archived).alias("raw_rows"),
            count_if(is_archived).alias("archived_rows"),
        )
    )


def load_messages(
    spark: SparkSession,
    source: Source,
    *,
    name: str,
    start: date | None = None,
    end: date | None = None,
    table: str = _DEFAULT_TABLE,
) -> DataFrame:
    """Append messages that arrived within a date range to their raw table as a named load.

    Use this to backfill dates that ingestion missed. Returns the table's columns and row count.
    """
    workspace = open_workspace(spark, source)
    raw_spec, _ = _resolve_raw_and_mart_specs(table)
    (topic,) = (topic for topic, spec in schemas.RAW_TABLES.items() if spec is raw_spec)
    raw_table = workspace.loaded_table(raw_spec)
    messages = workspace.messages(topic).filter(
        Period(start, end).covers("broker_time")
    )
    decoded_df = decode_for_table(
        messages, schemas.TOPIC_SCHEMAS[topic], raw_table.columns()
    )
    retention.append_load(raw_table, decoded_df, name)
    return raw_table.describe()


def undo_load(
    spark: SparkSession, source: Source, *, name: str, table: str = _DEFAULT_TABLE
) -> DataFrame:
    """Roll back a named load from its raw table and refresh the affected mart partitions.

    Identical rows from other writes are preserved. Returns removed row counts per store and day.
    """
    workspace = open_workspace(spark, source)
    raw_spec, mart_spec = _resolve_raw_and_mart_specs(table)
    removed_df = retention.remove_load(workspace.loaded_table(raw_spec), name)
    if workspace.lake.has(archive_spec := schemas.ARCHIVES[raw_spec]):
        removed_df = removed_df.union(
            retention.remove_load(workspace.lake.table(archive_spec), name)
        )
    mart_upkeep.refresh(workspace, mart_spec)
    return removed_df.groupBy("store_id", "sale_date").agg(
        F.sum("removed_rows").alias("removed_rows")
    )


def erase_card(spark: SparkSession, source: Source, *, card: str) -> DataFrame:
    """Erase a loyalty card ID from all tables, rewriting only the partitions that contain it.

    Returns the matched and remaining row counts per table and day.
    """
    workspace = open_workspace(spark, source)
    workspace.loaded_table(schemas.POS_TRANSACTIONS)
    return retention.erase_card(workspace.lake, card)


def _resolve_raw_and_mart_specs(table: str) -> tuple[TableSpec, TableSpec]:
    specs_by_name = {
        raw.qualified_name: (raw, mart) for mart, (raw, _) in SALES_MARTS.items()
    }
    if table not in specs_by_name:
        raise ValueError(
            f"{table!r} is none of the raw sales tables: {', '.join(specs_by_name)}"
        )
    return specs_by_name[table]
