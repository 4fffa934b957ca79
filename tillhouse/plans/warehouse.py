"""Warehouse initialization, catalog registration and ad hoc SQL."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, isnotnull, lit, to_date

from tillhouse import mart_upkeep, schemas
from tillhouse.adhoc import run_sql
from tillhouse.functions.times import Period
from tillhouse.operators.messages import decode
from tillhouse.sources import releases
from tillhouse.sources.tables import Table
from tillhouse.workspace import Source, open_workspace

CORE_TABLES = (schemas.POS_TRANSACTIONS, schemas.DAILY_SALES_SUMMARY)

PAYMENT_MIX_SQL = """
WITH methods AS (
    SELECT store_id, payment_method, count(*) AS transaction_count,
           double(sum(try_cast(total_amount AS DECIMAL(18, 2)))) AS total_sales
    FROM pos_transactions
    WHERE date(event_time) BETWEEN :start_date AND :end_date AND store_id IS NOT NULL
    GROUP BY store_id, payment_method
), stores AS (
    SELECT store_id, double(sum(CAST(total_sales AS DECIMAL(38, 2)))) AS store_sales
    FROM daily_sales_summary
    WHERE sale_date BETWEEN :start_date AND :end_date
    GROUP BY store_id
)
SELECT *, try_divide(total_sales, store_sales) AS sales_share
FROM methods LEFT JOIN stores USING (store_id)
"""


def init_lakehouse_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Create the raw transaction table and its mart if they do not exist, and list their columns.

    Existing rows are preserved, so this is safe to run on every deployment.
    """
    workspace = open_workspace(spark, source)

    def create_tables() -> list[Table]:
        return [workspace.lake.table(spec) for spec in CORE_TABLES]

    # Creation is repeated after loading so that every run shows existing rows are preserved.
    create_tables()
    workspace.landing_table(schemas.POS_TRANSACTIONS)
    return reduce(DataFrame.union, (table.describe() for table in create_tables()))


def table_load_check(
    spark: SparkSession, source: Source, *, loads: int = 2
) -> DataFrame:
    """Smoke test the warehouse: create a table, append to it and look it up in the catalog.

    Each load appends all inventory messages with a load timestamp, showing that a later writer
    preserves the rows of an earlier one.
    """
    workspace = open_workspace(spark, source)
    messages = workspace.messages(schemas.INVENTORY_TOPIC)
    df = decode(messages, schemas.STOCK_SCHEMA, keep=["msg_offset"]).select(
        col("msg_offset").alias("id"),
        col("product").alias("name"),
        current_timestamp().alias("ts"),
    )
    for _ in range(loads):
        workspace.lake.table(schemas.LOAD_CHECK).append(df)
    table = workspace.lake.table(schemas.LOAD_CHECK)
    return table.preview(order_by="id").select(
        "id",
        "name",
        isnotnull("ts").alias("has_ts"),
        lit(table.read().count()).cast("bigint").alias("table_rows"),
        lit(",".join(workspace.lake.list_tables(table.spec.namespace))).alias(
            "listed_tables"
        ),
        lit(table.location()).alias("table_location"),
    )


def register_in_external_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Expose the raw transactions and their mart to external tools, which may query at any time.

    Iceberg tables commit atomically and are shared directly. For Parquet tables, changed partitions
    are published to views in the `shared` namespace, which switch to the new release together.
    Returns the externally visible row counts per table and day.
    """
    workspace = open_workspace(spark, source)
    lake, (raw_spec, mart_spec) = workspace.lake, CORE_TABLES
    raw_table = workspace.loaded_table(raw_spec)
    if lake.table_format == "iceberg":
        mart_upkeep.refresh(workspace, mart_spec)
        namespaces = {spec: spec.namespace for spec in CORE_TABLES}
    else:
        with raw_table.committed() as snapshot:
            releases.publish(lake, snapshot)
        namespaces = dict.fromkeys(CORE_TABLES, releases.SHARED_NAMESPACE)

    row_count_dfs = (
        spark.table(f"{lake.namespace(namespace)}.{spec.name}")
        .groupBy(
            lit(f"{namespace}.{spec.name}").alias("table_name"),
            to_date(spec.day_column).alias("partition_date"),
        )
        .agg(count("*").alias("row_count"))
        for spec, namespace in namespaces.items()
    )
    return reduce(DataFrame.union, row_count_dfs)


def adhoc_sql(
    spark: SparkSession,
    source: Source,
    *,
    text: str,
    param: Mapping[str, object] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query against the warehouse tables, binding `:name` parameters.

    Reference tables as `raw.pos_transactions` or `pos_transactions`, regardless of the namespace
    prefix. `current_date` resolves to the reporting date. Date partitions are pruned using the
    query's predicates and further restricted by `start` and `end`, if set.
    """
    return run_sql(
        spark, open_workspace(spark, source), text, param, Period(start, end)
    )


def adhoc_sql_payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each payment method's share of month-to-date sales per store using SQL."""
    workspace = open_workspace(spark, source)
    period = Period.month_to(workspace.as_of)
    params = {"start_date": period.first, "end_date": period.last}
    return adhoc_sql(
        spark,
        workspace,
        text=PAYMENT_MIX_SQL,
        param=params,
        start=period.first,
        end=period.last,
    )
