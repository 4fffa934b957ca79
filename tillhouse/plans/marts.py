"""Idempotent jobs that build and refresh the data marts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.functions.times import ALL_DAYS
from tillhouse.mart_upkeep import is_stale, rebuild, refresh
from tillhouse.operators import dashboard, marts
from tillhouse.schemas import DAILY_SALES_SUMMARY, DAILY_TILL_SALES
from tillhouse.sources.files import materialize
from tillhouse.sources.tables import Batch
from tillhouse.streaming.increments import upsert
from tillhouse.workspace import SALES_MARTS, Source, Workspace, open_workspace


def build_daily_sales_mart(spark: SparkSession, source: Source) -> DataFrame:
    """Fully rebuild the daily mart for legacy tills, with units and sales per store and product."""
    return marts.money_as_double(
        rebuild(open_workspace(spark, source), DAILY_TILL_SALES).read()
    )


def build_wide_sales_mart(spark: SparkSession, source: Source) -> DataFrame:
    """Fully rebuild the daily POS mart, with product attributes and counts."""
    return rebuild(open_workspace(spark, source), DAILY_SALES_SUMMARY).read()


def audit_sales_mart(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the POS mart's daily totals against the raw table to detect stale partitions."""
    workspace = open_workspace(spark, source)
    mart_df = workspace.read(DAILY_SALES_SUMMARY)
    with workspace.history(schemas.POS_TRANSACTIONS) as pos_history:
        return materialize(
            marts.reconcile_daily_totals(pos_history.read(ALL_DAYS), mart_df)
        )


def unified_daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the combined POS and till daily mart, normalizing store IDs and spellings."""
    workspace = open_workspace(spark, source)
    with (
        workspace.history(schemas.POS_TRANSACTIONS) as pos_history,
        workspace.history(schemas.TILL_TRANSACTIONS) as till_history,
    ):
        sales_df = marts.unified_daily_sales(
            pos_history.read(ALL_DAYS), till_history.read(ALL_DAYS)
        )
        return workspace.replace(schemas.UNIFIED_DAILY_SALES, sales_df)


def nightly_topic_to_report(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest new till messages, rebuild the daily mart and report revenue by store.

    No date parameter is needed: the full rebuild assigns late messages to their event date.
    """
    workspace = open_workspace(spark, source)
    _bootstrap_mart(workspace, DAILY_TILL_SALES)
    workspace.ingest(schemas.TILL_TOPIC, once=True)
    return dashboard.revenue_by_store(rebuild(workspace, DAILY_TILL_SALES).read())


def incremental_mart_refresh(
    spark: SparkSession, source: Source, *, land: bool = True
) -> DataFrame:
    """Recompute only the POS mart partitions whose raw rows changed since the last refresh.

    New messages are ingested first. Set `land=False` to skip this when a separate ingestion job is
    running. Returns the mart with a `refreshed` flag on the dates recomputed by this run.
    """
    workspace = open_workspace(spark, source)
    if land:
        _bootstrap_mart(workspace, DAILY_SALES_SUMMARY)
        workspace.ingest(schemas.POS_TOPIC, once=True)
    else:
        workspace.loaded_table(schemas.POS_TRANSACTIONS)
    refreshed = refresh(workspace, DAILY_SALES_SUMMARY)
    return workspace.stored(DAILY_SALES_SUMMARY).withColumn(
        "refreshed", refreshed.covers("sale_date")
    )


def stream_daily_mart_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest till messages and upsert each micro-batch into the daily mart for intraday updates.

    Run this instead of `ingest_till_stream`, as it performs the same ingestion. Dates that another
    job has corrected in the raw table are re-aggregated.
    """
    workspace = open_workspace(spark, source)
    raw_table = workspace.landing_table(schemas.TILL_TRANSACTIONS)
    mart = workspace.lake.table(DAILY_TILL_SALES)

    def refresh_if_stale() -> None:
        if is_stale(mart, raw_table):
            refresh(workspace, DAILY_TILL_SALES)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert(mart, marts.daily_sales(batch_df), batch)
        refresh_if_stale()

    refresh_if_stale()
    workspace.ingest(schemas.TILL_TOPIC, then=upsert_batch)
    return marts.money_as_double(workspace.stored(DAILY_TILL_SALES))


def _bootstrap_mart(workspace: Workspace, spec: schemas.TableSpec) -> None:
    """On the first run, create the raw table and build the mart from its initial rows."""
    raw_spec, _ = SALES_MARTS[spec]
    workspace.landing_table(raw_spec)
    if not workspace.lake.has(spec):
        rebuild(workspace, spec)
