"""Customer analytics: RFM scores, cohort retention, distinct counts and segmentation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import Period
from tillhouse.models import segments
from tillhouse.operators import customers, estimates
from tillhouse.schemas import (
    CUSTOMER_SCORES,
    CUSTOMER_SKETCHES,
    POS_TRANSACTIONS,
    SEGMENT_PROFILES,
)
from tillhouse.workspace import Source, open_workspace


def customer_value_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Write recency, frequency and monetary (RFM) scores from 1 to 5 for each known customer."""
    workspace = open_workspace(spark, source)
    scores = customers.rfm_scores(workspace.read(POS_TRANSACTIONS), workspace.as_of)
    return workspace.replace(CUSTOMER_SCORES, scores)


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention rates, with customers grouped into cohorts by first-seen week."""
    workspace = open_workspace(spark, source)
    period = workspace.report_period
    return customers.cohort_retention(workspace.read(POS_TRANSACTIONS, period), period)


def approx_rolling_customers(
    spark: SparkSession, source: Source, *, since: date | None = None
) -> DataFrame:
    """Write daily customer sketches and use them to estimate rolling seven-day distinct counts.

    If `since` is set, only transactions on or after that date are read and older sketches are kept.
    """
    workspace = open_workspace(spark, source)
    sketch_table = workspace.lake.table(CUSTOMER_SKETCHES)
    sketches = estimates.daily_customer_sketches(
        workspace.read(POS_TRANSACTIONS, Period(first=since))
    )
    if since:
        sketch_table.overwrite_days(sketches)
    else:
        sketch_table.overwrite(sketches)
    return estimates.rolling_customers(sketch_table.read())


def customer_segments(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Cluster customers by product category mix and write each segment's mean profile."""
    workspace = open_workspace(spark, source)
    shares = segments.category_shares(workspace.read(POS_TRANSACTIONS))
    assignments = segments.assign_segments(shares, count)
    profiles = workspace.replace(
        SEGMENT_PROFILES, segments.segment_profiles(assignments)
    )
    return segments.distance_to_segment(assignments, profiles)
