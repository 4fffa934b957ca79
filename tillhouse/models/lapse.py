"""Churn model that predicts which customers will make no purchase in the next four weeks."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    datediff,
    isnull,
    length,
    lit,
    log1p,
    shiftright,
    to_date,
    when,
)

from tillhouse.functions.times import Period
from tillhouse.operators.customers import filter_purchases
from tillhouse.sources.files import materialize

LAPSE_DAYS = 28


def history_period(cutoff: date) -> Period:
    """Return the model's lookback period, ending at `cutoff`."""
    return Period.ending(cutoff, 2 * LAPSE_DAYS)


def lapse_scores(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Return the lapse probability of each customer active in the eight weeks up to `cutoff`.

    Trains a logistic regression on frequency and recency in the first four weeks, with lapse labels
    from the last four. Customers are then scored on their features from the last four weeks.
    """
    # Encode each customer's history as a bigint bitmask, where bit n marks a purchase on day n.
    history = history_period(cutoff)
    day = datediff(to_date("event_time"), lit(history.first))
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), day)
    customers = materialize(
        filter_purchases(transactions)
        .filter(history.covers("event_time"))
        .groupBy("customer_id")
        .agg(bit_or(day_bit).alias("days"))
    )
    prior_mask = col("days").bitwiseAND((1 << LAPSE_DAYS) - 1)
    recent_mask = shiftright("days", LAPSE_DAYS)

    examples = materialize(
        customers.filter(prior_mask != 0)
        .groupBy(
            _extract_features(prior_mask).alias("features"),
            (recent_mask == 0).cast("double").alias("label"),
        )
        .count()
        .withColumn("features", array_to_vector(col("features")))
    )
    base_columns = (
        "customer_id",
        bit_count("days").cast("bigint").alias("active_days"),
    )
    if examples.isEmpty():
        return customers.select(*base_columns, lit(0.5).alias("lapse_probability"))
    model = LogisticRegression(weightCol="count", regParam=1e-3).fit(examples)
    scored = model.transform(
        customers.withColumn(
            "features", array_to_vector(_extract_features(recent_mask))
        )
    )
    probability = vector_to_array(col("probability"))[1]
    return scored.select(*base_columns, probability.alias("lapse_probability"))


def with_outcome(scores: DataFrame, transactions: DataFrame, cutoff: date) -> DataFrame:
    """Join each customer's actual `lapsed` outcome onto the scores."""
    outcome_period = Period(cutoff + timedelta(1), cutoff + timedelta(LAPSE_DAYS))
    retained_customers = (
        filter_purchases(transactions)
        .filter(outcome_period.covers("event_time"))
        .select("customer_id", lit(True).alias("returned"))
        .distinct()
    )
    return scores.join(retained_customers, "customer_id", "left").select(
        "customer_id",
        "active_days",
        isnull("returned").alias("lapsed"),
        "lapse_probability",
    )


def _extract_features(purchase_mask: Column) -> Column:
    """Return frequency and recency features from a four-week purchase bitmask."""
    last_day = when(purchase_mask == 0, 0).otherwise(length(F.bin(purchase_mask)))
    return array(log1p(bit_count(purchase_mask)), last_day / LAPSE_DAYS)
