"""RFM scoring and cohort retention for loyalty card customers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from tillhouse.functions.money import MONEY, money_sum
from tillhouse.functions.text import has_text
from tillhouse.functions.times import Period, week_start
from tillhouse.operators.marts import money_as_double, sale_date
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.files import materialize

TOP_SCORE = 5


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Keep purchases by known customers, excluding returns, voids and anonymous sales."""
    return transactions.filter((col("quantity") > 0) & has_text("customer_id"))


def rfm_scores(transactions: DataFrame, as_of: date) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and spend at the end of `as_of`.

    Each score is the value's quintile among all customers. Tied values get the same score.
    """
    customers = materialize(
        filter_purchases(transactions)
        .filter(Period(last=as_of).covers("event_time"))
        .groupBy("customer_id", sale_date())
        .agg(money_sum("total_amount").alias("spend"))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of + timedelta(1)), F.max("sale_date")).alias(
                "recency_days"
            ),
            count("*").alias("active_days"),
            coalesce(F.sum("spend"), lit(0)).alias("total_spend"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("active_days"),
        "spend_score": col("total_spend"),
    }
    return money_as_double(customers.withColumns(_quintile_scores(customers, metrics)))


def cohort_retention(transactions: DataFrame, period: Period) -> DataFrame:
    """Return weekly retention for customer cohorts, defined by first purchase week in `period`."""
    weeks = col("weeks")
    week_number = (datediff("week", "cohort_week") / 7).cast("int")
    active_counts = (
        filter_purchases(transactions)
        .filter(period.covers("event_time"))
        .groupBy("customer_id")
        .agg(collect_set(week_start("event_time")).alias("weeks"))
        .select(array_min(weeks).alias("cohort_week"), explode(weeks).alias("week"))
        .groupBy("cohort_week", week_number.alias("week_number"))
        .count()
    )
    last_week = (datediff(lit(period.last), "cohort_week") / 7).cast("int")
    by_week = col("by_week")
    return (
        active_counts.groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week_number", "count"))).alias(
                "by_week"
            )
        )
        .withColumn("week_number", explode(sequence(lit(0), last_week)))
        .withColumn("cohort_size", by_week[0])
        .withColumn("active_customers", coalesce(by_week[col("week_number")], lit(0)))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .drop("by_week")
    )


def _quintile_scores(
    customers: DataFrame, metrics: dict[str, Column]
) -> dict[str, Column]:
    """Build one expression per metric that scores it against each quintile's lower bound.

    The bounds come from a histogram of the values, which avoids sorting or joining the customers.
    """
    values = [
        struct(lit(index).alias("merit"), metric.cast(MONEY).alias("value"))
        for index, metric in enumerate(metrics.values())
    ]
    histogram = (
        customers.select(inline(array(*values))).groupBy("merit", "value").count()
    )
    ranked = with_running_totals(histogram, ["merit", "value"], values=col("count"))
    customer_count = call_function("div", col("values_in_all"), lit(len(metrics)))
    count_below = col("values_before") - col("merit") * customer_count
    quintile = call_function("div", count_below * TOP_SCORE, customer_count)
    bounds = (
        ranked.groupBy("merit", quintile.alias("fifth")).agg(F.min("value")).collect()
    )

    scores = dict.fromkeys(metrics, lit(1))
    for index, bucket, lower_bound in sorted(bounds):
        name = list(metrics)[index]
        scores[name] = when(metrics[name] >= lower_bound, bucket + 1).otherwise(
            scores[name]
        )
    return scores
