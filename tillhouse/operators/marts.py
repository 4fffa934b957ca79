"""Daily sales marts.

The marts apply no filters and use amounts as reported: duplicates are counted, returns offset sales
and null keys form their own groups. A mart therefore always reconciles with its raw table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date
from pyspark.sql.types import DecimalType

from tillhouse.functions.money import MONEY, money_sum
from tillhouse.functions.text import normalize_name, parse_store_id

TILL_MART_KEYS = ("store_id", "product", "sale_date")


def sale_date() -> Column:
    return to_date("event_time").alias("sale_date")


def sales_totals() -> tuple[Column, Column]:
    """Return the `total_quantity` and `total_sales` aggregate expressions for transactions."""
    return F.sum("quantity").alias("total_quantity"), money_sum("total_amount").alias(
        "total_sales"
    )


def money_as_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after the final aggregation."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns({name: col(name).cast("double") for name in decimal_cols})


def daily_sales(
    till_sales: DataFrame, keys: Sequence[str] = TILL_MART_KEYS
) -> DataFrame:
    """Sum units and exact sales of narrow transactions by store, product and day, or a subset."""
    return till_sales.select("*", sale_date()).groupBy(*keys).agg(*sales_totals())


def wide_daily_sales(transactions: DataFrame) -> DataFrame:
    """Aggregate wide transactions into units, sales and counts per store, day and product."""
    return (
        transactions.groupBy(
            "store_id", sale_date(), "product_id", "product_name", "category"
        )
        .agg(*sales_totals(), count("*").alias("transaction_count"))
        .transform(money_as_double)
    )


def unified_daily_sales(transactions: DataFrame, till_sales: DataFrame) -> DataFrame:
    """Build a daily mart from both till schemas, by store number and normalized product name."""
    measures = ("event_time", "quantity", "total_amount")
    wide = transactions.select(
        parse_store_id("store_id").alias("store_id"),
        col("product_name").alias("product"),
        *measures,
        lit(True).alias("is_wide"),
    )
    narrow = till_sales.select(
        "store_id", "product", *measures, lit(False).alias("is_wide")
    )
    subtotals = (
        wide.unionByName(narrow)
        .groupBy("store_id", "product", sale_date())
        .agg(
            *sales_totals(),
            count_if("is_wide").alias("wide_rows"),
            count_if(~col("is_wide")).alias("narrow_rows"),
        )
    )
    # Name normalization is slow, so run it on the pre-aggregated rows rather than on every sale.
    return (
        subtotals.withColumn("product", normalize_name("product"))
        .groupBy(*TILL_MART_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in subtotals.columns
                if name not in TILL_MART_KEYS
            )
        )
        .transform(money_as_double)
    )


def reconcile_daily_totals(transactions: DataFrame, mart: DataFrame) -> DataFrame:
    """Compare daily transaction counts and sales between the wide raw table and its mart.

    The raw side is rounded to doubles per row, like the mart, so a fresh mart always reconciles.
    """

    def select_metrics(prefix: str, rows: DataFrame) -> DataFrame:
        return rows.select(
            "sale_date",
            col("transaction_count").alias(f"{prefix}_transactions"),
            col("total_sales").cast(MONEY).alias(f"{prefix}_sales"),
        )

    raw_df = select_metrics("raw", wide_daily_sales(transactions))
    mart_df = select_metrics("mart", mart)
    metrics = ("raw_transactions", "mart_transactions", "raw_sales", "mart_sales")
    counts_match = col("raw_transactions") == col("mart_transactions")
    return (
        raw_df.unionByName(mart_df, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics))
        .withColumn(
            "is_balanced", counts_match & (col("raw_sales") == col("mart_sales"))
        )
        .transform(money_as_double)
    )
