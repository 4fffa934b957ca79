"""Reports and dashboard widgets over the daily mart, at store, product and day grain."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count_distinct,
    desc_nulls_last,
    explode,
    grouping,
    isnotnull,
    lit,
    when,
)

from tillhouse.functions.money import MONEY
from tillhouse.functions.times import ALL_DAYS, Period

_KEYS = ("sale_date", "store_id", "product")
_DETAIL_COLUMNS = (*_KEYS, "total_quantity", "total_sales")
# Maps each widget to its grouping keys and displayed metrics.
_WIDGETS = {
    "total_sales": ((), ["total_sales"]),
    "total_units": ((), ["total_quantity"]),
    "total_stores": ((), ["total_stores"]),
    "sales_over_time": (("sale_date",), ["total_sales"]),
    "sales_by_product": (("product",), ["total_sales"]),
    "sales_by_store": (("store_id",), ["total_sales"]),
    "daily_breakdown": (_KEYS, ["total_quantity", "total_sales"]),
}


def apply_filters(
    mart: DataFrame, period: Period = ALL_DAYS, stores: Collection[int] = ()
) -> DataFrame:
    """Filter the mart by the dashboard's date range and stores. Empty `stores` selects all."""
    return mart.filter(_matches_filters(period, stores))


def revenue_by_store(mart: DataFrame) -> DataFrame:
    """Return revenue per store and day, latest day first."""
    return (
        mart.groupBy("store_id", "sale_date")
        .agg(_sales().alias("revenue"))
        .orderBy(desc_nulls_last("sale_date"), asc_nulls_last("store_id"))
    )


def scorecards(mart: DataFrame) -> DataFrame:
    """Return one row with total sales, units sold and the exact distinct store count."""
    return mart.agg(*_kpi_aggregates())


def sales_by(mart: DataFrame, dimension: str) -> DataFrame:
    """Return total sales grouped by the `dimension` column."""
    return mart.groupBy(dimension).agg(_sales().alias("total_sales"))


def daily_breakdown(mart: DataFrame) -> DataFrame:
    """Return the mart's rows for the detail table, without further aggregation."""
    return mart.withColumn("total_sales", col("total_sales").cast("double")).select(
        *_DETAIL_COLUMNS
    )


def all_widgets(
    mart: DataFrame, period: Period = ALL_DAYS, stores: Collection[int] = ()
) -> DataFrame:
    """Compute all seven widgets for the "all" and "picked" views in a single scan of the mart.

    Columns that a widget doesn't use are null.
    """
    both_views = lit(["all", "picked"])
    views = when(_matches_filters(period, stores), both_views).otherwise(lit(["all"]))
    view_rows = mart.select(
        explode(views).alias("view_name"), "*", lit(True).alias("is_real")
    )
    # Pad each view with a placeholder row so that it has scorecards even with no sales.
    padding = mart.sparkSession.range(0, 1, 1, 1).select(
        explode(both_views).alias("view_name")
    )

    def match_widget(name: str) -> Column:
        keys, _ = _WIDGETS[name]
        grouping_flags = lit([int(key not in keys) for key in _KEYS])
        is_visible = col("is_real") if keys else lit(True)
        return when((col("summed_over") == grouping_flags) & is_visible, name)

    def null_if_unused(metric: str) -> Column:
        widgets = [name for name, (_, metrics) in _WIDGETS.items() if metric in metrics]
        return when(col("widget").isin(widgets), col(metric)).alias(metric)

    grouping_sets = [["view_name", *keys] for keys in dict(_WIDGETS.values())]
    return (
        view_rows.unionByName(padding, allowMissingColumns=True)
        .groupingSets(grouping_sets, "view_name", *_KEYS)
        .agg(
            *_kpi_aggregates(),
            bool_or("is_real").alias("is_real"),
            array(*(grouping(key).cast("int") for key in _KEYS)).alias("summed_over"),
        )
        .withColumn("widget", explode(array(*map(match_widget, _WIDGETS))))
        .filter(isnotnull("widget"))
        .select(
            "view_name",
            "widget",
            *_KEYS,
            *map(null_if_unused, ("total_quantity", "total_sales", "total_stores")),
        )
    )


def _matches_filters(period: Period, stores: Collection[int]) -> Column:
    in_period = period.covers("sale_date")
    return in_period & col("store_id").isin(*stores) if stores else in_period


def _kpi_aggregates() -> list[Column]:
    return [
        _sales().alias("total_sales"),
        F.sum("total_quantity").alias("total_quantity"),
        count_distinct("store_id").alias("total_stores"),
    ]


def _sales() -> Column:
    return F.sum(col("total_sales").cast(MONEY)).cast("double")
