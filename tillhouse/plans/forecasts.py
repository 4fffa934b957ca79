"""Forecasting and prediction jobs that write to tables in the `models` namespace.

With `backtest`, a job excludes a holdout period ending on the reporting date from training, then
predicts that period and returns the predictions with actuals. Otherwise it predicts future dates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.functions.times import Period
from tillhouse.models import demand, lapse, recommendations
from tillhouse.schemas import POS_TRANSACTIONS, TILL_TRANSACTIONS
from tillhouse.workspace import Source, Workspace, open_workspace


def smoothed_product_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily demand per store and product with Croston's method for intermittent demand."""
    workspace = open_workspace(spark, source)
    period = workspace.report_period
    return demand.croston_demand(workspace.read(TILL_TRANSACTIONS, period), period)


def forecast_store_sales(
    spark: SparkSession, source: Source, *, backtest: bool = False
) -> DataFrame:
    """Forecast two weeks of daily revenue per store from ten weeks of history."""
    workspace = open_workspace(spark, source)
    cutoff, horizon = _split_train_predict_periods(workspace, backtest, days=14)
    train_period = Period.ending(cutoff, days=10 * 7)
    history = workspace.read(POS_TRANSACTIONS, train_period)
    forecast = demand.store_sales_forecast(history, train_period, horizon.day_count)
    saved_df = workspace.replace(schemas.STORE_SALES_FORECAST, forecast)
    if not backtest:
        return saved_df
    return demand.with_actual_revenue(
        saved_df, workspace.read(POS_TRANSACTIONS, horizon)
    )


def forecast_product_demand(
    spark: SparkSession, source: Source, *, backtest: bool = False
) -> DataFrame:
    """Forecast one week of unit demand per store and product from eleven weeks of history."""
    workspace = open_workspace(spark, source)
    cutoff, horizon = _split_train_predict_periods(workspace, backtest, days=7)
    train_period = Period.ending(cutoff, days=11 * 7)
    forecast = demand.weekly_demand_forecast(
        workspace.read(TILL_TRANSACTIONS, train_period), train_period
    )
    saved_df = workspace.replace(schemas.PRODUCT_DEMAND_FORECAST, forecast)
    if not backtest:
        return saved_df
    return demand.with_actual_units(
        saved_df, workspace.read(TILL_TRANSACTIONS, horizon), horizon
    )


def recommend_products(
    spark: SparkSession, source: Source, *, picks: int = 5, backtest: bool = False
) -> DataFrame:
    """Recommend products each customer has not yet purchased, for a two-week horizon."""
    workspace = open_workspace(spark, source)
    cutoff, horizon = _split_train_predict_periods(workspace, backtest, days=14)
    history = workspace.read(POS_TRANSACTIONS, Period(last=cutoff))
    recommendations_df = recommendations.recommend(history, cutoff, picks)
    saved_df = workspace.replace(schemas.RECOMMENDATIONS, recommendations_df)
    if not backtest:
        return saved_df
    return recommendations.with_outcome(
        saved_df, workspace.read(POS_TRANSACTIONS, horizon), horizon
    )


def predict_customer_lapse(
    spark: SparkSession, source: Source, *, backtest: bool = False
) -> DataFrame:
    """Predict churn for known customers, defined as four weeks without a purchase."""
    workspace = open_workspace(spark, source)
    cutoff, horizon = _split_train_predict_periods(
        workspace, backtest, lapse.LAPSE_DAYS
    )
    history = workspace.read(POS_TRANSACTIONS, lapse.history_period(cutoff))
    saved_df = workspace.replace(
        schemas.LAPSE_SCORES, lapse.lapse_scores(history, cutoff)
    )
    if not backtest:
        return saved_df
    return lapse.with_outcome(
        saved_df, workspace.read(POS_TRANSACTIONS, horizon), cutoff
    )


def _split_train_predict_periods(
    workspace: Workspace, backtest: bool, days: int
) -> tuple[date, Period]:
    """Return the inclusive training cutoff date and the prediction period."""
    cutoff = workspace.as_of - timedelta(days if backtest else 0)
    return cutoff, Period(last=cutoff).following(days)
