"""Model tests for holdout accuracy, data leakage and edge-case inputs."""

from collections import defaultdict
from datetime import date
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, to_date

from tests.compare import assert_same_result, connect
from tests.samples import at, create_df, collect_sorted
from tillhouse.functions.times import Period
from tillhouse.models import categories, demand, lapse, recommendations, segments
from tillhouse.plans import customers, forecasts, products
from tillhouse.plans.sql import prepend_shared_ctes
from tillhouse.schemas import WIDE_SCHEMA

PURCHASES = "FROM pos_lines WHERE quantity > 0 AND customer_id <> ''"
CUTOFF = date(2024, 3, 3)
TRAINING_PERIOD = Period.ending(CUTOFF, 56)


@pytest.fixture
def extract(data_dir) -> str:
    return str(data_dir / "sf0.1")


def query(extract: str, statement: str):
    return connect(extract).sql(prepend_shared_ctes(statement))


def errors(df, actual_column: str, *forecast_columns: str) -> tuple[float, ...]:
    return df.agg(
        *(F.sum(F.abs(col(c) - col(actual_column))) for c in forecast_columns)
    ).first()


def test_store_forecast_outperforms_store_mean_baseline(spark, extract):
    forecast_df = forecasts.forecast_store_sales(spark, extract, backtest=True)
    model_error, baseline_error = errors(
        forecast_df, "actual_revenue", "predicted_revenue", "baseline_revenue"
    )
    assert model_error <= 0.8 * baseline_error


def test_store_forecast_covers_every_store_and_day(spark, awkward_extract):
    forecast_df = forecasts.forecast_store_sales(spark, awkward_extract, backtest=True)
    statement = """
        SELECT store_id, day AS sale_date,
               coalesce(sum(amount) FILTER (pos_lines.sale_date = day), 0)::DOUBLE
                   AS actual_revenue,
               coalesce(sum(amount) FILTER (trains), 0)::DOUBLE / 70 AS baseline_revenue
        FROM pos_lines,
             (SELECT sale_date BETWEEN '2024-01-08' AND '2024-03-17' AS trains),
             (SELECT DATE '2024-03-18' + unnest(range(14))::INT AS day)
        WHERE store_id IS NOT NULL GROUP BY store_id, day HAVING bool_or(trains)"""
    assert_same_result(
        forecast_df.drop("predicted_revenue"),
        awkward_extract,
        prepend_shared_ctes(statement),
    )
    assert all(
        0 <= row.predicted_revenue < float("inf") for row in forecast_df.collect()
    )


def test_forecast_covers_future_dates_without_backtest(spark, awkward_extract):
    forecast_df = forecasts.forecast_store_sales(spark, awkward_extract)
    date_range = forecast_df.agg(F.min("sale_date"), F.max("sale_date")).first()
    assert date_range == (date(2024, 4, 1), date(2024, 4, 14))


def test_demand_forecast_outperforms_last_week_baseline(spark, extract):
    forecast_df = forecasts.forecast_product_demand(spark, extract, backtest=True)
    model_error, baseline_error = errors(
        forecast_df, "actual_units", "predicted_units", "last_week_units"
    )
    assert model_error <= 0.95 * baseline_error


def test_lapse_scores_meet_auc_and_calibration_thresholds(spark, extract):
    scores_df = forecasts.predict_customer_lapse(spark, extract, backtest=True)
    statement = f"""
        SELECT customer_id,
               count(DISTINCT sale_date) FILTER (sale_date <= '2024-03-03') AS active_days,
               max(sale_date) <= '2024-03-03' AS lapsed
        {PURCHASES} AND sale_date BETWEEN '2024-01-08' AND '2024-03-31'
        GROUP BY customer_id HAVING active_days > 0"""
    assert_same_result(
        scores_df.drop("lapse_probability"), extract, prepend_shared_ctes(statement)
    )

    scores = scores_df.toPandas()
    num_lapsed = scores.lapsed.sum()
    num_retained = (~scores.lapsed).sum()
    rank_sum = scores.lapse_probability.rank()[scores.lapsed].sum()
    assert (rank_sum - num_lapsed * (num_lapsed + 1) / 2) / (
        num_lapsed * num_retained
    ) >= 0.68
    assert scores.lapse_probability.mean() == pytest.approx(
        scores.lapsed.mean(), abs=0.05
    )


@pytest.mark.parametrize("days", [["01-10"], ["01-10", "02-20"], ["02-20"]])
def test_lapse_scores_handle_training_data_without_both_classes(spark, days):
    rows = [
        {"customer_id": "C1", "quantity": 1, "event_time": at(f"2024-{day}")}
        for day in days
    ]
    (score,) = lapse.lapse_scores(
        create_df(spark, WIDE_SCHEMA.columns, rows), CUTOFF
    ).collect()
    assert score.active_days == len(days) and 0 <= score.lapse_probability <= 1


@pytest.mark.parametrize(
    ("table", "model", "learns_from"),
    [
        ("pos_transactions", demand.store_sales_forecast, TRAINING_PERIOD),
        ("till_transactions", demand.weekly_demand_forecast, TRAINING_PERIOD),
        ("pos_transactions", lapse.lapse_scores, CUTOFF),
        ("pos_transactions", recommendations.recommend, CUTOFF),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_extract, table, model, learns_from
):
    full_df = spark.read.parquet(f"{awkward_extract}/{table}.parquet")
    train_df = full_df.where(to_date("event_time") <= CUTOFF).repartition(3)
    assert (
        collect_sorted(model(train_df, learns_from))
        == collect_sorted(model(full_df, learns_from))
        != []
    )


def test_recommendations_outperform_popularity_baseline(spark, extract):
    [(baseline_hits,)] = query(
        extract,
        f"""WITH bought AS (
                SELECT customer_id, product_id, bool_or(sale_date < '2024-03-18') AS owned,
                       bool_or(sale_date BETWEEN '2024-03-18' AND '2024-03-31') AS later
                {PURCHASES} AND product_id IS NOT NULL GROUP BY ALL)
            SELECT count_if(later) FROM (
                SELECT later
                FROM (SELECT DISTINCT customer_id FROM bought WHERE owned)
                CROSS JOIN (SELECT product_id, count(*) AS n FROM bought WHERE owned GROUP BY 1)
                LEFT JOIN bought USING (customer_id, product_id)
                WHERE owned IS NOT TRUE
                QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY -n, product_id) <= 5)
        """,
    ).fetchall()
    hits = (
        forecasts.recommend_products(spark, extract, backtest=True)
        .where("bought_later")
        .count()
    )
    assert hits >= 1.1 * baseline_hits


def test_bought_later_reflects_only_holdout_purchases(spark, data_dir):
    extract = str(data_dir / "sf0.01")
    holdout_filter = "sale_date BETWEEN '2024-03-18' AND '2024-03-31'"
    statement = f"SELECT customer_id, product_id {PURCHASES} AND {holdout_filter}"
    holdout_purchases = set(query(extract, statement).fetchall())
    for row in forecasts.recommend_products(spark, extract, backtest=True).collect():
        assert row.bought_later == (
            (row.customer_id, row.product_id) in holdout_purchases
        )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_recommendations_match_brute_force_scoring(
    spark, data_dir, awkward_extract, source
):
    extract = str(data_dir / "sf0.001") if source == "sample" else awkward_extract
    training_sql = (
        f"{PURCHASES} AND product_id IS NOT NULL AND sale_date <= '2024-03-17'"
    )
    products_by_customer = defaultdict(set)
    popularity = defaultdict(int)
    category_counts = defaultdict(int)
    category_by_product = dict(
        query(
            extract,
            f"""SELECT product_id, first(category ORDER BY -n, category) FROM (
                    SELECT product_id, category, count(*) AS n {training_sql} AND category <> ''
                    GROUP BY ALL) GROUP BY ALL""",
        ).fetchall()
    )
    recency_sql = f"""SELECT customer_id, product_id, DATE '2024-03-17' - max(sale_date)
               {training_sql} GROUP BY ALL"""
    for customer, product, age_days in query(extract, recency_sql).fetchall():
        products_by_customer[customer].add(product)
        popularity[product] += ceil(
            1000 * 0.5 ** (age_days / recommendations.POPULARITY_HALF_LIFE_DAYS)
        )
        category_counts[category_by_product.get(product)] += 1

    def score(customer, product):
        category = category_by_product.get(product)
        same_category_count = (
            sum(
                category_by_product.get(p) == category
                for p in products_by_customer[customer]
            )
            if category
            else 0
        )
        inverse_frequency = sum(category_counts.values()) / category_counts[category]
        return popularity[product] * (
            1 + same_category_count * inverse_frequency / recommendations.PRIOR_PRODUCTS
        )

    recommended = defaultdict(list)
    recommendations_df = forecasts.recommend_products(spark, extract, backtest=True)
    for customer, _, product, _ in collect_sorted(recommendations_df):
        recommended[customer].append(product)
    for customer, purchased_products in products_by_customer.items():
        candidates = popularity.keys() - purchased_products
        top_scores = sorted(
            (score(customer, product) for product in candidates), reverse=True
        )[:5]
        assert len(candidates & set(recommended[customer])) == len(top_scores)
        assert [
            score(customer, product) for product in recommended[customer]
        ] == pytest.approx(top_scores)


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, data_dir):
    extract = str(data_dir / "sf0.01")
    statement = f"""SELECT customer_id, category, count(*) AS n
                    {PURCHASES} AND category <> '' GROUP BY ALL"""
    counts = (
        query(extract, statement)
        .df()
        .pivot(index="customer_id", columns="category")
        .fillna(0)
    )
    shares = counts.div(counts.sum(axis=1), axis=0)
    assignments = customers.customer_segments(spark, extract).toPandas()
    assignments = assignments.set_index("customer_id").sort_index()
    assert assignments.purchase_count.to_dict() == counts.sum(axis=1).to_dict()

    centroids = shares.groupby(assignments.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((shares.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.segment]
    assert assignments.squared_distance.values == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.95
    assert (
        assigned_distances.sum() <= 0.75 * ((shares - shares.mean()) ** 2).values.sum()
    )


def test_segments_do_not_depend_on_partitioning(spark, awkward_extract):
    df = spark.read.parquet(f"{awkward_extract}/pos_transactions.parquet")
    expected, actual = (
        collect_sorted(
            segments.assign_segments(segments.category_shares(source_df)),
            "customer_id",
            "segment",
        )
        for source_df in (df, df.repartition(5))
    )
    assert expected == actual


def test_distinct_categories_never_share_a_dimension(spark):
    sales_df = spark.range(20_000).selectExpr(
        "string(id % 50) AS customer_id",
        "'Category ' || id AS category",
        "1 AS quantity",
    )
    dimensions_df = segments.category_shares(sales_df).select(
        explode("profile.dimension")
    )
    assert collect_sorted(dimensions_df) == list(zip(range(20_000)))


def test_fewer_profiles_than_segments(spark):
    rows = [
        {"customer_id": customer_id, "category": "Drinks", "quantity": 1}
        for customer_id in ("C1", "C2")
    ]
    shares_df = segments.category_shares(create_df(spark, WIDE_SCHEMA.columns, rows))
    assert collect_sorted(segments.assign_segments(shares_df), "segment") == [
        (0,),
        (0,),
    ]


def test_category_predictions_meet_accuracy_threshold(spark, extract):
    labelled_df = products.predict_product_category(spark, extract).where(
        "known_category IS NOT NULL"
    )
    assert (
        labelled_df.where("known_category = predicted_category").count()
        >= 0.85 * labelled_df.count()
    )


def test_product_name_and_label_use_most_frequent_values(spark, awkward_extract):
    def build_mode_subquery(column):
        return f"""(SELECT product_id, first({column} ORDER BY -n, {column}) AS {column}
                    FROM (SELECT product_id, {column}, count(*) AS n FROM pos_transactions
                          WHERE product_id IS NOT NULL AND {column} <> '' GROUP BY ALL)
                    GROUP BY product_id)"""

    statement = f"""SELECT product_id, product_name, category AS known_category
                    FROM {build_mode_subquery("product_name")} LEFT JOIN {build_mode_subquery("category")} USING (product_id)"""
    predictions_df = products.predict_product_category(spark, awkward_extract)
    assert_same_result(
        predictions_df.drop("predicted_category"), awkward_extract, statement
    )
    assert set(collect_sorted(predictions_df, "predicted_category")) <= {
        ("Drinks",),
        ("Snacks",),
    }


def predicted_categories(spark, labelled_names):
    columns = {"product_id": "string", "product_name": "string", "category": "string"}
    rows = [(f"P{i}", *values) for i, values in enumerate(labelled_names)]
    predictions_df = categories.predict_categories(create_df(spark, columns, rows))
    return [
        category
        for _, category in collect_sorted(
            predictions_df, "product_id", "predicted_category"
        )
    ]


def test_product_label_does_not_leak_into_its_own_prediction(spark):
    other_products = [
        ("black tea", "Drinks"),
        ("rye bread", "Bakery"),
        ("white bread", "Bakery"),
    ]
    for own_label in ("Drinks", "Bakery", "Unique", None):
        assert (
            predicted_categories(spark, [("Green TEA", own_label), *other_products])[0]
            == "Drinks"
        )


def test_unseen_name_falls_back_to_majority_category_of_other_products(spark):
    assert predicted_categories(spark, [("tea", "Drinks"), ("soap", None)]) == [
        None,
        "Drinks",
    ]
    labelled_names = [("tea", "Drinks"), ("bun", "Bakery")]
    assert predicted_categories(spark, labelled_names) == ["Bakery", "Drinks"]
