"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import connect
from tests.samples import at, create_df, collect_sorted
from tillhouse.operators.estimates import sample_per_store
from tillhouse.plans import customers, live, quality, sales
from tillhouse.plans.sql import prepend_shared_ctes
from tillhouse.schemas import POS_TRANSACTIONS
from tillhouse.workspace import LiveWorkspace


@pytest.fixture(params=["sample", "awkward"])
def extract(request, data_dir, awkward_extract) -> str:
    return str(data_dir / "sf0.1") if request.param == "sample" else awkward_extract


def query_exact_values(extract: str, statement: str) -> dict[tuple, object]:
    """Run the SQL statement and return its last column, keyed by a tuple of the other columns."""
    return {
        row[:-1]: row[-1]
        for row in connect(extract).sql(prepend_shared_ctes(statement)).fetchall()
    }


def assert_quantile(
    estimate, sorted_values: list, quantile: float, rank_error: float
) -> None:
    assert estimate in sorted_values
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + rank_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - rank_error) * len(sorted_values) - 1
    )


def test_rolling_customers(spark, extract):
    exact_counts = query_exact_values(
        extract,
        """WITH seen AS (
               SELECT DISTINCT unnest([store_id, NULL]) AS store, sale_date, customer_id
               FROM pos_lines
               WHERE store_id IS NOT NULL AND event_time IS NOT NULL AND customer_id <> '')
           SELECT days.*, count(DISTINCT customer_id)
           FROM (SELECT DISTINCT store, sale_date FROM seen) days
           JOIN seen ON seen.store IS NOT DISTINCT FROM days.store
                    AND days.sale_date - seen.sale_date BETWEEN 0 AND 6
           GROUP BY ALL""",
    )
    rows = customers.approx_rolling_customers(spark, extract).collect()
    assert Counter(row[:2] for row in rows) == Counter(exact_counts.keys())
    errors = [
        (abs(row.customers_7d - exact_counts[row[:2]]), exact_counts[row[:2]])
        for row in rows
    ]
    assert all(error <= max(0.1 * count, 4) for error, count in errors)
    assert sum(error <= max(0.03 * count, 2) for error, count in errors) >= 0.95 * len(
        rows
    )


def test_incremental_run_reuses_stored_sketches_for_earlier_days(spark, lake):
    def create_visits_df(*visits):
        rows = [
            {"store_id": "1", "event_time": at(d), "customer_id": c} for d, c in visits
        ]
        return create_df(spark, POS_TRANSACTIONS.columns, rows)

    workspace = LiveWorkspace(lake)
    workspace.replace(
        POS_TRANSACTIONS, create_visits_df(("2024-03-01", "A"), ("2024-03-01", "B"))
    )
    customers.approx_rolling_customers(spark, workspace)
    workspace.replace(
        POS_TRANSACTIONS, create_visits_df(("2024-03-07", "B"), ("2024-03-08", "B"))
    )
    rolling_df = customers.approx_rolling_customers(
        spark, workspace, since=at("2024-03-07").date()
    )
    counts = collect_sorted(
        rolling_df.filter("store_id = '1'"), "sale_date", "customers_7d"
    )
    assert [(day.day, count) for day, count in counts] == [(1, 2), (7, 2), (8, 1)]


def test_amount_quantiles(spark, extract):
    exact_amounts = query_exact_values(
        extract,
        """SELECT store_id, category, list_sort(list(amount::DOUBLE))
           FROM pos_lines WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    for row in sales.approx_amount_quantiles(spark, extract).collect():
        amounts = exact_amounts.pop(row[:2])
        assert row.amount_count == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert_quantile(estimate, amounts, quantile, rank_error=0.005)
    assert not exact_amounts


def test_arrival_lag(spark, extract):
    exact_lags = query_exact_values(
        extract,
        """SELECT topic, broker_time::DATE, list_sort(list(epoch_us(broker_time) - epoch_us(sent)))
           FROM (SELECT *, if(topic = 'pos_messages', wide_time, narrow_time) AS sent
                 FROM message_values)
           WHERE sent IS NOT NULL GROUP BY ALL""",
    )
    for row in quality.approx_arrival_lag(spark, extract).collect():
        lags = exact_lags.pop(row[:2])
        assert (row.message_count, row.max_lag_us) == (len(lags), lags[-1])
        assert_quantile(row.p50_lag_us, lags, 0.5, rank_error=0.002)
        assert_quantile(row.p99_lag_us, lags, 0.99, rank_error=0.002)
    assert not exact_lags


def test_best_sellers(spark, extract):
    statement = "SELECT product_id, count(*) FROM pos_decoded WHERE product_id NOT NULL GROUP BY 1"
    exact_counts = {
        product: count
        for (product,), count in query_exact_values(extract, statement).items()
    }
    total = sum(exact_counts.values())
    for row in live.approx_stream_best_sellers(spark, extract).collect():
        count = exact_counts.pop(row.product_id)
        assert row.total_messages == total and count >= 0.004 * total
        assert abs(row.estimated_messages - count) <= 0.001 * total
    assert all(count < 0.005 * total for count in exact_counts.values())


def test_sample_is_subset_of_source_and_weights_sum_to_store_row_count(spark, extract):
    source_df = spark.read.parquet(f"{extract}/pos_transactions.parquet")
    sample_df = quality.audit_sample_per_store(spark, extract)
    assert sample_df.select(*source_df.columns).exceptAll(source_df).count() == 0
    source_counts = dict(source_df.groupBy("store_id").count().collect())
    store_stats_df = sample_df.groupBy("store_id", "store_rows").agg(
        F.count("*"), F.sum("sample_weight")
    )
    for store, store_rows, sample_size, total_weight in store_stats_df.collect():
        assert store_rows == source_counts.pop(store) == pytest.approx(total_weight)
        assert sample_size == min(store_rows, 50)
    assert not source_counts


def test_duplicate_rows_are_sampled_at_same_rate_as_unique_rows(spark):
    lines = [0] * 100 + [1, 1, 2, 2] + list(range(3, 199))
    rows = [(str(store), line) for store in range(200) for line in lines]
    sample_df = sample_per_store(
        create_df(spark, {"store_id": "string", "line": "int"}, rows)
    )
    sample_counts = Counter(row.line for row in sample_df.collect())
    assert sample_counts[0] / 10_000 == pytest.approx(100 / 300, abs=0.02)
    assert (sample_counts[1] + sample_counts[2]) / 10_000 == pytest.approx(
        4 / 300, abs=0.005
    )
    assert sum(sample_counts[n] for n in range(99, 199)) / 10_000 == pytest.approx(
        100 / 300, abs=0.02
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = create_df(
        spark,
        {"store_id": "string", "line": "int"},
        [(None, n // 2) for n in range(400)],
    )
    sample = collect_sorted(sample_per_store(df, seed=1))
    assert collect_sorted(sample_per_store(df.repartition(3), seed=1)) == sample
    assert collect_sorted(sample_per_store(df, seed=2)) != sample
