"""Test ad hoc SQL: qualified table names on every workspace type, and date partition pruning."""

from datetime import date

import pytest

from tests.samples import (
    at,
    files_by_partition,
    create_df,
    collect_sorted,
    write_extract,
)
from tillhouse.plans.marts import build_wide_sales_mart
from tillhouse.plans.warehouse import adhoc_sql
from tillhouse.schemas import POS_TRANSACTIONS, WIDE_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.workspace import LiveWorkspace

TIMES = [None, "2024-03-01T10:00", "2024-03-30", "2024-03-30T00:00:01", "2031-07-19"]
SALES = [
    {
        "store_id": "1",
        "quantity": n,
        "total_amount": 1.5,
        "event_time": time and at(time),
    }
    for n, time in enumerate(TIMES)
]


def warehouse(spark):
    workspace = LiveWorkspace(Lakehouse.scratch(spark), as_of=date(2024, 3, 31))
    workspace.replace(POS_TRANSACTIONS, create_df(spark, WIDE_SCHEMA.columns, SALES))
    build_wide_sales_mart(spark, workspace)
    return workspace


@pytest.fixture(scope="module", params=["extract", "warehouse with a prefix"])
def source(request, spark, tmp_path_factory):
    if request.param == "extract":
        return write_extract(
            tmp_path_factory.mktemp("sales"), {POS_TRANSACTIONS.name: SALES}
        )
    return warehouse(spark)


@pytest.fixture(scope="module")
def damaged(spark):
    """A warehouse whose file for March 1 is corrupted on purpose, so that reading it fails."""
    workspace = warehouse(spark)
    (path,) = files_by_partition(workspace.lake.table(POS_TRANSACTIONS))["2024-03-01"]
    files.write_text(spark, path, "not Parquet")
    return workspace


def test_queries_revenue_by_store_from_qualified_mart(spark, source):
    query = """
        SELECT store_id, sale_date, SUM(total_sales) as revenue FROM marts.daily_sales_summary
        GROUP BY store_id, sale_date ORDER BY sale_date DESC;"""
    rows = adhoc_sql(spark, source, text=query).collect()
    assert [row.revenue for row in rows] == [1.5, 3, 1.5, 1.5]
    assert adhoc_sql(spark, source, text=query, end=date(2024, 3, 1)).count() == 1


def test_queries_recent_events_from_qualified_raw_table(spark, source):
    query = "SELECT * FROM raw.pos_transactions WHERE event_time > current_date - interval '1' day;"
    recent_df = adhoc_sql(spark, source, text=query)
    assert recent_df.columns == list(WIDE_SCHEMA.columns) and collect_sorted(
        recent_df, "quantity"
    ) == [(3,), (4,)]


def test_string_literals_and_comments_are_not_rewritten(spark, source):
    query = """
        SELECT 'raw.pos_transactions, current_date' -- It's not marts.products.
        FROM `RAW` . `pos_transactions` WHERE pos_transactions.quantity = 0"""
    assert (
        adhoc_sql(spark, source, text=query).first()[0]
        == "raw.pos_transactions, current_date"
    )


@pytest.mark.parametrize(
    ("condition", "quantities"),
    [
        ("event_time > current_date() - interval '1' day", [3, 4]),
        ("date(event_time) BETWEEN :day AND :day", [2, 3]),
        ("'2024-03-30' = event_time OR '2030-01-01' < event_time", [2, 4]),
        ("event_time < '2024-02-28' AND quantity > 0", []),
    ],
)
def test_prunes_partitions_excluded_by_predicate(spark, damaged, condition, quantities):
    query = f"SELECT quantity FROM raw.pos_transactions WHERE {condition}"
    result_df = adhoc_sql(spark, damaged, text=query, param={"day": date(2024, 3, 30)})
    assert collect_sorted(result_df) == list(zip(quantities))


@pytest.mark.parametrize(
    ("condition", "quantities"),
    [
        ("event_time > '2030-01-01' OR event_time IS NULL OR quantity = 1", [0, 1, 4]),
        (
            "event_time > '2030-01-01' AND (SELECT count(*) FROM raw.pos_transactions) = 5",
            [4],
        ),
        ("NOT (event_time > '2024-03-01T10:00:00')", [1]),
        ("event_time BETWEEN '0000-01-01' AND '+10000-01-01'", [1, 2, 3, 4]),
    ],
)
def test_does_not_prune_required_partitions(spark, source, condition, quantities):
    query = f"SELECT quantity FROM pos_transactions WHERE {condition}"
    assert collect_sorted(adhoc_sql(spark, source, text=query)) == list(zip(quantities))
