"""Test the skew-resistant operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.samples import at, create_df, collect_sorted
from tillhouse.operators import baskets
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.timeline import Timeline, as_of_join
from tillhouse.schemas import WIDE_SCHEMA
from tillhouse.session import scoped_settings

EVENT_SCHEMA = {"key": "string", "event_time": "timestamp", "value": "int"}


@pytest.fixture(params=["even", "skewed"])
def either_plan(request):
    if request.param == "skewed":
        request.getfixturevalue("hot_keys")


def random_events(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    times = [
        None,
        *(at("1969-12-31T23:40") + timedelta(seconds=37 * n) for n in range(80)),
    ]
    keys = ["hot"] * 20 + [None, *"abcdefghijklmnopqrst"]
    return [
        (rng.choice(keys), rng.choice(times), rng.randrange(10**6))
        for _ in range(count)
    ]


def test_only_high_frequency_keys_are_marked_hot(spark, hot_keys):
    df = create_df(spark, EVENT_SCHEMA, random_events(0, 400))
    assert set(collect_sorted(df.filter(Timeline.of(df, ["key"]).is_hot), "key")) == {
        ("hot",)
    }


def test_greatest_before_and_least_after_match_brute_force(spark, either_plan):
    values = {
        (k, t): v if v % 3 else None for k, t, v in random_events(1, 400) if k and t
    }
    df = create_df(
        spark,
        EVENT_SCHEMA,
        [(*key_and_time, value) for key_and_time, value in values.items()],
    )
    timeline = Timeline.of(df, ["key"])
    result = timeline.greatest_before(df, "before", col("value"))
    result = timeline.least_after(result, "after", col("value")).collect()
    assert len(result) == len(values)
    for row in result:
        values_by_time = {
            t: v for (k, t), v in values.items() if k == row.key and v is not None
        }
        assert row.before == max(
            (v for t, v in values_by_time.items() if t < row.event_time), default=None
        )
        assert row.after == min(
            (v for t, v in values_by_time.items() if t > row.event_time), default=None
        )


def test_as_of_join(spark, either_plan):
    rows = random_events(2, 300) * 2
    facts = random_events(3, 150)
    joined_df = as_of_join(
        create_df(spark, EVENT_SCHEMA, rows),
        create_df(spark, EVENT_SCHEMA, facts),
        ["key"],
        "fact",
    )

    def get_latest_fact(key, time):
        candidates = [
            (t, v) for k, t, v in facts if key and time and k == key and t and t <= time
        ]
        return max(candidates, default=None)

    assert Counter(joined_df.collect()) == Counter(
        (*row, get_latest_fact(*row[:2])) for row in rows
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    weights = random.Random(4).choices(range(-5, 50), k=500)
    df = create_df(spark, {"id": "int", "weight": "int"}, enumerate(weights))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = with_running_totals(df, ["id"], weight=col("weight"))
    expected = zip(range(500), accumulate(weights, initial=0), [sum(weights)] * 500)
    assert collect_sorted(totals_df, "id", "weight_before", "weight_in_all") == list(
        expected
    )


def test_connected_components_on_chain_ring_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(1000), 500)
    chain = nodes[:300]
    ring = nodes[300:340]
    star = nodes[340:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1]), (1000, 1000)]
    edges += [(max(star), node) for node in star] * 2
    roots_df = connected_components(
        create_df(spark, {"node": "int", "other": "int"}, edges)
    )
    components = (chain, ring, star)
    assert collect_sorted(roots_df) == sorted(
        (n, min(c)) for c in components for n in c if n != min(c)
    )


@pytest.fixture(scope="module")
def shopping(spark):
    """Return baskets ranging from one to thousands of products, and their transactions."""
    rng = random.Random(6)
    products = [f"P{n}" for n in range(3000)]
    basket_items = [rng.sample(products[:9], rng.randint(1, 6)) for _ in range(150)]
    basket_items += [rng.sample(products[:400], size) for size in (33, 64, 65, 140)]
    basket_items += [
        products[-baskets.LARGE_BASKET_THRESHOLD :],
        products[-baskets.LARGE_BASKET_THRESHOLD - 1 :],
        products,
    ]
    sale = {"store_id": "1", "event_time": at("2024-03-01"), "quantity": 1}
    line_items = [
        sale | {"customer_id": f"C{index}", "product_id": product}
        for index, basket in enumerate(basket_items)
        for product in basket
    ]
    return [set(basket) for basket in basket_items], create_df(
        spark, WIDE_SCHEMA.columns, line_items
    )


def test_pairs_in_very_large_baskets_are_counted_once(shopping):
    basket_items, transactions_df = shopping
    pair_counts = Counter(
        pair for basket in basket_items[:-1] for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (*pair, count + 1) for pair, count in pair_counts.items() if count >= 2
    )
    result_df = baskets.pair_affinity(transactions_df, min_baskets=3)
    assert (
        collect_sorted(result_df, "product_a", "product_b", "pair_baskets") == expected
    )


def test_frequent_itemsets_match_exhaustive_search(shopping):
    basket_items, transactions_df = shopping

    def search(itemset, supporting_baskets):
        counts = Counter(
            p
            for basket in supporting_baskets
            for p in basket
            if not itemset or p > itemset[-1]
        )
        for product in (product for product, count in counts.items() if count >= 5):
            if itemset:
                yield [*itemset, product], counts[product]
            yield from search(
                [*itemset, product], [b for b in supporting_baskets if product in b]
            )

    expected = sorted(search([], basket_items))
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert (
        collect_sorted(
            baskets.frequent_itemsets(transactions_df), "product_ids", "basket_count"
        )
        == expected
    )


def test_copurchase_rank_with_large_baskets_matches_dense_pagerank(shopping):
    basket_items, transactions_df = shopping
    # Drop the all-products basket so some products are in no large basket and some are in several.
    basket_items = basket_items[:-1]
    transactions_df = transactions_df.filter(
        col("customer_id") != f"C{len(basket_items)}"
    )
    products = sorted(set().union(*basket_items))
    incidence = np.array(
        [[product in basket for product in products] for basket in basket_items], float
    )
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    scores = np.full(len(products), 1 / len(products))
    for _ in range(10):
        scores = 0.15 / len(products) + 0.85 * weights @ (scores / weights.sum(axis=1))

    product_ids, degrees, actual_scores = zip(
        *collect_sorted(baskets.copurchase_rank(transactions_df))
    )
    assert (list(product_ids), list(degrees)) == (
        products,
        list((weights > 0).sum(axis=1)),
    )
    assert actual_scores == pytest.approx(scores, rel=1e-9)
