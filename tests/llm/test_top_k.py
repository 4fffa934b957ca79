import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import collect_sorted, with_conflicting_columns
from tillhouse.llm.top_k import quantize, top_inner_products


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, vector array<long>"
    ).coalesce(2)


def reference_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scored = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("n_rows", "spreads", "shard_rows"),
    [
        pytest.param(5_000, [20] * 40, 10_000, id="even dimensions"),
        pytest.param(
            3_000, [1 + d * d for d in range(30)], 10_000, id="few heavy dimensions"
        ),
        pytest.param(900, [1] * 3, 200, id="ties across shards"),
        pytest.param(300, [600_000_000] * 20, 100, id="scores beyond doubles"),
        pytest.param(4, [5] * 9, 1, id="fewer than k"),
    ],
)
def test_results_match_brute_force(spark, n_rows, spreads, shard_rows):
    spreads = np.array(spreads)
    matrix = np.random.default_rng(6).integers(
        -spreads, spreads + 1, (n_rows, len(spreads))
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_vectors_df(spark, vectors.items())
    result_df = top_inner_products(
        df.filter("vec_id % 50 = 0"), df, 7, shard_rows=shard_rows
    )
    assert collect_sorted(result_df) == list(
        reference_top_k(vectors, range(0, n_rows, 50), 7)
    )


def test_handles_nulls_duplicate_ids_and_mismatched_dimensions(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, 1, 9]}
    rows = [*valid_vectors.items(), (1, [1, 2]), (2, [0, 7]), (5, None), (None, [9, 9])]
    df = with_conflicting_columns(
        create_vectors_df(spark, rows), "score", "rank", "shard", "query_id"
    )
    assert collect_sorted(top_inner_products(df, df, 5)) == list(
        reference_top_k(valid_vectors, valid_vectors, 5)
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 0.0],
        [3e38],
    ]
    rows = enumerate([[0.5, -0.001, 0.0], [], *invalid_vectors])
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    quantized = collect_sorted(df.select("vec_id", quantize(col("embedding"), 64)))
    assert [vector for _, vector in quantized] == [
        [32, -1, 0],
        [],
        *[None] * len(invalid_vectors),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1])])
    assert top_inner_products(empty_df, single_row_df, 3).count() == 0
    assert top_inner_products(single_row_df, empty_df, 3).count() == 0
