import pytest

from tillhouse.llm.columns import hint_hash_join
from tillhouse.session import scoped_settings, shuffle_partitions


@pytest.mark.parametrize(
    ("surplus", "join"), [(0, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_hash_join_hint_applies_only_within_rows_per_task_limit(
    spark, capsys, surplus, join
):
    lookup_df = spark.range(10 * shuffle_partitions(spark) + surplus)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(10_000).join(
            hint_hash_join(lookup_df, rows_per_task=10), "id"
        ).explain()
    assert join in capsys.readouterr().out
