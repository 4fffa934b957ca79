"""Helpers for collecting physical plan metrics, such as row counts per operator."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import scoped_settings

# Disable AQE so plans are static, and treat every table as too large to auto-broadcast.
_LARGE_TABLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def metric_of_writes(
    spark: SparkSession, node_name: str, metric: str
) -> Iterator[list[int]]:
    """Collect `metric` from matching plan nodes of every DataFrame written within the context."""
    df_class, metric_values = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_with_metrics(df: DataFrame):
        nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
        nodes[0].execute().count()
        for node in nodes:
            nodes += map(node.children().apply, range(node.children().size()))
            if node.nodeName().endswith(node_name) and node.metrics().contains(metric):
                metric_values.append(node.metrics().apply(metric).value())
        return original_write(df)

    with scoped_settings(spark, _LARGE_TABLE_CONF):
        with patch.object(df_class, "write", property(write_with_metrics)):
            yield metric_values
