"""Ranks and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, struct

from tillhouse.sources.files import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first `top_n` rows by `order_by`, numbered from 1 in `rank_col`.

    Spark also applies the limit in each task before the shuffle, so a large group shuffles only
    `top_n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= top_n)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add `<name>_before` (sum over preceding rows) and `<name>_in_all` (grand total) per measure.

    `order_by` must not have ties. Rows are range-partitioned and summed within each partition.
    Only one subtotal row per partition is collected, to compute the partitions' starting offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    subtotals = {
        row["_range"]: row for row in partitioned.groupBy("_range").agg(*sums).collect()
    }
    partition_ids = range(max(subtotals, default=0) + 1)

    window = Window.partitionBy("_range").orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {}
    for name, measure in measures.items():
        partition_sums = (
            subtotals[pid][name] if pid in subtotals else 0 for pid in partition_ids
        )
        offsets = list(accumulate(partition_sums, initial=0))
        offset = lit(offsets)[col("_range")]
        totals[f"{name}_before"] = (
            offset + F.sum(measure).over(running_window) - measure
        )
        totals[f"{name}_in_all"] = lit(offsets[-1])
    return partitioned.withColumns(totals).drop("_range")


def lower_medians(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact `median` (the lower of two middle values) and total `count`.

    `value_counts` has one row per group and value, with the value's frequency in `count`. Ranking
    a large group is distributed across multiple tasks.
    """
    ranked = with_running_totals(value_counts, [*keys, value_col], values=col("count"))
    group_key = struct(*keys).alias("group")
    median_positions = materialize(
        ranked.groupBy(group_key).agg(
            (F.min("values_before") + floor((F.sum("count") - 1) / 2)).alias("middle"),
            F.sum("count").alias("size"),
        )
    )
    return (
        ranked.select("*", group_key)
        .join(median_positions, "group")
        .filter((col("middle") - col("values_before")).between(0, col("count") - 1))
        .select(*keys, col(value_col).alias("median"), col("size").alias("count"))
    )
