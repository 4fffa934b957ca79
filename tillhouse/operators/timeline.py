"""Skew-tolerant window scans and as-of joins over each key's ordered rows.

A window sorts all rows of a key in one task, so a counting pass first detects hot keys that are
too large for that. Their rows are split into slices that are scanned in parallel, and one summary
row per slice propagates the result across slices. Without hot keys the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.functions.text import all_not_null
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import materialize

HOT_KEY_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

_KEY_BUCKETS = 1 << 16
# A few incorrect clocks can inflate a key's time range, so cap slices at about two minutes.
_WIDEST_SLICE_BITS = 27


@dataclass(frozen=True, eq=False)
class Timeline:
    """Per-key row ordering and hot-key metadata. Positions must be unique within a key."""

    keys: tuple[str, ...]
    position: Column
    hot_buckets: tuple[int, ...]
    slice_bits: int = _WIDEST_SLICE_BITS

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], position: Column | None = None
    ) -> Timeline:
        """Detect hot keys and build a timeline ordered by a bigint position (default: event time).

        Rows are counted per hash bucket, which bounds the result regardless of key cardinality. A
        bucket is hot if it exceeds the configured threshold and would fill a shuffle partition on
        its own. Slices are sized to hold a quarter of the threshold, assuming evenly spread rows.
        """
        spark = df.sparkSession
        position = unix_micros("event_time") if position is None else position
        threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        span = F.max(position).cast("double") - F.min(position)
        large_buckets = (
            df.groupBy(_hash_bucket(keys))
            .agg(count("*").alias("size"), span)
            .filter(col("size") > threshold)
            .collect()
        )
        rows_per_partition = sum(
            size for _, size, _ in large_buckets
        ) / shuffle_partitions(spark)
        hot_stats = [row for row in large_buckets if row.size >= rows_per_partition]
        widths = [
            max(1, int(span * threshold / (4 * size)))
            for _, size, span in hot_stats
            if span
        ]
        slice_bits = min(
            [_WIDEST_SLICE_BITS, *(width.bit_length() - 1 for width in widths)]
        )
        return cls(
            tuple(keys),
            position,
            tuple(bucket for bucket, _, _ in hot_stats),
            slice_bits,
        )

    @property
    def is_hot(self) -> Column:
        return (
            _hash_bucket(self.keys).isin(*self.hot_buckets)
            if self.hot_buckets
            else lit(False)
        )

    def per_instant(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate rows by key and `event_time`, which makes positions unique.

        Without hot keys, this and the subsequent scans share one shuffle by key. With hot keys,
        each scan reads its input twice, so the result is materialized to read the source only once.
        """
        group_keys = [*self.keys, "event_time"]
        if self.hot_buckets:
            return materialize(df.groupBy(*group_keys).agg(*aggregates))
        return df.repartition(*self.keys).groupBy(*group_keys).agg(*aggregates)

    def greatest_before(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the maximum non-null `value` over the key's preceding rows as `output_col`.

        If `value` is a struct whose first field is the timestamp, this gives the previous row.
        """
        return self._scan(df, output_col, value, F.max, greatest, asc)

    def least_after(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the minimum non-null `value` over the key's following rows as `output_col`."""
        return self._scan(df, output_col, value, F.min, least, desc)

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_fn: Callable[..., Column],
        combine_fn: Callable[..., Column],
        sort_fn: Callable[..., Column],
    ) -> DataFrame:
        def agg_preceding(
            column: Column | str, order_by: Column | str, *extra_keys: str
        ) -> Column:
            window = Window.partitionBy(*self.keys, *extra_keys).orderBy(
                sort_fn(order_by)
            )
            return agg_fn(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if not self.hot_buckets:
            return df.withColumn(output_col, agg_preceding(value, self.position))

        slice_id = when(self.is_hot, shiftright(self.position, self.slice_bits))
        sliced = df.withColumn("_slice", slice_id.otherwise(0))
        prefix_aggs = (
            sliced.filter(self.is_hot)
            .groupBy(*self.keys, "_slice")
            .agg(agg_fn(value).alias("_own"))
            .select(
                *self.keys, "_slice", agg_preceding("_own", "_slice").alias("_carried")
            )
        )
        return (
            sliced.join(prefix_aggs, [*self.keys, "_slice"], "left")
            .withColumn(
                output_col,
                combine_fn("_carried", agg_preceding(value, self.position, "_slice")),
            )
            .select(*df.columns, output_col)
        )


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Join each `left` row to its key's latest `right` row at or before its `event_time`.

    `output_col` is a struct of the right row's `event_time` and other non-key columns, which break
    ties in favour of the greatest. It is null if there is no match or a key or the time is null.
    Both sides are sorted together and scanned once, which avoids generating candidate pairs.
    """
    key_and_time = [*keys, "event_time"]
    value_cols = [column for column in right.columns if column not in key_and_time]
    right = right.filter(all_not_null(*key_and_time)).select(
        *key_and_time, struct("event_time", *value_cols).alias("_fact")
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    timeline = Timeline.of(combined, keys)

    as_of_window = Window.partitionBy(*keys).orderBy("event_time")
    non_hot_result = (
        combined.filter(~timeline.is_hot)
        .withColumn(output_col, F.max("_fact").over(as_of_window))
        .filter(isnull("_fact"))
        .select(*left.columns, output_col)
    )
    if not timeline.hot_buckets:
        return non_hot_result

    hot_rows = materialize(combined.filter(timeline.is_hot))
    # A stuck clock can give most of a hot key's rows one timestamp, so look up each timestamp once.
    by_timestamp = timeline.per_instant(
        hot_rows.filter(all_not_null(*key_and_time)), F.max("_fact").alias("_fact")
    )
    matches = timeline.greatest_before(by_timestamp, "_earlier", col("_fact")).select(
        *key_and_time, coalesce("_fact", "_earlier").alias(output_col)
    )
    hot_left = hot_rows.filter(isnull("_fact")).select(*left.columns)
    return non_hot_result.unionByName(hot_left.join(matches, key_and_time, "left"))


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_KEY_BUCKETS))
