"""Merge-on-read tables that streams update by appending, so write cost scales with batch size.

A key's value can span several rows, which readers merge. A day partition is periodically compacted
to one row per key, but only once it has doubled in size since its last compaction. Over time,
compaction therefore rewrites at most about twice the appended data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.functions.times import DaySet
from tillhouse.operators.marts import TILL_MART_KEYS
from tillhouse.operators.stock import current_stock
from tillhouse.operators.visits import join_within_days
from tillhouse.schemas import TableSpec
from tillhouse.sources.tables import Batch, Table

FOLD_EVERY_BATCHES = 30
# Compact a partition after this many writes regardless of size, since small files slow down reads.
_MAX_WRITES_PER_PARTITION = 1000

Combiner = Callable[[DataFrame], DataFrame]


def _make_sum_combiner(*keys: str) -> Combiner:
    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sums)

    return sum_by_key


_COMBINERS: dict[TableSpec, Combiner] = {
    schemas.DAILY_TILL_SALES: _make_sum_combiner(*TILL_MART_KEYS),
    schemas.STORE_MINUTE_SALES: _make_sum_combiner("store_id", "window_start"),
    schemas.PRODUCT_WINDOW_UNITS: _make_sum_combiner("window_start", "product_id"),
    schemas.VISITS_BY_DAY: join_within_days,
    schemas.CURRENT_STOCK: current_stock,
    schemas.LAST_ACCEPTED_READINGS: current_stock,
}


def merge_on_read(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Merge stored rows into one row per key, if the table has a combiner."""
    return _COMBINERS[spec](df) if spec in _COMBINERS else df


def upsert(table: Table, increments: DataFrame, batch: Batch) -> None:
    """Upsert a batch exactly once by appending increments that merge by key, nulls included."""
    table.append(increments, batch)
    if (batch.number + 1) % FOLD_EVERY_BATCHES == 0:
        compact_increments(table)


def compact_increments(table: Table) -> None:
    """Merge the increments in partitions due for compaction. Read results are unchanged."""
    has_doubled = col("bytes") >= 2 * col("largest_write_bytes")
    due_df = table.files_per_day().filter(
        has_doubled | (col("writes") >= _MAX_WRITES_PER_PARTITION)
    )
    if days := DaySet.of(due_df, "day"):
        table.update(_COMBINERS[table.spec], days if table.spec.day_column else None)
