"""Maintenance operations on raw tables. Each is safe to rerun, even after a partial failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    struct,
    to_date,
)

from tillhouse.functions.text import has_text
from tillhouse.functions.times import ALL_DAYS, UNDATED, Days, DaySet, parse_iso_time
from tillhouse.operators.lookups import BloomFilter
from tillhouse.operators.messages import decode_for_table
from tillhouse.schemas import WIDE_SCHEMA
from tillhouse.sources.files import Steps, materialize
from tillhouse.sources.tables import TARGET_FILE_BYTES, Batch, Table


def repair_event_times(raw: Table) -> DataFrame:
    """Backfill `event_time` from `time_text` for undated rows, and return them, repaired or not.

    Only the undated partition is read and rewritten. Repaired rows are appended to their day
    partitions.
    """
    event_time = parse_iso_time(col("time_text"))
    with raw.exclusive():
        repaired = materialize(
            raw.read_all_columns(UNDATED).withColumn("event_time", event_time)
        )
        if not repaired.filter(isnotnull("event_time")).isEmpty():
            raw.update(lambda _: repaired, UNDATED)
    return repaired.select(*raw.spec.columns)


def merge_transactions(
    raw: Table, messages: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Upsert wide messages by transaction id, and return each id with its `merge_action`.

    The latest message per id replaces all existing rows with that id, in any partition. The lookup
    scans only two columns, and only partitions with changed rows are rewritten. A Bloom filter on
    the incoming ids prunes existing rows before the joins.
    """
    key = "transaction_id"
    day = to_date("event_time").alias("day")
    with raw.exclusive(), Steps(raw.spark) as steps:
        row = struct(*raw.columns()).alias("row")
        latest = steps.store(
            decode_for_table(messages, WIDE_SCHEMA, raw.columns(), keep=["msg_offset"])
            .filter(has_text(key))
            .groupBy(key)
            .agg(max_by(row, "msg_offset").alias("new"))
        )
        bloom_filter = BloomFilter(latest, key)
        matched_keys = steps.store(
            bloom_filter.candidates(raw.read())
            .join(latest, key, "left_semi")
            .select(key, day)
            .distinct()
        )
        needs_update = (count("*") > 1) | bool_or(col("row") != col("new"))
        changed_keys = steps.store(
            bloom_filter.candidates(
                raw.read_all_columns(DaySet.of(matched_keys, "day"))
            )
            .select(key, row)
            .join(latest, key)
            .groupBy(key)
            .agg(needs_update.alias("differs"))
            .filter("differs")
        )
        unchanged_keys = matched_keys.join(changed_keys, key, "left_anti")
        upserts = latest.join(unchanged_keys, key, "left_anti").select("new.*")

        def apply_upserts(existing: DataFrame) -> DataFrame:
            candidates, unmatched = bloom_filter.split(existing)
            retained = unmatched.unionByName(
                candidates.join(changed_keys, key, "left_anti")
            )
            return retained.unionByName(upserts)

        raw.update(
            apply_upserts,
            DaySet.of(matched_keys.join(changed_keys, key, "left_semi"), "day"),
            batch,
        )
        updated = matched_keys.select(
            key, lit("updated").alias("merge_action")
        ).distinct()
        actions = latest.select(key).join(updated, key, "left")
        return steps.keep(actions.fillna("inserted", "merge_action"))


def compact_and_report(
    table: Table,
    file_bytes: int = TARGET_FILE_BYTES,
    days: Days = ALL_DAYS,
    include_unchanged: bool = False,
) -> DataFrame:
    """Compact `days`, and report control totals and before/after file counts per changed partition.

    Partitions are selected by file size, so no others are read unless `include_unchanged` is set.
    """
    table.recover()
    before = materialize(
        table.files_per_day().select("day", col("files").alias("files_before"))
    )
    table.compact(file_bytes, days)
    after = table.files_per_day().select("day", col("files").alias("files_after"))
    file_counts = materialize(
        before.unionByName(after, allowMissingColumns=True)
        .filter(days.covers("day"))
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("files_before", "files_after")))
        .filter(lit(include_unchanged) | (col("files_after") < col("files_before")))
    )

    totals = [count("*").alias("row_count")]
    if "quantity" in table.spec.columns:
        totals.append(F.sum("quantity").alias("total_quantity"))
    if "transaction_id" in table.spec.columns:
        totals.append(count_distinct("transaction_id").alias("distinct_ids"))
    return (
        table.read(DaySet.of(file_counts, "day"))
        .groupBy(to_date(table.spec.day_column).alias("event_date"))
        .agg(*totals)
        .join(file_counts, col("event_date").eqNullSafe(col("day")))
        .drop("day")
    )
