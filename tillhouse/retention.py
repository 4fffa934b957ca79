"""Data retention: archive old partitions, roll back a bad load, and erase a customer's id.

Each operation rewrites only the affected day partitions and is safe to rerun, even after a crash.
"""

import re
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    encode,
    lit,
    nullif,
    regexp_replace,
    to_date,
)

from tillhouse import schemas
from tillhouse.functions.times import Days, DaySet, Period
from tillhouse.sources.files import materialize
from tillhouse.sources.lakehouse import Lakehouse, TableNotFoundError
from tillhouse.sources.tables import Batch, TableSnapshot, Table

_ARCHIVING = "archiving"
_LOAD_COLUMN = "load_name"


def archive_days(raw: Table, archive: Table, keep_from: date) -> None:
    """Move rows dated before `keep_from` to the archive. Rows with a null date are not moved.

    Each run appends rows to the archive with its run number, then deletes them from the raw table,
    which commits that number. `with_archive` ignores the archived copies until that commit.
    """
    with raw.exclusive(), archive.exclusive():
        archive.add_columns(raw.columns())
        while True:
            batch = Batch(_ARCHIVING, raw.progress().get(_ARCHIVING, -1) + 1)
            expired_df = raw.read_all_columns(Period(last=keep_from - timedelta(1)))
            days = DaySet.of(expired_df, raw.spec.day_column)
            if not days and not archive.holds(batch):
                return
            archive.append(
                expired_df.withColumn("archive_run", lit(batch.number)), batch
            )
            # Late rows may have arrived since an interrupted run. The next iteration moves them.
            archived_df = archive.read_all_columns().filter(
                col("archive_run") == batch.number
            )
            _delete_rows(raw, archived_df.select(*raw.columns()), batch)


def with_archive(raw: TableSnapshot, archive: TableSnapshot) -> TableSnapshot:
    """Return a snapshot that unions a raw table with its archived rows."""
    is_archived = col("archive_run") <= raw.progress.get(_ARCHIVING, -1)

    def read(days: Days) -> DataFrame:
        return raw.read(days).unionByName(
            archive.read(days).filter(is_archived).drop("archive_run")
        )

    versions = {
        day: raw.versions.get(day, 0) ^ archive.versions.get(day, 0)
        for day in {*raw.versions, *archive.versions}
    }
    return TableSnapshot(read, raw.progress, versions)


def append_load(raw: Table, df: DataFrame, load_name: str) -> None:
    """Append rows tagged with a load name for later rollback. Each name is loaded only once."""
    if not re.fullmatch(r"\w+", load_name, re.ASCII):
        raise ValueError("A load's name may hold only letters, digits and underscores.")
    raw.add_columns({_LOAD_COLUMN: "string"})
    raw.append(
        df.withColumn(_LOAD_COLUMN, lit(load_name)), Batch(f"load-{load_name}", 0)
    )


def remove_load(table: Table, load_name: str) -> DataFrame:
    """Delete a named load's rows and return the `removed_rows` count per store and `sale_date`."""
    with table.exclusive():
        has_load_column = _LOAD_COLUMN in table.columns()
        is_in_load = (
            col(_LOAD_COLUMN).eqNullSafe(load_name) if has_load_column else lit(False)
        )
        removed_counts_df = materialize(
            table.read_all_columns()
            .filter(is_in_load)
            .groupBy("store_id", to_date(table.spec.day_column).alias("sale_date"))
            .agg(count("*").alias("removed_rows"))
        )
        if days := DaySet.of(removed_counts_df, "sale_date"):
            table.update(lambda df: df.filter(~is_in_load), days)
    return removed_counts_df


def erase_card(lakehouse: Lakehouse, card: str) -> DataFrame:
    """Erase a loyalty card id from every warehouse table that contains customer ids.

    Transactions are kept with a null id, so totals are unchanged. Customer-level rows are deleted,
    and the id is redacted from quarantined payloads. Returns, per `table_name` and `event_date`,
    the `erased_rows`, the remaining `row_count` and `id_rows`, and whether the partition was
    `rewritten`. Raises if staging files left behind by an earlier job still contain the id.
    """
    if not card:
        raise ValueError("The card must not be empty.")
    tables = [
        lakehouse.table(spec)
        for spec in schemas.TABLES.values()
        if {"customer_id", "payload"} & spec.columns.keys() and lakehouse.has(spec)
    ]
    if not tables:
        raise TableNotFoundError(
            f"{lakehouse.warehouse} has no table with customer ids."
        )
    report_df = reduce(
        DataFrame.union, [_erase_card_from_table(table, card) for table in tables]
    )
    for table in tables:
        if (
            orphan := table.leftovers()
            .filter(_contains_card(table, card))
            .select("path")
            .first()
        ):
            raise RuntimeError(
                f"A stopped job left the id in {orphan.path}. Remove that folder."
            )
    return report_df


def _delete_rows(raw: Table, delete_df: DataFrame, batch: Batch) -> None:
    days = DaySet.of(delete_df, raw.spec.day_column)
    deletes_all = raw.read(days).count() == delete_df.count()
    raw.update(
        lambda df: df.limit(0) if deletes_all else df.exceptAll(delete_df), days, batch
    )


def _contains_card(table: Table, card: str) -> Column:
    if "customer_id" in table.spec.columns:
        return col("customer_id").eqNullSafe(card)
    return coalesce(
        _payload_as_single_byte_text().rlike(_card_id_pattern(card)), lit(False)
    )


def _exclude_card_rows(df: DataFrame, table: Table, card: str) -> DataFrame:
    if "payload" in df.columns:
        redacted = regexp_replace(
            _payload_as_single_byte_text(), _card_id_pattern(card), ""
        )
        return df.withColumn("payload", encode(redacted, "ISO-8859-1"))
    if "transaction_id" in df.columns:
        return df.withColumn("customer_id", nullif("customer_id", lit(card)))
    return df.filter(~_contains_card(table, card))


def _payload_as_single_byte_text() -> Column:
    """Decode one character per byte, since a quarantined payload may not be valid UTF-8."""
    return decode("payload", "ISO-8859-1")


def _card_id_pattern(card: str) -> str:
    return r"(?<!\w)" + "".join(rf"\x{byte:02x}" for byte in card.encode()) + r"(?!\w)"


def _erase_card_from_table(table: Table, card: str) -> DataFrame:
    day_col = table.spec.day_column
    event_date = (to_date(day_col) if day_col else lit(None).cast("date")).alias(
        "event_date"
    )
    id_col = "customer_id" if "customer_id" in table.spec.columns else lit(None)
    with table.exclusive():
        old_versions = table.day_versions()
        card_df = table.read().filter(_contains_card(table, card))
        erased_df = materialize(
            card_df.groupBy(event_date).agg(count("*").alias("erased_rows"))
        )
        if days := DaySet.of(erased_df, "event_date"):
            table.update(
                lambda df: _exclude_card_rows(df, table, card),
                days if day_col else None,
            )
        rewritten = DaySet(
            frozenset(dict(old_versions.items() - table.day_versions().items()))
        )
        count_exprs = [count("*").alias("row_count"), count(id_col).alias("id_rows")]
        remaining_df = materialize(table.read().groupBy(event_date).agg(*count_exprs))
    metric_cols = ("erased_rows", "row_count", "id_rows")
    return (
        erased_df.unionByName(remaining_df, allowMissingColumns=True)
        .groupBy(lit(table.spec.qualified_name).alias("table_name"), "event_date")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols))
        .withColumn("rewritten", rewritten.covers("event_date"))
    )
