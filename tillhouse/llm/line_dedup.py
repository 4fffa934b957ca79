"""Removing the lines that repeat an earlier line of the corpus, exactly or nearly."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import bind
from tillhouse.llm.edit_join import find_duplicate_lines
from tillhouse.sources.files import materialize

_TRIM_CHARS = " \t\r\v\f"
_REMOVED_TYPE = (
    "array<struct<position: int, source_id: long, source_position: int, edits: int>>"
)


def dedupe_lines(
    docs: DataFrame, min_edits: int = 2, min_length: int = 20, edit_percent: int = 10
) -> DataFrame:
    """Remove each line that is within its threshold of edits of an earlier one, in any document.

    The threshold is `edit_percent` of the line's own length, rounded down, and at least
    `min_edits`, so that a long line with a changed word still counts as a repeat.

    Lines end at line feeds, are compared without the white space at their ends, and are ordered by
    `doc_id` and position. Lines of under `min_length` characters must be equal to match, as a few
    edits would turn them into anything. Blank lines always stay.

    Returns every input row with its columns, `text` without those lines, and `removed_lines`: for
    each its `position` (from 0), the `source_id` and `source_position` of a line that it repeats,
    and the `edits` between them. An input column of that name is replaced. A null text stays null.
    A null id comes first, and texts under one id are ordered by hash. Rows that repeat both id and
    text are one document and get one result. An empty table gives no rows.
    """
    document = [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]
    lines = (
        docs.select(*document, "text")
        .select(
            "doc_id",
            "version",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .filter(col("line").rlike(r"\S"))
        .select(
            struct("doc_id", "version", "position").alias("place"),
            btrim(make_valid_utf8("line"), lit(_TRIM_CHARS)).alias("line"),
        )
    )
    removal = struct("place.position", "source.doc_id", "source.position", "edits")
    key = f"document_{uuid4().hex}"
    removed = f"removed_{uuid4().hex}"
    # Stored with its size known, so that the documents aren't shuffled for a few removals.
    removals = materialize(
        find_duplicate_lines(lines, min_edits, min_length, edit_percent)
        .groupBy(struct("place.doc_id", "place.version").alias(key))
        .agg(sort_array(collect_set(removal)).cast(_REMOVED_TYPE).alias(removed))
    )
    shortened = _remove_lines(col("text"), col(removed)["position"])
    return (
        docs.withColumn(key, struct(*document))
        .join(removals, key, "left")
        .withColumn(
            "text", when(col(removed).isNull(), col("text")).otherwise(shortened)
        )
        .withColumn("removed_lines", coalesce(removed, array()))
        .drop(key, removed)
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), positions)
        return concat_ws("\n", transform(kept, lambda position: lines[position]))

    return bind(split(text, "\n"), remaining)
