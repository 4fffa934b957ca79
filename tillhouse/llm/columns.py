"""Column expressions and join helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    from_json,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    transform,
    translate,
    xxhash64,
)

from tillhouse.session import shuffle_partitions


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, so that results are independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does no subexpression elimination inside lambdas and would recompute it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def complex_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a literal of nested arrays, maps and structs, which Spark parses once while planning."""
    return from_json(lit(json.dumps(value)), data_type)


def explode_range(count: Column) -> Column:
    """Generate one row per integer from 0 to `count` - 1. `count` must be positive."""
    return explode(sequence(lit(0), count.cast("int") - 1))


def hash_bucket(n_buckets: Column, *keys: Column | str) -> Column:
    """Hash the keys to a bucket from 0 to `n_buckets` - 1. Deterministic across task retries."""
    return pmod(xxhash64(*keys), n_buckets).cast("int")


def hint_hash_join(df: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Hint a shuffle hash join on the narrow, materialised side to avoid sorting the large side.

    The hash table can't spill, so the rows are counted first. If they average more than
    `rows_per_task` per shuffle partition, the hint is omitted in favour of a sort-merge join.
    """
    fits_in_memory = df.count() <= rows_per_task * shuffle_partitions(df.sparkSession)
    return df.hint("shuffle_hash") if fits_in_memory else df
