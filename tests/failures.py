"""Fault injection for simulating a job that fails mid-write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import Column

from tillhouse.sources.parquet import ParquetTable


class InjectedFailure(Exception):
    """Raised deliberately by a test to simulate a failure."""


@contextmanager
def fail_on_insert(number: int = 1, keep: Column | None = None) -> Iterator[None]:
    """Fail right after the nth insert into any table, filtering that insert by `keep` if given."""
    original_insert = ParquetTable._insert
    call_counter = count(1)

    def failing_insert(table, rows, *args, **kwargs):
        if next(call_counter) != number:
            return original_insert(table, rows, *args, **kwargs)
        original_insert(
            table, rows if keep is None else rows.filter(keep), *args, **kwargs
        )
        raise InjectedFailure

    with patch.object(ParquetTable, "_insert", failing_insert):
        yield
