"""Event-time expressions and date filters.

Dates use the session time zone, which `tillhouse.session.prepare_session` sets to UTC.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    isnull,
    lit,
    pmod,
    regexp_replace,
    sequence,
    timestamp_micros,
    to_date,
    unix_date,
    unix_micros,
    weekday,
    when,
)

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_MAX_RANGES = 32
_ISO_8601 = (
    r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null for any other input.

    A plain cast would also accept malformed values such as "10:22" and assign them today's date.
    """
    with_seconds = regexp_replace(text, r"^(.{16})([Z+-])", "$1:00$2")
    parsed = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(text.rlike(_ISO_8601), parsed)


def week_start(column: str) -> Column:
    """Return the Monday of the week containing the date or timestamp."""
    day = to_date(column)
    return date_sub(day, weekday(day))


def bucket_start(column: str, width_us: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of `width_us` microseconds."""
    micros = unix_micros(column)
    return timestamp_micros(micros - pmod(micros, lit(width_us)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / HOUR_US


def midnight(day: date) -> Column:
    """Return the timestamp at the start of the day."""
    return lit(day).cast("timestamp")


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`. Either end may be unbounded.

    Rows with a null date match only when both ends are unbounded.
    """

    first: date | None = None
    last: date | None = None

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        return cls(last - timedelta(days - 1), last)

    @classmethod
    def month_to(cls, last: date) -> Period:
        return cls(last.replace(day=1), last)

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1

    def following(self, days: int) -> Period:
        """Return the period of `days` days immediately after this one."""
        return Period.ending(self.last + timedelta(days), days)

    def within_day_numbers(self, first: float, last: float) -> Period:
        """Intersect with a range of epoch days, ignoring bounds outside Python's date range."""

        def get_bounds(current: date | None, epoch_day: float) -> list[date]:
            ordinal = date(1970, 1, 1).toordinal() + epoch_day
            other = (
                date.fromordinal(int(ordinal))
                if 1 <= ordinal <= date.max.toordinal()
                else None
            )
            return [day for day in (current, other) if day]

        starts = get_bounds(self.first, first)
        ends = get_bounds(self.last, last)
        return Period(max(starts, default=None), min(ends, default=None))

    def each_day(self) -> Column:
        """Return an array column of all dates in the period."""
        return sequence(lit(self.first), lit(self.last))

    def covers(self, column: str) -> Column:
        """Build a range predicate on a date or timestamp column, which Spark can push down."""
        day = col(column).cast("date")
        start_filter = lit(True) if self.first is None else day >= self.first
        return start_filter if self.last is None else start_filter & (day <= self.last)


ALL_DAYS = Period()


def day_number(column: str) -> Column:
    """Convert a date or timestamp column to epoch days (days since 1970-01-01)."""
    return unix_date(to_date(column))


@dataclass(frozen=True)
class DaySet:
    """A set of epoch days as returned by `day_number`, with None representing null dates.

    Integers are used because a faulty clock can produce years outside Python's date range.
    """

    numbers: frozenset[int | None] = frozenset()

    @classmethod
    def of(cls, df: DataFrame, column: str) -> DaySet:
        """Return the column's distinct days. Only one row per day is collected to the driver."""
        days = df.select(day_number(column)).distinct().collect()
        return cls(frozenset(day for (day,) in days))

    def __bool__(self) -> bool:
        return bool(self.numbers)

    def __or__(self, other: DaySet) -> DaySet:
        return DaySet(self.numbers | other.numbers)

    def with_neighbours(self) -> DaySet:
        """Return these days plus the day before and after each."""
        adjacent_days = {
            day + offset for day in self.numbers - {None} for offset in (-1, 1)
        }
        return DaySet(self.numbers | adjacent_days)

    def covers(self, column: str) -> Column:
        """Build a predicate on a date or timestamp column. It is never null, so is safe to negate."""
        if len(self._runs()) <= _MAX_RANGES:
            return self.as_ranges(column)
        return self._or_undated(column, day_number(column).isin(*self.numbers - {None}))

    def as_ranges(self, column: str) -> Column:
        """Express `covers` as range predicates. Works on any source, but is slow with many ranges."""
        day = col(column).cast("date")
        ranges = [
            day.between(_day_number_to_date(first), _day_number_to_date(last))
            for first, last in self._runs()
        ]
        return self._or_undated(column, _any_of(ranges))

    def _or_undated(self, column: str, predicate: Column) -> Column:
        if None in self.numbers:
            return col(column).isNull() | predicate
        return col(column).isNotNull() & predicate

    def _runs(self) -> list[tuple[int, int]]:
        days = self.numbers - {None}
        starts = sorted(day for day in days if day - 1 not in days)
        ends = sorted(day for day in days if day + 1 not in days)
        return list(zip(starts, ends))


UNDATED = DaySet(frozenset({None}))

Days = Period | DaySet


def build_time_range_filter(df: DataFrame, column: str, margin_us: int = 0) -> Column:
    """Build a predicate matching at least the timestamps within `margin_us` of those in `df`.

    Nulls match if `df` has null timestamps. The predicate uses a few ranges, which lets Parquet
    skip row groups and pages. Only one row per distinct hour is collected to the driver.
    """
    micros = unix_micros(column)
    by_hour = df.groupBy(bucket_start(column, HOUR_US).alias("hour"))
    spans = (
        by_hour.agg(F.min(micros) - margin_us, F.max(micros) + margin_us)
        .drop("hour")
        .collect()
    )
    non_null_spans = sorted(span for span in spans if span[0] is not None)
    predicates = [isnull(column)] if len(non_null_spans) < len(spans) else []
    if non_null_spans:
        gaps = [
            (end, start)
            for (_, end), (start, _) in pairwise(non_null_spans)
            if end < start
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        bounds = [
            non_null_spans[0][0],
            *chain.from_iterable(widest_gaps),
            non_null_spans[-1][1],
        ]
        times = [timestamp_micros(lit(bound)) for bound in bounds]
        predicates += [
            col(column).between(*span) for span in zip(times[::2], times[1::2])
        ]
    return _any_of(predicates)


def _day_number_to_date(epoch_day: int) -> Column:
    return date_from_unix_date(lit(epoch_day))


def _any_of(predicates: Sequence[Column]) -> Column:
    """OR the predicates as a balanced tree, since a long chain would overflow the planner's stack."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    mid = len(predicates) // 2
    return _any_of(predicates[:mid]) | _any_of(predicates[mid:])
