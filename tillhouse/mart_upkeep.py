"""Keep daily sales marts in sync with their raw tables and archives.

A mart records the version of each raw day partition it was aggregated from. Any later change, such
as a late batch, merge, repair or rollback, is detected as a version mismatch.
"""

import logging

from tillhouse.functions.times import ALL_DAYS, DaySet
from tillhouse.schemas import TableSpec
from tillhouse.sources.tables import OTHER_WRITES_KEY, TableSnapshot, Progress, Table
from tillhouse.workspace import SALES_MARTS, Workspace

log = logging.getLogger(__name__)


def rebuild(work: Workspace, spec: TableSpec) -> Table:
    """Fully rebuild the mart. Safe to run concurrently with ingestion."""
    raw_spec, aggregate = SALES_MARTS[spec]
    work.require(raw_spec)
    mart = work.lake.table(spec)
    # Lock the mart first, so that no stream can write a batch missing from the raw snapshot.
    with mart.exclusive(), work.history(raw_spec) as raw:
        log.info(
            "Rebuilding %s from all of %s.",
            spec.qualified_name,
            raw_spec.qualified_name,
        )
        mart.overwrite(aggregate(raw.read(ALL_DAYS)), _source_progress(raw))
    return mart


def refresh(work: Workspace, spec: TableSpec) -> DaySet:
    """Recompute changed partitions, drop those with no raw rows, and return all affected days."""
    raw_spec, aggregate = SALES_MARTS[spec]
    work.require(raw_spec)
    mart = work.lake.table(spec)
    with mart.exclusive(), work.history(raw_spec) as raw:
        previous = mart.progress()
        current = _source_progress(raw)
        changed = {
            day
            for day in raw.versions
            if previous.get(_day_progress_key(day)) != current[_day_progress_key(day)]
        }
        days = DaySet(
            frozenset(changed | (mart.day_versions().keys() - raw.versions.keys()))
        )
        if days or previous != current:
            log.info(
                "Refreshing %d days of %s.", len(days.numbers), spec.qualified_name
            )
            mart.overwrite_days(aggregate(raw.read(days)), days, current)
    return days


def is_stale(mart: Table, raw: Table) -> bool:
    """Return whether the mart is new or missing any raw table write, without listing files."""
    mart_progress = mart.progress()
    return not (
        mart_progress
        and _rename_progress_keys(raw.progress()).items() <= mart_progress.items()
    )


def _source_progress(raw: TableSnapshot) -> Progress:
    return _rename_progress_keys(raw.progress) | {
        _day_progress_key(day): version for day, version in raw.versions.items()
    }


def _rename_progress_keys(raw_progress: Progress) -> dict[str, int]:
    """Prefix the raw table's write counter key to avoid a collision with the mart's own."""
    return {
        f"raw {key}" if key == OTHER_WRITES_KEY else key: n
        for key, n in raw_progress.items()
    }


def _day_progress_key(day: int | None) -> str:
    return f"raw day {day}"
