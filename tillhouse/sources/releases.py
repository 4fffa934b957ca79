"""Publish Parquet tables for SQL and dashboard clients that read at any time without locking.

Releases are blue-green per day partition, using sides "a" and "b". Changed partitions are written
to their inactive side, then a single catalog update switches the transactions and their mart
atomically. Release cost scales with the changed partitions, and each has at most two copies.
"""

from collections.abc import Mapping
from typing import NamedTuple

from tillhouse.functions.times import DaySet
from tillhouse.operators.marts import wide_daily_sales
from tillhouse.schemas import (
    DAILY_SALES_SUMMARY,
    POS_TRANSACTIONS,
    RELEASE_TABLES,
    RELEASED_DAYS,
    TableSpec,
    as_ddl,
)
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import TableSnapshot

SHARED_NAMESPACE = "shared"


class _ReleaseState(NamedTuple):
    side: str
    version: int


def publish(lake: Lakehouse, raw: TableSnapshot) -> None:
    """Publish a transactions snapshot and the mart aggregated from it to the `shared` views."""
    index = lake.table(RELEASED_DAYS)
    with index.exclusive():
        current = {
            day: _ReleaseState(side, version)
            for day, side, version in index.read().collect()
        }
        if current:
            # An interrupted run may have recorded its release without switching the view.
            _switch_release_view(lake, current)

        def get_target_state(day: int | None, version: int) -> _ReleaseState:
            side, current_version = current.get(day, ("b", None))
            return _ReleaseState(
                side if current_version == version else {"a": "b", "b": "a"}[side],
                version,
            )

        target = {
            day: get_target_state(day, version) for day, version in raw.versions.items()
        }
        changed = {
            day: state.side
            for day, state in target.items()
            if state != current.get(day)
        }
        for side in sorted(set(changed.values())):
            days = DaySet(frozenset(day for day in changed if changed[day] == side))
            transactions = lake.table(RELEASE_TABLES[POS_TRANSACTIONS][side])
            transactions.overwrite_days(raw.read(days), days)
            mart = lake.table(RELEASE_TABLES[DAILY_SALES_SUMMARY][side])
            mart.overwrite_days(wide_daily_sales(transactions.read(days)), days)
        rows = [(day, *state) for day, state in target.items()]
        index.overwrite(
            lake.spark.createDataFrame(rows, as_ddl(index.spec.columns)).coalesce(1)
        )
        _switch_release_view(lake, target)


def shared_name(lake: Lakehouse, spec: TableSpec) -> str:
    return f"{lake.namespace(SHARED_NAMESPACE)}.{spec.name}"


def _switch_release_view(
    lake: Lakehouse, release: Mapping[int | None, _ReleaseState]
) -> None:
    """Redefine the pointer view that both shared views use to look up each day's active side."""
    lake.create_namespace(SHARED_NAMESPACE)
    pointer_view = shared_name(lake, RELEASED_DAYS)
    values_sql = "".join(
        f", ({'NULL' if day is None else day}, '{state.side}')"
        for day, state in release.items()
    )
    # Replacing a view drops it first, so a concurrent reader could find it missing.
    command = "ALTER" if lake.spark.catalog.tableExists(pointer_view) else "CREATE"
    lake.spark.sql(
        f"{command} VIEW {pointer_view} AS SELECT date_from_unix_date(day) AS day, side "
        f"FROM VALUES (0, NULL){values_sql} AS days (day, side) WHERE side IS NOT NULL"
    )
    for spec, specs_by_side in RELEASE_TABLES.items():
        tables = {
            side: lake.table(side_spec) for side, side_spec in specs_by_side.items()
        }
        view_sql = " UNION ALL ".join(
            f"SELECT {', '.join(spec.columns)} FROM {table.name} LEFT SEMI JOIN {pointer_view} "
            f"ON day <=> {table.day_filter_column} AND side = '{side}'"
            for side, table in tables.items()
        )
        lake.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {shared_name(lake, spec)} AS {view_sql}"
        )
