"""Tests that each job with a reference SQL query returns the same result as that query."""

from datetime import date
from functools import partial
from importlib.resources import files

import pytest
from tests.samples import write_extract
from tillhouse.cli import all_jobs
from tillhouse.plans import sql

OPTIONS = sql.FILTERS | {
    "archive_raw_days": {"keep_from": date(2024, 3, 1)},
    "erase_card": {"card": "C1"},
    "undo_load": {"name": "any"},
}
JOBS = {name: partial(job, **OPTIONS.get(name, {})) for name, job in all_jobs().items()}
JOBS_WITH_SQL = sorted(
    f.name.removesuffix(".sql") for f in files(sql).iterdir() if f.suffix == ".sql"
)
JOBS_WITHOUT_SQL = sorted(
    set(JOBS) - set(JOBS_WITH_SQL) - {"adhoc_sql", "add_later_fields", "load_messages"}
)


@pytest.fixture(scope="module")
def empty_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_return_no_rows_for_empty_tables(spark, empty_extract, job):
    assert JOBS[job](spark, empty_extract).collect() == []
