"""DuckDB reference queries used to validate job output.

The queries read an extract's tables by name, with 2024-03-31 as the reporting date and default
options except for `FILTERS`. They prioritize clarity and correctness over scalability.
"""

import re
from datetime import date
from importlib.resources import files

# Dashboard filters applied by three of the reference queries.
_STORES = (4100, 10001, 10002)
FILTERS = {
    "sales_by_store": dict(start=date(2024, 2, 1)),
    "daily_breakdown_filtered": dict(
        start=date(2024, 3, 1), end=date(2024, 3, 31), stores=_STORES
    ),
    "refresh_sales_dashboard": dict(
        start=date(2024, 2, 1), end=date(2024, 2, 29), stores=_STORES
    ),
}

# CTEs in `shared/`, each listed after its dependencies.
_SHARED_CTES = (
    "pos_lines",
    "till_lines",
    "till_mart",
    "stock_lines",
    "stock_readings",
    "basket_items",
    "basket_pairs",
    "message_bodies",
    "message_values",
    "pos_decoded",
    "till_decoded",
    "stock_decoded",
)


def load_check_sql(name: str) -> str:
    """Load the query in `<name>.sql` along with the shared CTEs it requires."""
    return prepend_shared_ctes(
        (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement depends on, directly or transitively."""
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            body = (files(__package__) / "shared" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{name} AS (\n{body})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
