"""Message schemas, topics and table specs for the lakehouse. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from tillhouse.functions.money import MONEY

Columns = Mapping[str, str]


def as_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


class EvolvedField(NamedTuple):
    """The data type and JSON path of a field that producers added after the tables were created."""

    kind: str
    path: str


@dataclass(frozen=True, eq=False)
class MessageSchema:
    """The schema of a JSON message: its keys, their data types, and the event time key.

    Its `later_fields` are ingested only after their columns have been added to the raw table.
    """

    keys: Columns
    time_key: str
    later_fields: Mapping[str, EvolvedField] = field(default_factory=dict)

    @property
    def columns(self) -> Columns:
        """The decoded columns. A time key other than `event_time` is also kept as `time_text`."""
        if self.time_key == "event_time":
            return {**self.keys, "event_time": "timestamp"}
        data_cols = {
            key: data_type
            for key, data_type in self.keys.items()
            if key != self.time_key
        }
        return {**data_cols, "time_text": "string", "event_time": "timestamp"}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name and columns, and the date or timestamp column used to partition it by day.

    Files are `sorted_by` the lookup keys of streaming jobs, so that scans can skip pages.
    """

    namespace: str
    name: str
    columns: Columns
    day_column: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def qualified_name(self) -> str:
        return f"{self.namespace}.{self.name}"


# Messages: wide transactions from newer tills, narrow ones from older tills, and store stock levels.

MESSAGE_COLUMNS = {
    "msg_offset": "bigint",
    "broker_time": "timestamp",
    "payload": "binary",
}
# Offsets are unique only within a topic partition.
MESSAGE_KEY = {"msg_partition": "int", "msg_offset": "bigint"}

WIDE_SCHEMA = MessageSchema(
    keys={
        "transaction_id": "string",
        "store_id": "string",
        "event_time": "string",
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "quantity": "int",
        "unit_price": "double",
        "total_amount": "double",
        "payment_method": "string",
        "customer_id": "string",
    },
    time_key="event_time",
    later_fields={
        "lane": EvolvedField("int", "$.device.lane"),
        "offline": EvolvedField("boolean", "$.offline"),
        "tags": EvolvedField("array<string>", "$.tags"),
    },
)
NARROW_SCHEMA = MessageSchema(
    keys={
        "store_id": "int",
        "product": "string",
        "quantity": "int",
        "price": "double",
        "total_amount": "double",
        "timestamp": "string",
    },
    time_key="timestamp",
)
STOCK_SCHEMA = MessageSchema(
    keys={
        "store_id": "int",
        "product": "string",
        "new_stock_level": "int",
        "timestamp": "string",
    },
    time_key="timestamp",
)

POS_TOPIC = "pos_messages"
TILL_TOPIC = "till_messages"
INVENTORY_TOPIC = "inventory_messages"
TOPIC_SCHEMAS = {
    POS_TOPIC: WIDE_SCHEMA,
    TILL_TOPIC: NARROW_SCHEMA,
    INVENTORY_TOPIC: STOCK_SCHEMA,
}

# Raw tables: one row per message, including invalid ones.

POS_TRANSACTIONS = TableSpec(
    "raw", "pos_transactions", WIDE_SCHEMA.columns, "event_time"
)
TILL_TRANSACTIONS = TableSpec(
    "raw", "till_transactions", NARROW_SCHEMA.columns, "event_time"
)
INVENTORY_UPDATES = TableSpec(
    "raw", "inventory_updates", STOCK_SCHEMA.columns, "event_time"
)
RAW_TABLES = {
    POS_TOPIC: POS_TRANSACTIONS,
    TILL_TOPIC: TILL_TRANSACTIONS,
    INVENTORY_TOPIC: INVENTORY_UPDATES,
}
POS_BACKFILL = TableSpec(
    "raw", "pos_backfill", {**MESSAGE_KEY, **WIDE_SCHEMA.columns}, "event_time"
)
ALL_TRANSACTIONS = TableSpec(
    "raw",
    "all_transactions",
    {"topic": "string", **MESSAGE_KEY, "shape": "string", **WIDE_SCHEMA.columns},
    "event_time",
)

# Archives: old partitions of a raw table, with the number of the run that archived each row.

ARCHIVES = {
    raw: TableSpec(
        "archive",
        f"archived_{raw.name}",
        {**raw.columns, "archive_run": "bigint"},
        raw.day_column,
    )
    for raw in (POS_TRANSACTIONS, TILL_TRANSACTIONS)
}

# Clean tables: validated or deduplicated transactions.

ACCEPTED_TRANSACTIONS = TableSpec(
    "clean", "accepted_transactions", WIDE_SCHEMA.columns, "event_time"
)
QUARANTINE = TableSpec(
    "clean",
    "quarantine",
    {**MESSAGE_KEY, **MESSAGE_COLUMNS, "reason": "string"},
    "broker_time",
)
LATEST_TRANSACTIONS = TableSpec(
    "clean",
    "latest_transactions",
    {**WIDE_SCHEMA.columns, "copies": "bigint"},
    "event_time",
)
DISTINCT_TRANSACTIONS = TableSpec(
    "clean",
    "distinct_transactions",
    WIDE_SCHEMA.columns,
    "event_time",
    sorted_by=("event_time",),
)

# Marts. Those that streams update incrementally store money as decimals to avoid rounding errors.

DAILY_SALES_SUMMARY = TableSpec(
    "marts",
    "daily_sales_summary",
    {
        "store_id": "string",
        "sale_date": "date",
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "total_quantity": "bigint",
        "total_sales": "double",
        "transaction_count": "bigint",
    },
    "sale_date",
)
DAILY_TILL_SALES = TableSpec(
    "marts",
    "daily_till_sales",
    {
        "store_id": "int",
        "product": "string",
        "sale_date": "date",
        "total_quantity": "bigint",
        "total_sales": MONEY,
    },
    "sale_date",
)
UNIFIED_DAILY_SALES = TableSpec(
    "marts",
    "unified_daily_sales",
    {
        "store_id": "int",
        "product": "string",
        "sale_date": "date",
        "total_quantity": "bigint",
        "total_sales": "double",
        "wide_rows": "bigint",
        "narrow_rows": "bigint",
    },
    "sale_date",
)
CURRENT_STOCK = TableSpec(
    "marts",
    "current_stock",
    {
        "store_id": "int",
        "product": "string",
        "new_stock_level": "int",
        "event_time": "timestamp",
    },
    sorted_by=("store_id",),
)
DAILY_STOCK = TableSpec(
    "marts",
    "daily_stock",
    {
        "store_id": "int",
        "product": "string",
        "stock_date": "date",
        "closing_stock": "int",
        "reading_time": "timestamp",
        "days_stale": "int",
    },
    "stock_date",
)
PRODUCTS = TableSpec(
    "marts",
    "products",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "name_count": "bigint",
        "store_count": "bigint",
    },
)
CUSTOMER_SCORES = TableSpec(
    "marts",
    "customer_scores",
    {
        "customer_id": "string",
        "recency_days": "int",
        "active_days": "bigint",
        "total_spend": "double",
        "recency_score": "int",
        "frequency_score": "int",
        "spend_score": "int",
    },
)
CUSTOMER_SKETCHES = TableSpec(
    "marts",
    "customer_sketches",
    {"store_id": "string", "sale_date": "date", "customers": "binary"},
    "sale_date",
)

# Live tables: the output and state of the streaming jobs.

STORE_MINUTE_SALES = TableSpec(
    "live",
    "store_minute_sales",
    {
        "store_id": "string",
        "window_start": "timestamp",
        "transaction_count": "bigint",
        "total_quantity": "bigint",
        "total_sales": MONEY,
    },
    "window_start",
)
PRODUCT_WINDOW_UNITS = TableSpec(
    "live",
    "product_window_units",
    {"window_start": "timestamp", "product_id": "string", "total_quantity": "bigint"},
    "window_start",
)
LOW_STOCK_ALERTS = TableSpec(
    "live",
    "low_stock_alerts",
    {
        **MESSAGE_KEY,
        "store_id": "int",
        "product": "string",
        "event_time": "timestamp",
        "new_stock_level": "int",
        "previous_level": "int",
    },
)
LAST_ACCEPTED_READINGS = TableSpec(
    "live", "last_accepted_readings", CURRENT_STOCK.columns, sorted_by=("store_id",)
)
VISITS_BY_DAY = TableSpec(
    "live",
    "visits_by_day",
    {
        "customer_id": "string",
        "store_id": "string",
        "visit_start": "timestamp",
        "visit_end": "timestamp",
        "transaction_count": "bigint",
        "total_sales": MONEY,
    },
    "visit_start",
)
MATCH_HISTORY = TableSpec(
    "live",
    "match_history",
    {
        "is_sale": "boolean",
        **MESSAGE_KEY,
        "store_id": "int",
        "product": "string",
        "event_time": "timestamp",
        "units": "int",
    },
    "event_time",
    sorted_by=("event_time",),
)
SALE_STOCK_MATCHES = TableSpec(
    "live",
    "sale_stock_matches",
    {
        "sale_partition": "int",
        "sale_offset": "bigint",
        "stock_partition": "int",
        "stock_offset": "bigint",
        "store_id": "int",
        "product": "string",
        "sale_time": "timestamp",
        "quantity": "int",
        "reading_time": "timestamp",
        "new_stock_level": "int",
    },
    "sale_time",
)
BEST_SELLER_COUNTERS = TableSpec(
    "live", "best_seller_counters", {"product_id": "string", "messages": "bigint"}
)

# Model outputs.

STORE_SALES_FORECAST = TableSpec(
    "models",
    "store_sales_forecast",
    {
        "store_id": "string",
        "sale_date": "date",
        "baseline_revenue": "double",
        "predicted_revenue": "double",
    },
)
PRODUCT_DEMAND_FORECAST = TableSpec(
    "models",
    "product_demand_forecast",
    {
        "store_id": "int",
        "product": "string",
        "last_week_units": "bigint",
        "predicted_units": "double",
    },
)
SEGMENT_PROFILES = TableSpec(
    "models",
    "segment_profiles",
    {"segment": "int", "category": "string", "mean_share": "double"},
)
RECOMMENDATIONS = TableSpec(
    "models",
    "recommendations",
    {"customer_id": "string", "pick_rank": "int", "product_id": "string"},
)
LAPSE_SCORES = TableSpec(
    "models",
    "lapse_scores",
    {"customer_id": "string", "active_days": "bigint", "lapse_probability": "double"},
)

# Smoke test table for checking that a warehouse is writable and readable.

LOAD_CHECK = TableSpec(
    "retail", "load_check", {"id": "bigint", "name": "string", "ts": "timestamp"}
)

# Releases: the blue/green tables (sides a and b) behind the shared views, and each day's active side.

RELEASE_TABLES = {
    spec: {
        side: TableSpec(
            "releases", f"{spec.name}_{side}", spec.columns, spec.day_column
        )
        for side in "ab"
    }
    for spec in (POS_TRANSACTIONS, DAILY_SALES_SUMMARY)
}
RELEASED_DAYS = TableSpec(
    "releases", "released_days", {"day": "int", "side": "string", "version": "bigint"}
)

# All table specs above, keyed by qualified name, such as "raw.pos_transactions".
TABLES = {
    spec.qualified_name: spec
    for group in (dict(globals()), ARCHIVES, *RELEASE_TABLES.values())
    for spec in group.values()
    if type(spec) is TableSpec
}
