"""Builders for small test inputs. All IDs, names and malformed payloads are synthetic."""

import json
import random
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import MONEY
from tillhouse.schemas import (
    MESSAGE_COLUMNS,
    RAW_TABLES,
    TOPIC_SCHEMAS,
    Columns,
    MessageSchema,
)
from tillhouse.sources.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(38, 2),
}

at = datetime.fromisoformat


def arrow_table(columns: Columns, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples in column order or mappings (missing columns are null)."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(columns, rows))


def messages(
    spark: SparkSession,
    payloads: Iterable[Mapping | bytes | None],
    first_offset: int = 0,
    arrival_time: str = "2024-04-20",
) -> DataFrame:
    """Build a DataFrame of messages with consecutive offsets, serializing mappings as JSON."""
    rows = [
        (offset, at(arrival_time), _encode_payload(body))
        for offset, body in enumerate(payloads, first_offset)
    ]
    return create_df(spark, MESSAGE_COLUMNS, rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    column_names = columns or df.columns
    rows = (tuple(row) for row in df.select(*column_names).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def files_by_partition(table: Table) -> dict[str, set[str]]:
    """Return a Parquet table's file paths, grouped by partition value."""
    partition_files = defaultdict(set)
    for path in Path(table.location().removeprefix("file:")).rglob("*.parquet"):
        partition_files[path.parent.name.partition("=")[2]].add(str(path))
    return dict(partition_files)


def write_extract(
    output_dir: Path, tables: Mapping[str, Iterable[Mapping | Sequence]]
) -> str:
    """Write a Parquet extract. Tables missing from `tables` are written empty."""
    schemas = {spec.name: spec.columns for spec in RAW_TABLES.values()}
    for name, columns in (schemas | dict.fromkeys(RAW_TABLES, MESSAGE_COLUMNS)).items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate random low-cardinality tables with many ties, duplicates, nulls and boundary values.

    A third of each table consists of duplicates of a single row.
    """
    rng = random.Random(seed)
    tables = {}
    for topic, spec in RAW_TABLES.items():
        rows = [
            _generate_edge_case_row(rng, spec.columns["store_id"]) for _ in range(1500)
        ]
        tables[spec.name] = (
            rows + [next(row for row in rows if None not in row.values())] * 750
        )
        payloads = [
            _generate_edge_case_payload(rng, row, TOPIC_SCHEMAS[topic])
            for row in rows[::5]
        ]
        payloads += rng.choices(payloads, k=60) + [payloads[0]] * 180
        rng.shuffle(payloads)
        tables[topic] = [
            (3 * n, at("2024-03-31T23:00") + timedelta(minutes=30 * n), payload)
            for n, payload in enumerate(payloads)
        ]
    return tables


# Eight Mondays, plus the dates on either side of each reporting period boundary.
_DAYS = [at("2024-01-08") + timedelta(weeks=week) for week in range(8)] + [
    at(f"2024-{day}")
    for day in (
        "01-07",
        "02-01",
        "02-29",
        "03-01",
        "03-03",
        "03-04",
        "03-30",
        "03-31",
        "04-01",
    )
]
_TIMES_OF_DAY = [
    *(timedelta(minutes=minutes) for minutes in (0, 10, 30, 60, 720, 1410, 1430)),
    *(timedelta(minutes=minutes, microseconds=1) for minutes in (0, 10, 30, 720)),
    timedelta(days=1, microseconds=-1),
]
_OUTLIER_TIMESTAMPS = [
    at("1500-06-01"),
    at("1969-12-31T23:59:59.5"),
    at("2031-07-19"),
    at("9999-01-01"),
]
_AMOUNTS = [
    0.0,
    0.1 + 0.2,
    1.005,
    2.675,
    -2.675,
    0.125,
    19.99,
    4e10,
    1e16,
    -1e18,
    float("nan"),
]
_NAMES = [
    "tea",
    "Tea ",
    "TEA\u00a0 bags",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f37f",
    "",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"[{}]",
    b'{"store_id": 4100',
    b"\x80\xff",
    b"lane ok",
]


def _generate_edge_case_row(rng: random.Random, store_id_type: str) -> dict:
    def pick(common_values: Sequence, edge_cases: Sequence = ()):
        return rng.choice([*edge_cases, None] if rng.random() < 0.12 else common_values)

    event_time = pick(
        [rng.choice(_DAYS) + rng.choice(_TIMES_OF_DAY)],
        [*_OUTLIER_TIMESTAMPS, None, None],
    )
    quantity = pick([1, 1, 2, 3, -1], [0, 1000, 1001, 2**31 - 1, -(2**31)])
    price = pick([1.5, 2.0, 2.25], _AMOUNTS)
    stores = [4100, 4100, 10001, 7]
    product_name = pick(_NAMES[:3], _NAMES)
    return {
        "transaction_id": pick([f"T{rng.randrange(900)}"], [""]),
        "store_id": (
            pick(stores)
            if store_id_type == "int"
            else pick(
                [str(store) for store in stores],
                [" 4100 ", "007", "web", "", "1234567890"],
            )
        ),
        "event_time": event_time,
        "time_text": pick(
            ["2024-03-01T23:30:00-05:00", "2024-03-03"], ["2024-02-30", "10:22"]
        ),
        "product": product_name,
        "product_name": product_name,
        "product_id": pick([f"P{rng.randrange(8)}"], ["", "\uff5e", "\U0001f37f"]),
        "category": pick(["Drinks", "Snacks"], ["", " Drinks"]),
        "quantity": quantity,
        "price": price,
        "unit_price": price,
        "total_amount": pick([(price or 0) * min(abs(quantity or 0), 3)], _AMOUNTS),
        "payment_method": pick(["card", "cash"]),
        "customer_id": pick(["C0", f"C{rng.randrange(25)}"], [""]),
        "new_stock_level": pick([0, 3, 5, 6, 40], [-2, 2**31 - 1, -(2**31)]),
    }


def _generate_edge_case_payload(
    rng: random.Random, row: Mapping, shape: MessageSchema
) -> bytes | None:
    if rng.random() < 0.08:
        return rng.choice(_MALFORMED_PAYLOADS)
    timestamp = row["event_time"] and row["event_time"].isoformat(rng.choice("TTT "))
    body = {key: row.get(key) for key in shape.keys}
    body[shape.time_key] = timestamp and timestamp + rng.choice(
        ["", "", "", "Z", "+05:30", " or so"]
    )
    if rng.random() < 0.15:
        body |= rng.choice(
            [
                {"quantity": "2", "new_stock_level": 2.5},
                {"quantity": 2**31, "total_amount": "NaN"},
                {
                    "transaction_id": None,
                    "event_time": None,
                    "product": "tea",
                    "price": 2,
                },
                {"QUANTITY": 9, "device": {"quantity": 9}, "tags": [], "offline": True},
            ]
        )
    return _encode_payload(
        {key: value for key, value in body.items() if value == value}
    )


def _encode_payload(body: Mapping | bytes | None) -> bytes | None:
    return json.dumps(body).encode() if isinstance(body, Mapping) else body
