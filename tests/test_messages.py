import json

import pytest
from pyspark.sql.functions import col, lit, nanvl

from tests.samples import at, create_df, messages, collect_sorted
from tillhouse.operators.messages import decode, decode_mixed_schemas, encode, validate
from tillhouse.plans import ingest
from tillhouse.schemas import NARROW_SCHEMA

# Synthetic payloads, intentionally malformed for these tests.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"lane ok",
    b'[{"quantity": 2}]',
    b'{"quantity": 2, "product": "te',
    b'{"quantity": 2, "product": {"a": oops}, "price": 1}',
    b'{"quantity": 2, "product": "\xff"}',
]
VALID_MESSAGE = {
    "transaction_id": "T1",
    "store_id": "7",
    "product_id": "P1",
    "event_time": "2024-03-01",
    "quantity": -1,
    "total_amount": -2.5,
}


def test_malformed_payload_decodes_to_all_null_row(spark):
    decoded_df = decode(messages(spark, MALFORMED_PAYLOADS), NARROW_SCHEMA)
    assert collect_sorted(decoded_df) == [(None,) * len(NARROW_SCHEMA.columns)] * len(
        MALFORMED_PAYLOADS
    )


def test_type_mismatch_nulls_only_affected_column(spark):
    invalid_fields = [
        {"quantity": value} for value in ("2", 2.5, 2.0, 2**31, True, {"n": 2})
    ]
    payloads = [
        {**field, "price": 3, "total_amount": "NaN", "product": 12}
        for field in invalid_fields
    ]
    decoded_df = decode(messages(spark, payloads), NARROW_SCHEMA)
    columns = ("quantity", "price", "total_amount", "product")
    assert collect_sorted(decoded_df, *columns) == [(None, 3.0, None, "12")] * len(
        invalid_fields
    )


def test_decode_matches_only_exact_top_level_keys(spark):
    payload = {"QUANTITY": 1, "device": {"quantity": 2}, "timestamp": "soon"}
    decoded_df = decode(messages(spark, [payload]), NARROW_SCHEMA)
    assert collect_sorted(decoded_df, "quantity", "time_text", "event_time") == [
        (None, "soon", None)
    ]


def test_validate_reports_first_matching_rejection_reason(spark):
    cases = [
        (VALID_MESSAGE, None),
        ({}, "missing_id"),
        (VALID_MESSAGE | {"store_id": "", "event_time": "soon"}, "missing_id"),
        (VALID_MESSAGE | {"event_time": "soon", "quantity": None}, "bad_time"),
        (VALID_MESSAGE | {"total_amount": "2.5"}, "bad_number"),
        *((payload, "unreadable") for payload in MALFORMED_PAYLOADS),
    ]
    validated_df = validate(messages(spark, [payload for payload, _ in cases]))
    assert collect_sorted(validated_df, "msg_offset", "reason") == list(
        enumerate(r for _, r in cases)
    )


def test_narrow_messages_preserve_product_price_and_time_in_wide_schema(spark):
    narrow_payload = {
        "store_id": 7,
        "product": "tea",
        "price": 1.5,
        "timestamp": "2024-03-02",
    }
    decoded_df = decode_mixed_schemas(
        messages(
            spark, [narrow_payload, VALID_MESSAGE | narrow_payload, {"price": 1.5}]
        )
    )
    assert collect_sorted(
        decoded_df, "shape", "store_id", "product_name", "unit_price", "event_time"
    ) == [
        ("narrow", "7", "tea", 1.5, at("2024-03-02")),
        ("unknown", None, None, None, None),
        ("wide", "7", None, None, at("2024-03-01")),
    ]


def test_encode_writes_strict_json_with_microsecond_timestamps(spark):
    row = (
        7,
        'a "b"\n\U0001f37f',
        2,
        float("nan"),
        0.1 + 0.2,
        "ignored",
        at("2024-03-01T09:15"),
    )
    (payload,) = encode(
        create_df(spark, NARROW_SCHEMA.columns, [row]), NARROW_SCHEMA
    ).first()
    assert json.loads(payload) == {
        "store_id": 7,
        "product": row[1],
        "quantity": 2,
        "total_amount": 0.1 + 0.2,
        "timestamp": "2024-03-01T09:15:00.000000",
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.publish_pos_events, "pos_transactions"),
        (ingest.publish_till_events, "till_transactions"),
        (ingest.publish_inventory_events, "inventory_updates"),
    ],
)
def test_published_rows_round_trip(spark, awkward_extract, job, table):
    source_df = spark.read.parquet(f"{awkward_extract}/{table}.parquet")
    double_columns = [name for name, dtype in source_df.dtypes if dtype == "double"]
    expected_df = source_df.withColumns(
        {name: nanvl(name, lit(None)) for name in double_columns}
    )
    actual_df = job(spark, awkward_extract)
    if "time_text" in actual_df.columns:
        actual_df = actual_df.withColumn(
            "event_time", col("time_text").cast("timestamp")
        )
    assert collect_sorted(actual_df.drop("payload", "time_text")) == collect_sorted(
        expected_df.drop("time_text")
    )
