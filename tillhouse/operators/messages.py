"""Conversion between JSON payloads and typed rows. Decoding supports batch and streaming input."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    from_json,
    inline,
    isnull,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from tillhouse.functions.text import all_not_null, has_text
from tillhouse.functions.times import parse_iso_time
from tillhouse.schemas import (
    NARROW_SCHEMA,
    WIDE_SCHEMA,
    Columns,
    EvolvedField,
    MessageSchema,
    as_ddl,
)

_CORRUPT_RECORD_COLUMN = "_suspect_text"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WRITE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC"}

_WIDE_TO_NARROW_KEYS = {
    "product_name": "product",
    "unit_price": "price",
    "event_time": "timestamp",
}


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def parse_json_object(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is a well-formed JSON object."""
    return when(text.rlike(r"^\s*\{"), try_parse_json(text))


def union_topics(dfs_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-topic DataFrames, adding `topic` as the first column."""
    labelled = (
        df.select(lit(topic).alias("topic"), "*") for topic, df in dfs_by_topic.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def decode(
    messages: DataFrame, shape: MessageSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message into the schema's columns, preceded by the input columns in `keep`.

    A missing or wrongly typed value nulls only its own column, and a malformed payload yields a
    row of nulls, so no message is dropped or can fail a stream.
    """
    values = {key: col("fields")[key] for key in shape.keys}
    return _parse(messages, shape.keys).select(*keep, _typed_columns(values, shape))


def decode_for_table(
    messages: DataFrame,
    shape: MessageSchema,
    columns: Collection[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like `decode`, but also extract the schema's evolved fields found in a table's `columns`."""
    evolved = {
        name: field for name, field in shape.later_fields.items() if name in columns
    }
    if evolved:
        messages = messages.withColumn(
            "body", parse_json_object(payload_text())
        ).withColumns(
            {
                name: _extract_strict_field(col("body"), field)
                for name, field in evolved.items()
            }
        )
    return decode(messages, shape, [*keep, *evolved])


def encode(df: DataFrame, shape: MessageSchema) -> DataFrame:
    """Serialize each row to a JSON `payload` that `decode` can read back.

    NaN and infinity are treated as null because JSON can't represent them.
    """

    def encode_field(key: str) -> Column:
        if key == shape.time_key:
            return col("event_time")
        if shape.keys[key] == "double":
            return when(F.abs(key) < float("inf"), col(key))
        return col(key)

    message = struct(*(encode_field(key).alias(key) for key in shape.keys))
    return df.select(to_json(message, _WRITE_OPTIONS).alias("payload"))


def validate(messages: DataFrame) -> DataFrame:
    """Decode wide messages and add the first failed check as `reason`, or null if valid."""
    values = {key: col("fields")[key] for key in WIDE_SCHEMA.keys}
    decoded = _parse(messages, WIDE_SCHEMA.keys).select(
        *messages.columns,
        isnull("fields").alias("unreadable"),
        _typed_columns(values, WIDE_SCHEMA)
    )
    has_required_ids = (
        has_text("transaction_id") & has_text("store_id") & has_text("product_id")
    )
    reason = (
        when(col("unreadable"), "unreadable")
        .when(~has_required_ids, "missing_id")
        .when(isnull("event_time"), "bad_time")
        .when(~all_not_null("quantity", "total_amount"), "bad_number")
    )
    return decoded.withColumn("reason", reason).drop("unreadable")


def decode_mixed_schemas(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode wide and narrow transactions to wide rows, with the detected schema in `shape`."""
    fields = col("fields")
    shape = (
        when(
            coalesce(fields["transaction_id"], fields["event_time"]).isNotNull(), "wide"
        )
        .when(coalesce(fields["product"], fields["timestamp"]).isNotNull(), "narrow")
        .otherwise("unknown")
    )
    values = {key: fields[key] for key in WIDE_SCHEMA.keys}
    for key, narrow_key in _WIDE_TO_NARROW_KEYS.items():
        values[key] = when(col("shape") == "narrow", fields[narrow_key]).otherwise(
            fields[key]
        )
    parsed = _parse(messages, {**NARROW_SCHEMA.keys, **WIDE_SCHEMA.keys}).withColumn(
        "shape", shape
    )
    return parsed.select(*keep, "shape", _typed_columns(values, WIDE_SCHEMA))


def _parse(messages: DataFrame, field_types: Columns) -> DataFrame:
    """Parse the payload into a `fields` struct, which is null unless the payload is a JSON object.

    `from_json` returns partial results for both type mismatches and malformed JSON. Only the few
    payloads that it flags as corrupt are parsed again to distinguish the two.
    """
    schema = as_ddl({**field_types, _CORRUPT_RECORD_COLUMN: "string"})
    parsed = messages.withColumn(
        "parsed", from_json(payload_text(), schema, _READ_OPTIONS)
    )
    corrupt_record = col("parsed")[_CORRUPT_RECORD_COLUMN]
    is_parseable = (
        corrupt_record.isNull() | parse_json_object(corrupt_record).isNotNull()
    )
    return parsed.withColumn("fields", when(is_parseable, col("parsed")))


def _extract_strict_field(body: Column, field: EvolvedField) -> Column:
    """Extract a field without type coercion, returning null if its JSON type doesn't match."""
    value = try_variant_get(body, field.path, "variant")
    typed = value.try_cast(field.kind)
    json_type = schema_of_variant(value)
    if field.kind == "array<string>":
        # An empty or all-null array has no element type.
        is_string_array = json_type.isin("ARRAY<STRING>", "ARRAY<VOID>")
        return when(is_string_array & forall(typed, lambda x: x.isNotNull()), typed)
    return when(
        json_type == {"int": "BIGINT"}.get(field.kind, field.kind.upper()), typed
    )


def _typed_columns(values: Mapping[str, Column], shape: MessageSchema) -> Column:
    """Build the schema's output columns from the parsed field values.

    A single-row generator blocks predicate pushdown. Without it, Spark would duplicate the JSON
    parsing in every filter condition on a decoded column.
    """
    time_text = values[shape.time_key]
    values = {**values, "time_text": time_text, "event_time": parse_iso_time(time_text)}
    return inline(array(struct(*(values[name].alias(name) for name in shape.columns))))
