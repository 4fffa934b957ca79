"""Column expressions for validating and normalising strings."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_replace,
    trim,
    when,
)


def has_text(column: str) -> Column:
    """Check that the column is neither null nor empty. Never returns null, so is safe to negate."""
    return col(column).isNotNull() & (col(column) != "")


def text_or_null(column: str) -> Column:
    """Replace empty strings with null."""
    return when(col(column) != "", col(column))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def parse_store_id(store_id: str) -> Column:
    """Parse an optionally padded store id of one to nine digits as an int, or null if invalid."""
    digits = trim(store_id)
    return when(digits.rlike(r"^[0-9]{1,9}\z"), digits.cast("int"))


def normalize_name(name: str) -> Column:
    """Normalise a name's case, whitespace and Unicode composition. Blank names become null."""
    text = col(name)
    # Spark has no Unicode normalisation function, so call the one in its bundled ICU library.
    normalizer = (lit("com.ibm.icu.text.Normalizer"), lit("compose"))
    has_non_ascii = octet_length(text) > length(text)
    composed = when(has_non_ascii, reflect(*normalizer, text, lit(False))).otherwise(
        text
    )
    normalized = regexp_replace(lower(composed), r"[ \t\r\n\u00a0]+", " ")
    return nullif(trim(normalized), lit(""))
