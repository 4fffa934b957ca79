"""Synthetic test documents and simple reference implementations for validating operators."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": ["th", "er", "an", "ing", "ou", "ed", "sh", "ly", "wh", "ea"],
    "de": ["sch", "ein", "ung", "keit", "pf", "ü", "ach", "tz", "ge", "ß"],
    "fr": ["eau", "é", "oi", "que", "aux", "elle", "è", "ment", "ç", "ier"],
    "es": ["ción", "ñ", "ado", "ez", "ll", "os", "rr", "í", "ja", "ue"],
}
# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ["blorvak", "zimpfudd", "grokmuz"]


def prose(rng: random.Random, n_words: int, language: str = "en") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def insulting(
    rng: random.Random, n_words: int, insults: Sequence[str] = TOXIC_WORDS
) -> str:
    words = prose(rng, n_words).split()
    for _ in range(max(2, n_words // 30)):
        words.insert(rng.randrange(len(words) + 1), rng.choice(insults))
    return " ".join(words)


def with_typos(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abé😀"
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        char = rng.choice(alphabet)
        head, tail = text[:pos], text[pos:]
        text = rng.choice([head + char + tail, head + tail[1:], head + char + tail[1:]])
    return text


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def create_labels_df(
    spark: SparkSession, rows: Iterable[tuple], label_type: str = "int"
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id long, label {label_type}"
    ).coalesce(1)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows in ascending order, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def levenshtein(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
