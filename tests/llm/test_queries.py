"""Test the corpus jobs on the sample tables against reference SQL or held-out labels."""

import random
import zlib

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import documents, sort_rows, insulting, prose, collect_sorted
from tillhouse.llm import queries, statements


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.license_labels, statements.BASE_LICENSE_PHRASES_SQL),
        (queries.url_verdicts, statements.WINNING_URL_RULES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, folder, job, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    expected = connection.sql(statement).to_arrow_table()
    actual = job(spark, folder).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    actual, expected = (
        sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.7), (queries.quality_scores, "quality", 0.5)],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, folder, job, label, threshold
):
    labels_df = queries.read_table(spark, folder, "labels")
    rows = job(spark, folder).join(labels_df, "doc_id", "left").collect()
    assert len(rows) == queries.read_table(spark, folder, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    eval_rows = [row for row in rows if row.held_out and row[label] is not None]
    assert np.mean([row.predicted == row[label] for row in eval_rows]) >= 0.97


@pytest.mark.parametrize("job", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, job):
    rng = random.Random(28)
    docs_df = documents(
        spark, [(n, (insulting if n % 2 else prose)(rng, 40)) for n in range(60)]
    )

    def compute_scores(held_out_label):
        label_expr = (
            f"int(if(crc32(string(doc_id)) % 3 = 1, {held_out_label}, doc_id % 2))"
        )
        input_dir = f"{tmp_path}/{held_out_label}"
        labels_df = docs_df.selectExpr(
            "doc_id", f"{label_expr} AS toxic", f"{label_expr} AS quality"
        )
        labels_df.write.parquet(f"{input_dir}/labels.parquet")
        docs_df.write.parquet(f"{input_dir}/documents.parquet")
        return [score for _, _, score, _ in collect_sorted(job(spark, input_dir))]

    assert compute_scores(0) == pytest.approx(compute_scores(1))


def test_mixture_matches_target_weights_by_ground_truth_language(spark, folder):
    plan_df = queries.language_mixture(spark, folder)
    mixture_pdf = plan_df.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    ).toPandas()
    tokens = (mixture_pdf.rate * mixture_pdf.n_tokens).groupby(mixture_pdf.lang).sum()
    assert dict(tokens / tokens.sum()) == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.01
    )


def test_packing_wastes_under_one_percent(spark, folder):
    pieces_pdf = queries.packed_pieces(spark, folder).toPandas()
    assert (
        pieces_pdf.length.sum()
        >= 0.99 * pieces_pdf.sequence_id.nunique() * queries.SEQUENCE_LENGTH
    )


def test_removes_duplicate_lines(spark, folder):
    texts = [row.text for row in queries.deduplicated_lines(spark, folder).collect()]
    lines = [
        line.strip() for text in texts for line in text.split("\n") if line.strip()
    ]
    assert len(texts) < len(lines) == len(set(lines))
