"""Jobs that run each corpus operator with production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) for a subset of documents, `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    size,
    sort_array,
)

from tillhouse.llm import quality
from tillhouse.llm.columns import complex_literal
from tillhouse.llm.domains import DomainModel, fit_domains
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.jaccard_join import JoinSettings, jaccard_components
from tillhouse.llm.license_notices import BASE_PHRASES, NOTICES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import dedupe_lines
from tillhouse.llm.mixing import plan_mixture
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.tokens import read_tokenizer
from tillhouse.llm.top_k import quantize, top_inner_products
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from tillhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillhouse.session import prepare_session
from tillhouse.sources.files import materialize

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}
URL_RULES = [
    {"action": BLOCK, "host": "net", "path": "/"},
    {"action": ALLOW, "host": "example.net", "path": "/en/"},
    {"action": BLOCK, "host": "example.com", "path": "/de/"},
    {"action": ALLOW, "host": "org", "path": "/fr/"},
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of documents held out from classifier training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    documents = read_table(spark, folder, "documents")
    return fit_toxicity(documents, _read_training_labels(spark, folder, "toxic"))


def language_classifier(spark: SparkSession, folder: str) -> DomainModel:
    """Fit a classifier for the `LANGUAGE_WEIGHTS` languages on the `lang` of labelled documents."""
    documents = read_table(spark, folder, "documents")
    labels = documents.select("doc_id", col("lang").alias("label")).join(
        read_table(spark, folder, "labels").filter(~held_out()), "doc_id", "semi"
    )
    return fit_domains(documents, materialize(labels), list(LANGUAGE_WEIGHTS))


def pack_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning each piece's token ids and position."""
    pieces = tokenize_and_split(
        docs, read_tokenizer(TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is rejected as toxic."""
    score = toxicity_score("text", toxicity_model(spark, folder))
    scored = read_table(spark, folder, "documents").select(
        "doc_id", score.alias("score")
    )
    return _to_predictions(scored, TOXICITY_THRESHOLD)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    return pack_sequences(read_table(spark, folder, "documents")).drop("ids")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicate lines from each document.

    A line is removed if it is within 10% edit distance of an earlier line, with a minimum tolerance
    of two edits.
    """
    return dedupe_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "text", size("removed_lines").alias("n_removed"), "removed_lines"
    )


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many times to sample each document (at most four) to meet `LANGUAGE_WEIGHTS`."""
    model = language_classifier(spark, folder)
    plan = plan_mixture(read_table(spark, folder, "documents"), model, LANGUAGE_WEIGHTS)
    posteriors = (
        col("posterior")[k].alias(f"p_{name}") for k, name in enumerate(model.domains)
    )
    return plan.select("doc_id", "n_tokens", "rate", "copies", *posteriors)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 on 3-word shingles."""
    settings = JoinSettings(width=3, threshold=0.9)
    return jaccard_components(read_table(spark, folder, "documents"), settings)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter."""
    statistics = materialize(
        quality.document_statistics(read_table(spark, folder, "documents"))
    )
    model = quality.fit_quality(
        statistics, _read_training_labels(spark, folder, "quality")
    )
    return _to_predictions(quality.score_quality(statistics, model), QUALITY_THRESHOLD)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page, directly or through its aliases."""
    literal = complex_literal(
        URL_RULES, "array<struct<action: string, host: string, path: string>>"
    )
    rules = spark.range(1, numPartitions=1).select(inline(literal))
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, normalising whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop(
        "n_chunks"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantized in steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), scale=64).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document and the positions of base phrase matches.

    `score` is the highest match score. With no matches, it is 0 and the label lists are empty.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    scanned = scan_licenses(
        read_table(spark, folder, "documents"), BASE_PHRASES + NOTICES
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, folder, "labels")
    return labels.filter(~held_out()).select("doc_id", col(label_col).alias("label"))


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
