"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Chunk boundaries depend on content, so a passage shared by many documents produces the same chunks
in all of them. Chunk text is shuffled only once, after map-side deduplication, to check for
fingerprint collisions. Documents are compared by their ordered sequence of chunk fingerprints
(the `recipe` column), which is about 1% of the text size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.columns import bind, explode_range, text_or_empty
from tillhouse.sources.files import Steps

# A clause ends at the next full stop, or after 256 characters if there is none.
_CLAUSE = r"(?s)[^.]{0,255}."
_MEAN_CLAUSES = 16
_MAX_CLAUSES = 64
# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE = r"\s(?:\s+|(?<! ))"


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group documents whose text is identical after collapsing whitespace runs to a single space.

    Reads `doc_id` and `text`, and ignores other columns. Returns one row per input row:
    `doc_id`, `keep_id` (the smallest ID in its group), `group_size`, `kept`, `text_sha256` (of
    the normalised text) and `n_chunks`.

    Null text is treated as empty. Rows with a duplicate ID all count towards `group_size`, and are
    all marked `kept` if that ID is the smallest. A null ID is kept only if its group has no
    non-null ID. Empty input returns no rows. Fingerprint collisions are resolved, so the result
    doesn't depend on `fingerprint_bits`.
    """
    normalised_text = regexp_replace(text_or_empty("text"), _IRREGULAR_SPACE, " ")
    chunks = (
        docs.select("doc_id", normalised_text.alias("text"))
        .withColumn("sha256", unhex(sha2("text", 256)))
        .select(
            "doc_id",
            "sha256",
            posexplode_outer(content_chunks(col("text"))).alias("position", "chunk"),
        )
        .withColumn("fingerprint", shiftright(xxhash64("chunk"), 64 - fingerprint_bits))
    )
    with Steps(docs.sparkSession) as steps:
        chunk_sequences = steps.keep(
            _build_chunk_sequences(
                chunks, steps.store(_find_fingerprint_collisions(chunks))
            )
        )
        # Materialise so that Spark can split the skewed join when one group dominates the table.
        duplicate_groups = steps.keep(
            chunk_sequences.groupBy("recipe")
            .agg(F.min("doc_id").alias("first_id"), F.sum("n_rows").alias("group_size"))
            .filter(col("group_size") > 1)
        )
    keep_id = coalesce("first_id", "doc_id")
    return (
        chunk_sequences.join(duplicate_groups, "recipe", "left")
        .withColumn("repeat", explode_range(col("n_rows")))
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
            size("recipe").alias("n_chunks"),
        )
    )


def content_chunks(text: Column) -> Column:
    """Split text into chunks after each clause whose hash is a multiple of 16.

    An edit therefore only affects nearby chunks. Concatenating the chunks reproduces the text,
    and no chunk exceeds 16,384 characters.
    """

    def build_chunks(clauses: Column) -> Column:
        def get_boundary(clause: Column, index: Column) -> Column:
            is_last = index == size(clauses) - 1
            return when((xxhash64(clause) % _MEAN_CLAUSES == 0) | is_last, index + 1)

        def split_range(start: Column, end: Column) -> Column:
            return transform(
                sequence(start, end - 1, lit(_MAX_CLAUSES)),
                lambda offset: concat_ws(
                    "",
                    F.slice(
                        clauses, offset + 1, least(end - offset, lit(_MAX_CLAUSES))
                    ),
                ),
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            return transform(
                boundaries,
                lambda end, index: split_range(
                    coalesce(get(boundaries, index - 1), lit(0)), end
                ),
            )

        return flatten(
            bind(array_compact(transform(clauses, get_boundary)), split_at_boundaries)
        )

    return bind(regexp_extract_all(text, lit(_CLAUSE), 0), build_chunks)


def _find_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Return fingerprints shared by different chunks. All others uniquely identify their chunk."""
    return (
        chunks.select("fingerprint", "chunk")
        .distinct()
        .groupBy("fingerprint")
        .agg((count("*") > 1).alias("ambiguous"))
        .filter("ambiguous")
    )


def _build_chunk_sequences(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Collect each document's fingerprints in order, including the chunk text for any collisions."""
    entry = struct(
        "position", "fingerprint", when(col("ambiguous"), col("chunk")).alias("chunk")
    )
    return (
        chunks.join(collisions, "fingerprint", "left")
        .groupBy("doc_id", "sha256")
        .agg(
            sort_array(collect_set(when(col("position") >= 0, entry))).alias("recipe"),
            count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
        )
    )
