"""DuckDB SQL reference implementations of the corpus jobs with exactly specified results.

The queries read a folder's tables by name. They favour obvious correctness over scalability.
"""

_LOWER_TEXT = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(normal) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
    FROM documents
)
WINDOW same AS (PARTITION BY normal)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT.format("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER run, lead(word, 2) OVER run) AS s
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM worded
    )
    WINDOW run AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(s) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (s)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS goal FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = goal
)
SELECT doc_id, n_shingles, min(goal) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""

# Covers only the `license_labels` columns determined by the base phrases.
BASE_LICENSE_PHRASES_SQL = rf"""
WITH worded AS (
    SELECT doc_id,
           regexp_extract_all({_LOWER_TEXT.format("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
               AS words
    FROM documents
), phrases (phrase, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'),
           (['apache', 'license', 'version', '2'], 'apache-2'),
           (['cc', 'by', 'nc'], 'cc-by-nc')
), places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM worded JOIN phrases ON list_has_all(words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""

# Covers only the `url_verdicts` columns determined by the rule matching a page's own URL.
WINNING_URL_RULES_SQL = f"""
WITH parts AS (
    SELECT page_id, {_LOWER_TEXT.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules (domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""
