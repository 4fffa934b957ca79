import random
from itertools import islice
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, udf

from tests.effort import metric_of_writes
from tests.llm.corpus import (
    documents,
    levenshtein,
    prose,
    collect_sorted,
    with_conflicting_columns,
    with_typos,
)
from tillhouse.llm import edit_join
from tillhouse.llm.edit_distance import banded_edit_distance, wide_edit_distance
from tillhouse.llm.edit_join import find_duplicate_lines
from tillhouse.llm.line_dedup import dedupe_lines
from tillhouse.session import scoped_settings
from tillhouse.sources.files import Steps


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_distance_matches_reference_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    lengths = rng.choices(range(13 + 2 * max_edits), k=800)
    texts = ["".join(rng.choices("abé😀", k=length)) for length in lengths]
    pairs = [
        (text, with_typos(rng, text, rng.randint(0, 2 * max_edits + 2)))
        for text in texts
    ]
    df = spark.createDataFrame([*pairs, ("a", None), (None, "a")], "l string, r string")
    result_df = df.select("l", "r", banded_edit_distance(col("l"), col("r"), max_edits))
    for left, right, distance in result_df.coalesce(2).collect():
        expected = max_edits + 1 if None in (left, right) else levenshtein(left, right)
        assert distance == (expected if expected <= max_edits else None), (left, right)


def test_wide_distance_matches_reference_levenshtein(spark):
    # Synthetic pairs, some repetitive, with thresholds just below, at and above their distance.
    rng, rows = random.Random(34), []
    for _ in range(600):
        alphabet = rng.choice(["a", "ab", "abé😀\ufeff\0", "abcdefghijklmnop"])
        left = "".join(rng.choices(alphabet, k=rng.randint(0, rng.choice([8, 200]))))
        right = with_typos(rng, left, rng.randint(0, rng.choice([5, 30])))
        edits = levenshtein(left, right)
        rows += [(left, right, max(0, edits + delta), edits) for delta in (-1, 0, 7)]
    df = spark.createDataFrame(
        rows, "l string, r string, allowed int, edits int"
    ).coalesce(2)
    result_df = df.withColumn(
        "found", wide_edit_distance(*map(col, ("l", "r", "allowed")))
    )
    for left, right, max_edits, edits, distance in result_df.collect():
        assert distance == (edits if edits <= max_edits else None), (
            left,
            right,
            max_edits,
        )


def test_wide_distance_avoids_builtin_levenshtein_for_long_near_duplicates(
    spark, monkeypatch
):
    original_call = call_function
    monkeypatch.setattr(
        F,
        "call_function",
        lambda name, *cols: (
            lit(-1) if name == "levenshtein" else original_call(name, *cols)
        ),
    )
    # A synthetic line, deliberately corrupted along its whole length.
    line = random_letters(random.Random(35), 50_000)
    edited = "".join("##" if pos % 1000 == 5 else char for pos, char in enumerate(line))
    df = spark.createDataFrame([(line, edited)], "l string, r string")
    assert collect_sorted(
        df.select(wide_edit_distance(col("l"), col("r"), lit(5000)))
    ) == [(100,)]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_duplicate_lines_match_brute_force(spark, max_edits):
    # Synthetic lines with typos. Lengths are near the boundaries where the segment width changes.
    rng = random.Random(17)
    lengths = [5, 8, 9, 12, 16 * (max_edits + 1), 32 * (max_edits + 1)]
    originals = [prose(rng, 60)[:length] for length in lengths] + ["a" * 20]
    lines = [
        with_typos(rng, rng.choice(originals), rng.randint(0, 5)) for _ in range(400)
    ]
    df = spark.createDataFrame(
        list(enumerate(lines)), "place int, line string"
    ).coalesce(2)
    duplicates = collect_sorted(
        find_duplicate_lines(df, max_edits, min_length=8, tile_lines=10)
    )

    def is_duplicate(line, earlier):
        if (
            min(len(line), len(earlier)) < 8
            or abs(len(line) - len(earlier)) > max_edits
        ):
            return line == earlier
        return levenshtein(line, earlier) <= max_edits

    assert [line_id for line_id, _, _ in duplicates] == [
        line_id
        for line_id, line in enumerate(lines)
        if any(is_duplicate(line, earlier) for earlier in lines[:line_id])
    ]
    for line_id, source_id, edits in duplicates:
        assert (
            source_id < line_id
            and edits == levenshtein(lines[line_id], lines[source_id]) <= max_edits
        )


def test_length_proportional_threshold_matches_brute_force(spark):
    # Synthetic lines with typo counts around the edit threshold for their length.
    rng = random.Random(19)
    originals = [prose(rng, 60)[:length] for length in (20, 29, 44, 69, 108, 170)] + [
        "ab" * 28
    ]
    lines = [
        with_typos(rng, original, rng.randint(0, len(original) // 8 + 2))
        for original in rng.choices(originals, k=200)
    ]
    df = spark.createDataFrame(
        list(enumerate(lines)), "place int, line string"
    ).coalesce(2)
    duplicates = collect_sorted(
        find_duplicate_lines(df, 2, min_length=20, edit_percent=10, tile_lines=15)
    )

    def is_duplicate(line, earlier):
        max_edits = max(2, len(line) // 10)
        if (
            min(len(line), len(earlier)) < 20
            or abs(len(line) - len(earlier)) > max_edits
        ):
            return line == earlier
        return levenshtein(line, earlier) <= max_edits

    assert [line_id for line_id, _, _ in duplicates] == [
        line_id
        for line_id, line in enumerate(lines)
        if any(is_duplicate(line, earlier) for earlier in lines[:line_id])
    ]
    for line_id, source_id, edits in duplicates:
        assert source_id < line_id and is_duplicate(lines[line_id], lines[source_id])
        assert edits == levenshtein(lines[line_id], lines[source_id])


def test_removes_long_lines_with_one_word_replaced_or_up_to_ten_percent_edits(spark):
    # Synthetic lines, deliberately corrupted. The prose has no "#", so each one costs an edit.
    rng, cases = random.Random(20), []
    for length in (100, 162, 450, 3000):
        tenth, ninth = length // 10, length // 9
        a, b, c, d, e, f = (prose(rng, length)[: length - 1] + "." for _ in range(6))
        words = a.split(" ")
        word_replaced = " ".join([*words[:5], "#" * 6, *words[6:]])
        evenly_edited = "".join(
            "#" if pos % 10 == 9 else char for pos, char in enumerate(b)
        )
        cases += [
            (a, word_replaced, max(6, len(words[5]))),
            (b, evenly_edited, tenth),
            (c, "#" * ninth + c, ninth),
            ("#" * tenth + d, d, tenth),
            ("#" * (tenth + 1) + e, e, None),
            (f, "#" * (tenth + 1) + f[tenth + 1 :], None),
        ]
    docs = documents(
        spark, [(n, f"{line}\n{edited}") for n, (line, edited, _) in enumerate(cases)]
    )
    assert collect_sorted(dedupe_lines(docs)) == [
        (n, line, [(1, n, 0, edits)]) if edits else (n, f"{line}\n{edited}", [])
        for n, (line, edited, edits) in enumerate(cases)
    ]


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        list(enumerate(lines)), "place int, line string"
    ).coalesce(2)


def random_letters(rng, length):
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé中", k=length))


def test_shared_substring_does_not_fan_out_join_per_segment(spark):
    # Synthetic lines that share a repetitive substring but are too different to be duplicates.
    rng = random.Random(21)
    lines = [
        random_letters(rng, 150) + "Buy now! " * 100 + random_letters(rng, 150)
        for _ in range(20)
    ]
    with metric_of_writes(spark, "Join", "numOutputRows") as row_counts:
        assert find_duplicate_lines(
            create_lines_df(spark, lines), 2, 20, edit_percent=10
        ).isEmpty()
    assert 0 < max(row_counts) < 20 * len(lines) ** 2


def test_short_shared_phrase_produces_no_candidate_pairs(spark):
    # Synthetic lines that share only one phrase in the middle.
    rng = random.Random(26)
    lines = [
        random_letters(rng, 90) + "on the other hand, " + random_letters(rng, 90)
        for _ in range(60)
    ]
    with metric_of_writes(spark, "Join", "numOutputRows") as row_counts:
        assert find_duplicate_lines(
            create_lines_df(spark, lines), 2, 20, edit_percent=10
        ).isEmpty()
    assert max(row_counts) == len(lines)


def test_repetitive_substring_does_not_fan_out_join_per_offset(spark):
    # Synthetic lines that share a repetitive substring but are too different to be duplicates.
    rng = random.Random(27)
    lines = [
        random_letters(rng, 300) + "Buy now! " * 200 + random_letters(rng, 300)
        for _ in range(20)
    ]
    with metric_of_writes(spark, "Join", "numOutputRows") as row_counts:
        assert find_duplicate_lines(
            create_lines_df(spark, lines), 2, 20, edit_percent=10
        ).isEmpty()
    # The start of the substring in each line joins to its start and middle in the other line.
    assert 0 < max(row_counts) <= 3 * comb(len(lines), 2)


def test_shared_last_word_produces_no_candidate_pairs(spark):
    # Synthetic lines that share only their last segment.
    rng = random.Random(31)
    lines = [random_letters(rng, 261) + " already." for _ in range(60)]
    with metric_of_writes(spark, "Join", "numOutputRows") as row_counts:
        assert find_duplicate_lines(
            create_lines_df(spark, lines), 2, 20, edit_percent=10
        ).isEmpty()
    assert max(row_counts) == len(lines)


DISCLAIMER = ". This message is meant only for the person to whom it is addressed. Do not pass it on."


def test_shared_boilerplate_does_not_cause_quadratic_join_output(spark):
    # Synthetic lines that end in the same disclaimer but are too different to be duplicates.
    rng = random.Random(32)
    lines = [random_letters(rng, 60) + DISCLAIMER for _ in range(200)]
    with metric_of_writes(spark, "Join", "numOutputRows") as row_counts:
        assert find_duplicate_lines(
            create_lines_df(spark, lines), 2, 20, edit_percent=10
        ).isEmpty()
    assert max(row_counts) <= 3 * len(lines)


def test_hot_key_line_matches_earliest_source_in_any_block_or_outside_group(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.crowds._BLOCK_CHARACTERS", 1000)
    empty_pairs_df = spark.createDataFrame([], "id long, source_id long")
    monkeypatch.setattr(
        "tillhouse.llm.edit_join._likely_pairs", lambda *_: empty_pairs_df
    )
    # Synthetic lines with typos. Most with a typo in the disclaimer fall outside the hot-key group.
    rng = random.Random(33)
    prefixes = [random_letters(rng, rng.randint(15, 50)) for _ in range(25)]
    lines = [
        with_typos(rng, prefix, rng.randint(3, 9))
        + with_typos(rng, DISCLAIMER, rng.choice([0, 0, 3]))
        for prefix in rng.choices(prefixes, k=100)
    ]
    expected = []
    for line_id, line in enumerate(lines):
        pairs = (
            (line_id, source_id, levenshtein(line, lines[source_id]))
            for source_id in range(line_id)
        )
        expected += islice((pair for pair in pairs if pair[2] <= len(line) // 10), 1)
    assert 20 < len(expected) < 80
    assert (
        collect_sorted(
            find_duplicate_lines(create_lines_df(spark, lines), 2, 20, edit_percent=10)
        )
        == expected
    )


def test_candidate_generation_has_no_false_negatives_at_threshold(spark):
    # Synthetic pairs, some repetitive, with randomly placed, evenly spaced or contiguous typos.
    rng, lines = random.Random(28), []
    for _ in range(600):
        pattern = random_letters(rng, rng.randint(1, 12))
        parts = [
            random_letters(rng, rng.randint(0, 50)),
            pattern * rng.choice([0, 150 // len(pattern)]),
        ]
        line = "".join(rng.sample([*parts, random_letters(rng, 22)], 3))
        max_edits, pos = len(line) // 10, rng.randrange(len(line))
        randomly_edited = with_typos(rng, line, max_edits)
        evenly_edited = "".join(
            with_typos(rng, line[10 * n : 10 * n + 10], 1) for n in range(max_edits)
        )
        burst_edited = line[:pos] + "#" * max_edits + line[pos:]
        edited = rng.choice(
            [randomly_edited, evenly_edited + line[10 * max_edits :], burst_edited]
        )
        lines += rng.sample([line, edited], 2)
    df = create_lines_df(spark, lines).selectExpr(
        "place AS id", "line", "length(line) AS length"
    )
    threshold = edit_join._EditThreshold(2, 10)
    with Steps(spark) as steps:
        parts = edit_join._generate_candidate_pairs(
            df, df.limit(0), threshold, len(lines), steps
        )
        candidate_pairs = {pair for part in parts for pair in collect_sorted(part)}
    expected_pairs = {
        (n, n - 1)
        for n in range(1, len(lines), 2)
        if levenshtein(lines[n], lines[n - 1]) <= threshold.at(len(lines[n]))
    }
    assert len(expected_pairs) > 500 and expected_pairs <= candidate_pairs


def test_segment_join_for_long_lines_skips_short_lines(spark, tmp_path):
    df = spark.range(500).selectExpr(
        "id", "sha2(string(id), 256) AS line", "64 AS length"
    )
    threshold = edit_join._EditThreshold(2, 10)
    zones = [
        zone
        for n in (1000, 20_000)
        for zone in edit_join._plan_zones(n, n, 1, threshold, 10)
    ]
    with metric_of_writes(spark, "Generate", "numOutputRows") as row_counts:
        edit_join._join_on_segments(df, df, zones, threshold).write.parquet(
            f"{tmp_path}/rows"
        )
    assert sum(row_counts) == 0


def test_line_is_indexed_by_max_edits_plus_one_segments(spark):
    line = random_letters(random.Random(36), 900)
    df = spark.createDataFrame([(0, line, 900)], "id long, line string, length int")
    zones = list(
        edit_join._plan_zones(900, 900, 1, edit_join._EditThreshold(2, 10), 10)
    )
    assert edit_join._extract_segments(df, zones).count() == 91


def test_adjacent_length_bands_are_joined_only_once(spark):
    # Synthetic pairs across two length bands, in both orders. Differing ends force the full search.
    rng, lines = random.Random(29), []
    for i in range(100):
        line = random_letters(rng, 410)
        lines += [line, f"###{line}###"][:: 1 if i % 2 else -1]
    with metric_of_writes(spark, "Generate", "numOutputRows") as row_counts:
        duplicates = collect_sorted(
            find_duplicate_lines(create_lines_df(spark, lines), 2, 20, edit_percent=10)
        )
    assert duplicates == [
        (line_id, line_id - 1, 6) for line_id in range(1, len(lines), 2)
    ]
    assert max(row_counts) < 2.2 * sum(map(len, lines))


def test_removed_line_remains_a_source_for_shorter_length_band(spark):
    # Synthetic lines. The last matches only the second, which is a near-duplicate of the first.
    line = random_letters(random.Random(30), 440)
    edited = f"{line[:200]}{'#' * 40}{line[240:]}"
    df = create_lines_df(spark, [line, edited, edited[15:-15]])
    assert collect_sorted(find_duplicate_lines(df, 2, 20, edit_percent=10)) == [
        (1, 0, 40),
        (2, 1, 30),
    ]


def test_multi_pass_band_search_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.edit_join._LEAST_PASS_BYTES", 500_000)
    monkeypatch.setattr("tillhouse.llm.edit_join._TILE_SEGMENTS", 200)
    # Synthetic pairs near the threshold. Their ends differ, so only the full search finds them.
    rng, lines = random.Random(22), []
    for _ in range(150):
        line = random_letters(rng, 120)
        edited = "".join(
            "#" if pos in (9, 36, 84, 110) else char for pos, char in enumerate(line)
        )
        lines += [with_typos(rng, edited, rng.randint(6, 10)), line]
    duplicates = collect_sorted(
        find_duplicate_lines(
            create_lines_df(spark, lines), 2, 20, edit_percent=10, tile_lines=200
        )
    )
    pairs = [
        (n, n - 1, levenshtein(lines[n], lines[n - 1])) for n in range(1, len(lines), 2)
    ]
    assert duplicates == [pair for pair in pairs if pair[2] <= 12]


def test_skips_remaining_candidates_after_first_match(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: comparison_count.add(1) or text, useArrow=False)
    monkeypatch.setattr(
        "tillhouse.llm.edit_join.wide_edit_distance",
        lambda line, source, edits: wide_edit_distance(
            line, counting_udf(source), edits
        ),
    )
    # Synthetic near-duplicates that differ near both the start and the end.
    rng = random.Random(23)
    parts = [random_letters(rng, length) for length in (10, 24, 160, 24, 10)]
    lines = [chr(0x4E00 + i).join(parts) for i in range(60)]
    duplicates = collect_sorted(
        find_duplicate_lines(create_lines_df(spark, lines), 2, 20, edit_percent=10)
    )
    assert duplicates == [(line_id, 0, 4) for line_id in range(1, 60)]
    assert comparison_count.value < 5 * len(lines)


def test_segment_index_is_sorted_before_shuffled_hash_join(spark, capsys):
    df = spark.range(10).selectExpr(
        "id", "sha2(string(id), 256) AS line", "64 AS length"
    )
    threshold = edit_join._EditThreshold(2, 10)
    zones = list(edit_join._plan_zones(64, 64, 10, threshold, 10))
    with scoped_settings(spark, edit_join._COPARTITION_JOIN_CONF):
        edit_join._join_on_segments(df, df, zones, threshold).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert (plan.count("Sort [key"), plan.count("Exchange hashpartitioning(tile")) == (
        1,
        0,
    )


def test_multibyte_characters_count_as_one_edit_and_stay_distinct(spark):
    # Synthetic lines. The two alphabets differ, but their characters end in the same UTF-8 bytes.
    rng = random.Random(24)
    alphabet = "éñ中文😀😎"
    translation_table = {ord(char): ord(char) + 64 for char in alphabet}
    line = "".join(rng.choices(alphabet, k=120))
    edited = "".join("#" if pos % 10 == 5 else char for pos, char in enumerate(line))
    df = create_lines_df(spark, [line.translate(translation_table), line, edited])
    assert collect_sorted(find_duplicate_lines(df, 2, 20, edit_percent=10)) == [
        (2, 1, 12)
    ]


def test_skips_band_scan_when_scattered_edits_exceed_threshold(spark, monkeypatch):
    monkeypatch.setattr(
        "tillhouse.llm.edit_distance._scan_band", lambda *_: lit("scanned")
    )
    # Synthetic lines with two and three typos.
    line = random_letters(random.Random(25), 100)
    two_typos = f"#{line[1:-1]}#"
    df = spark.createDataFrame(
        [(2, two_typos), (3, f"{two_typos[:50]}#{two_typos[51:]}")],
        "n int, edited string",
    )
    result_df = df.select("n", banded_edit_distance(lit(line), col("edited"), 2))
    assert collect_sorted(result_df) == [(2, "scanned"), (3, None)]


def test_removes_only_duplicate_lines_and_preserves_columns(spark):
    # The typos are deliberate.
    footer = "Subscribe to our newsletter today"
    long_line = prose(random.Random(18), 30_000)
    rows = [
        (None, "No id\nNo id"),
        (1, f"Yes\n\n{footer}\n{long_line}"),
        (2, f"Yet\n\n  {footer}\r\nSubscribe to our newsleter today!\nYes\n"),
        (3, f"x{long_line}y"),
        (4, "Twice\nTwice"),
        (4, "Twice\nTwice"),
        (4, "Same id\nother text"),
        (5, None),
        (6, ""),
    ]
    extra_columns = ["line", "place", "position", "version"]
    docs = with_conflicting_columns(
        documents(spark, rows), *extra_columns, "removed_lines"
    )
    deduped_df = dedupe_lines(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_sorted(deduped_df.select(extra_columns))) == {("extra",) * 4}
    assert collect_sorted(deduped_df.select("doc_id", "text", "removed_lines")) == [
        (None, "No id", [(1, None, 0, 0)]),
        (*rows[1], []),
        (2, "Yet\n\n", [(2, 1, 2, 0), (3, 1, 2, 2), (4, 1, 0, 0)]),
        (3, "", [(0, 1, 3, 2)]),
        (4, "Same id\nother text", []),
        (4, "Twice", [(1, 4, 0, 0)]),
        (4, "Twice", [(1, 4, 0, 0)]),
        (5, None, []),
        (6, "", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, [])).collect() == []
