import random
from collections import Counter

from stepfree.llm import line_dedup
from stepfree.llm.line_dedup import LineSimilarity, remove_duplicate_lines
from stepfree.llm.queries import texts_without_duplicate_lines
from tests.llm import plain
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    result_df = texts_without_duplicate_lines(spark, sample_dir).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, plain.without_duplicate_lines(sample_rows))


def test_large_bucket_links_lines_far_from_pivot(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 16)
    rng = random.Random(1)
    original = generate_random_text(rng, 40)
    variants = [
        replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(250)
    ]
    lines = [
        *variants,
        *(replace_random_words(rng, line, 2) for line in variants[:80]),
        *(generate_random_text(rng, 9) for _ in range(70)),
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    result_df = remove_duplicate_lines(
        documents(spark, rows), LineSimilarity(bands=16, rows=2)
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), plain.without_duplicate_lines(rows)
    )


def test_repeated_phrase_lines_match_regardless_of_prefix_and_length(spark):
    rng = random.Random(2)
    phrases = [f"{generate_random_text(rng, 14)}. " for _ in range(12)]
    variants = [("", 2), ("", 10), ("Note: ", 10), ("Note: ", 20), ("> ", 50)]
    rows = list(
        enumerate(
            prefix + phrase * n_repeats
            for phrase in phrases
            for prefix, n_repeats in variants
        )
    )
    expected = plain.without_duplicate_lines(rows)
    assert sum(text != "" for _, text in expected) == len(phrases)
    assert_same_rows(
        remove_duplicate_lines(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_removes_near_duplicates_of_short_lines(spark):
    # These footers and menu entries are synthetic.
    rng = random.Random(3)
    lines = [
        "Privacy Policy",
        "Read more...",
        *(
            generate_random_text(rng, 8)[: rng.randint(14, 29)].strip()
            for _ in range(200)
        ),
    ]
    pairs = [(line, f"{line}.") for line in lines]
    pairs += [
        ("All rights reserved", "- All rights reserved"),
        ("Follow us here", "Follow us here😀"),
    ]
    rows = list(enumerate(map("\n".join, pairs)))
    expected = plain.without_duplicate_lines(rows)
    assert not any("\n" in text for _, text in expected)
    assert_same_rows(
        remove_duplicate_lines(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


def compute_line_signatures(spark, lines):
    occurrences_df = line_dedup._occurrences(documents(spark, enumerate(lines)))
    signatures_df = line_dedup._compute_minhash_signatures(
        occurrences_df, LineSimilarity()
    ).join(occurrences_df, "key")
    return {row.line: (row.copies, row.buckets) for row in signatures_df.collect()}


def test_signatures_are_independent_of_shingles_per_row(spark, monkeypatch):
    text = f"😀{generate_random_text(random.Random(4), 200)}".replace(" ", "_")
    lines = [*(text[:length] for length in range(1, 110)), text[:647], text[:647]]
    occurrences_df = line_dedup._occurrences(documents(spark, [(1, text[:647])]))
    assert line_dedup._shingle_hashes(occurrences_df, 8).count() == 20
    baseline_signatures = compute_line_signatures(spark, lines)
    assert {
        line: copies for line, (copies, _) in baseline_signatures.items()
    } == Counter(lines)
    monkeypatch.setattr(line_dedup, "SHINGLES_PER_ROW", 3)
    assert compute_line_signatures(spark, lines) == baseline_signatures


def test_lines_at_threshold_share_bucket_in_new_ansi_session(spark):
    rng = random.Random(5)
    ansi_session = spark.newSession()
    ansi_session.conf.set("spark.sql.ansi.enabled", "true")
    cases = [
        (
            trim_length,
            generate_random_text(rng, 60).replace(" ", "_")[: 5 * trim_length + 7],
        )
        for trim_length in (1, 2, 4, 40) * 1000
    ]
    pairs = [(line, line[:-trim_length]) for trim_length, line in cases]
    signatures = compute_line_signatures(
        ansi_session, [line for pair in pairs for line in pair]
    )
    assert sum(
        bool(set(signatures[left][1]) & set(signatures[right][1]))
        for left, right in pairs
    ) >= 0.99 * len(pairs)
    assert ansi_session.conf.get("spark.sql.ansi.enabled") == "true"


def test_pairwise_min_handles_any_column_count(spark):
    rng = random.Random(6)
    column_names = [f"value_{index}" for index in range(33)]
    values = [
        -(2**31),
        -1,
        0,
        2**31 - 1,
        *(rng.randrange(-(2**31), 2**31) for _ in range(40)),
    ]
    rows = [rng.choices(values, k=len(column_names)) for _ in range(200)]
    column_counts = (1, 2, 3, 4, 7, 16, 32, 33)
    values_df = spark.createDataFrame(
        rows, ", ".join(f"{name} int" for name in column_names)
    )
    minima_df = values_df.select(
        *(
            line_dedup._pairwise_min(column_names[:count]).alias(f"of_{count}")
            for count in column_counts
        )
    )
    assert_same_rows(
        minima_df, [tuple(min(row[:count]) for count in column_counts) for row in rows]
    )


def test_shingle_difference_is_exact_without_regex_lambdas_or_extra_shuffle(spark):
    rng, rows, expected = random.Random(7), [], []
    text = f"😀é{generate_random_text(rng, 100)}"
    pairs = [(text[:length], text[1 : length + 3]) for length in range(8, 80)]
    pairs += [
        (text, replace_random_words(rng, text, 5)),
        (text * 3, text),
        (text, text),
        (text, "a" * 50),
    ]
    for key, pair in enumerate(pairs):
        left_shingles, right_shingles = (
            {line[start : start + 8] for start in range(len(line) - 7)} for line in pair
        )
        rows.append((key, *pair))
        expected.append(
            (
                key,
                len(left_shingles),
                len(left_shingles & right_shingles),
                len(left_shingles ^ right_shingles),
            )
        )
    partitioned_df = spark.createDataFrame(
        rows, "key bigint, own string, other string"
    ).repartition(2, "key")
    result_df = line_dedup._with_shingle_difference(partitioned_df, LineSimilarity())
    assert_same_rows(
        result_df.selectExpr("key", "n_shingles", "common", "size(difference)"),
        expected,
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "regexp" not in plan and "lambda" not in plan
    assert plan.count("Exchange") == 1


def test_keeps_first_occurrence_within_and_across_documents(spark):
    line = "All rights reserved by the owners of this site, in the year "
    rows = [
        (None, "menu\nown"),
        (2, f"{line}2021\n\nmenu\r\n\nnew"),
        (1, f"menu\n{line}2020\n  menu\n"),
        (3, "menu"),
        (4, "Menu"),
    ]
    assert_same_rows(
        remove_duplicate_lines(documents(spark, rows)),
        [
            (None, "own", 2, 1),
            (2, "\n\nnew", 5, 2),
            (1, f"menu\n{line}2020\n", 4, 1),
            (3, "", 1, 1),
            (4, "Menu", 1, 0),
        ],
    )


def test_edge_case_rows_are_unchanged(spark):
    result_df = remove_duplicate_lines(
        with_conflicting_columns(documents(spark, edge_case_rows()), "n_lines")
    )
    assert_input_preserved(result_df, result_df.collect())
    assert_same_rows(result_df.select("doc_id", "text"), edge_case_rows())


def test_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
