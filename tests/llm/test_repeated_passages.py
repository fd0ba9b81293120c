import random

import pyarrow as pa
import pytest

from stepfree.llm.queries import texts_without_repeats
from stepfree.llm.repeated_passages import remove_repeated_passages
from stepfree.llm.sparse_suffixes import SparseSuffixes
from stepfree.session import overridden
from tests.llm import plain
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def outcome(result_df):
    rows = result_df.select(
        "doc_id", "n_words", "n_repeated_words", "n_removed_words", "text"
    ).collect()
    return sorted((*row[:4], plain.WORD_PATTERN.findall(row.text)) for row in rows)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    assert outcome(
        texts_without_repeats(spark, sample_dir)
    ) == plain.remove_repeated_spans(sample_rows, 50)


@pytest.mark.parametrize(
    ("min_words", "suffixes_per_bucket"), [(12, 1000), (12, 3), (9, 2), (2, 50)]
)
def test_matches_brute_force_on_two_word_vocabulary(
    spark, as_if_large, min_words, suffixes_per_bucket
):
    rng = random.Random(min_words)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "é"], k=rng.randint(0, 60))))
        for doc_id in range(60)
    ]
    rows.append((60, "same " * 100))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        docs_df = documents(spark, rows)
        actual = outcome(
            remove_repeated_passages(
                docs_df, min_words=min_words, suffixes_per_bucket=suffixes_per_bucket
            )
        )
    assert actual == plain.remove_repeated_spans(rows, min_words)


def test_removes_50_word_repeats_and_keeps_49_word_repeats(spark):
    rng = random.Random(1)
    passage = generate_random_text(rng, 50)
    short_passage = generate_random_text(rng, 49)
    whitespace_variant = passage.replace(" ", "\n ")
    rows = [
        (None, passage),
        (2, f"dé\n{whitespace_variant}  end {short_passage}"),
        (1, f"{short_passage} start {passage}"),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).selectExpr(
            "doc_id",
            "text",
            "n_repeated_words",
            "removed_spans.start",
            "removed_spans.end",
        ),
        [
            (None, "", 50, [0], [len(passage)]),
            (2, f"dé\nend {short_passage}", 50, [3], [len(whitespace_variant) + 5]),
            (1, rows[2][1], 50, [], []),
        ],
    )


def test_suffix_sampling_rate_is_within_bounds():
    seeds = SparseSuffixes(50).seeds(
        pa.array([generate_random_text(random.Random(2), 20_000)])
    )["seeds"]
    assert 20_000 / 26 < len(seeds[0]) < 20_000 / 12


def test_edge_case_rows_are_unchanged(spark):
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, edge_case_rows()), "n_words")
    )
    assert_input_preserved(result_df, result_df.collect())
    assert_same_rows(result_df.select("doc_id", "text"), edge_case_rows())


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
