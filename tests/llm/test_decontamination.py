import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stepfree.llm.decontamination import SHARD_BYTES, find_contamination
from stepfree.llm.wu_manber import WuManber
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.plain import LOWERCASE_TABLE
from tests.support import assert_same_rows


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWERCASE_TABLE)
        )

    for doc_id, text in rows:
        words, hit_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, item_words in (
            (item_id, tokenize(item_text)) for item_id, item_text in items
        ):
            for ngram in (
                item_words[start : start + 10]
                for start in range(max(len(item_words) - 9, 1))
                if item_words
            ):
                for start in (
                    start
                    for start in range(len(words))
                    if words[start : start + len(ngram)] == ngram
                ):
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 200])
def test_matches_brute_force_across_ngram_lengths(spark, shard_bytes):
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    rows = [
        *((doc_id, generate_text(rng.randint(0, 40))) for doc_id in range(80)),
        (80, "É Solo"),
        (81, "no id"),
    ]
    items = [
        *((item_id, generate_text(item_id)) for item_id in range(5, 16)),
        (9, generate_text(12)),
        (20, "solo"),
        (100, "SOLO!"),
    ]
    items += [(30, None), (31, "?!"), (None, "no-id")]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), shard_bytes=shard_bytes
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        brute_force_contamination(rows, items),
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, [(1, "two one"), (2, "two one"), (3, "x one two")], partitions=1
    )
    contaminated_df = find_contamination(
        docs_df, benchmark(spark, [(1, "one two")])
    ).filter("contaminated")
    assert_same_rows(
        contaminated_df.selectExpr("doc_id", "inline(hit_spans)"), [(3, 1, 3)]
    )


@settings(deadline=None)
@given(
    st.integers(1, 12), st.integers(0, 600), st.integers(2, 5), st.integers(0, 2**32)
)
def test_wu_manber_finds_all_occurrences(pattern_length, n_words, alphabet_size, seed):
    rng = np.random.default_rng(seed)
    stream = rng.integers(0, alphabet_size, n_words)
    ngrams = [
        stream[start : start + pattern_length].tolist()
        for start in range(n_words - pattern_length + 1)
    ]
    patterns = np.unique(
        [*rng.integers(0, alphabet_size, (3, pattern_length)), *ngrams[::97]], axis=0
    ).tolist()
    expected = [
        (start, patterns.index(ngram))
        for start, ngram in enumerate(ngrams)
        if ngram in patterns
    ]
    assert (
        sorted(zip(*WuManber(np.array(patterns)).search(stream), strict=True))
        == expected
    )


def test_preserves_edge_case_rows_and_matches_end_of_long_text(spark):
    suffix = " ".join(dict(edge_case_rows())[4].split()[-10:])
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "n_hit", "contaminated"
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, [(1, suffix), (1, suffix)])
    )
    assert_input_preserved(result_df, rows := result_df.collect())
    assert [
        (row.doc_id, row.n_hit, row.item_ids) for row in rows if row.contaminated
    ] == [(4, 10, ["1"])]


def test_empty_documents_or_benchmark(spark):
    rows = [(1, "some words")]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert (
        not find_contamination(documents(spark, rows), benchmark(spark, []))
        .first()
        .contaminated
    )
