"""Deduplicate long passages across a corpus using a sparse suffix array.

1. Extract the seeds at each document's minimiser positions (anchors). A unique seed cannot start a repeat and is
   dropped, so most of the corpus is shuffled only as a few hashes.
2. Bucket the suffixes at the remaining anchors by seed, sort them, and compare the left and right contexts of
   adjacent entries (:mod:`stepfree.llm.sparse_suffixes`).
3. Salt the buckets of very frequent seeds to limit skew. An aggregation then compares only the first occurrences
   from each sub-bucket.
4. Merge each document's overlapping matches into complete passages of any length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.documents import (
    KEY_TYPE,
    join_findings,
    document_key,
    map_groups,
    sanitize_text,
    with_arrow_columns,
)
from stepfree.llm.sparse_suffixes import SparseSuffixes
from stepfree.llm.words import Words, merged
from stepfree.operators.joins import lookup_join, measured, unique_column_name
from stepfree.storage.scratch import materialize

MIN_WORDS = 50
SUFFIXES_PER_BUCKET = 256

SPANS = "array<struct<start: bigint, end: bigint>>"
SUFFIXES_SCHEMA = "suffixes array<struct<seed: bigint, place: bigint, least_left: bigint, most_left: bigint, context: binary>>"
RESULT_SCHEMA = f"text string, n_words bigint, n_repeated_words bigint, n_removed_words bigint, removed_spans {SPANS}"


def remove_repeated_passages(
    docs_df: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also starts earlier in the corpus or that text.

    Words are split on ASCII whitespace and compared exactly; whitespace differences are ignored. The first
    occurrence in document order is kept, except where a later one overlaps it. Adds these columns:

    - ``n_words`` and ``n_removed_words``: the original word count and the number of words removed.
    - ``n_repeated_words``: the number of words in any repeated sequence, including first occurrences.
    - ``removed_spans``: the code point ranges removed from the original text, including trailing whitespace.

    All rows are returned. Null text stays null, and text shorter than ``min_words`` words is unchanged.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words")
    matcher = SparseSuffixes(min_words)
    texts = docs_df.select(document_key().alias("doc"), sanitize_text().alias("text"))
    suffixes_df = _bucket_suffixes(texts, matcher, suffixes_per_bucket)
    schema = (
        f"doc {KEY_TYPE}, start bigint, end bigint, is_later boolean, window bigint"
    )
    matches = materialize(
        map_groups(suffixes_df, "bucket", ["doc", "place"], matcher.matches, schema)
    )
    matches = matches.filter(F.isnull("window")).unionByName(
        _match_across_parts(matches.filter(F.isnotnull("window")))
    )

    doc_matches_df = matches.groupBy("doc").agg(
        F.collect_list(F.struct("start", "end", "is_later")).alias("matches")
    )
    passages = with_arrow_columns(
        doc_matches_df,
        f"repeated_words bigint, removed {SPANS}",
        _passages,
        F.col("matches"),
    )
    temp_col = unique_column_name("_passages", docs_df)
    joined_df = join_findings(
        docs_df, passages.select("doc", F.struct("repeated_words", "removed")), temp_col
    )
    return with_arrow_columns(
        joined_df,
        RESULT_SCHEMA,
        _remove_passages,
        F.when(F.isnotnull("text"), sanitize_text()),
        F.col(temp_col),
    ).drop(temp_col)


def _bucket_suffixes(
    texts: DataFrame, matcher: SparseSuffixes, suffixes_per_bucket: int
) -> DataFrame:
    """Return the suffixes whose seed occurs more than once, each assigned to a ``bucket``."""
    seeds_df = materialize(
        with_arrow_columns(
            texts, "seeds array<bigint>", matcher.seeds, F.col("text")
        ).drop("text")
    )
    anchors_df = seeds_df.select("doc", F.posexplode("seeds").alias("number", "seed"))
    repeated_seeds = measured(
        anchors_df.groupBy("seed").count().filter(F.col("count") > 1)
    )
    candidates_df = (
        lookup_join(anchors_df, repeated_seeds, ["seed"])
        .groupBy("doc")
        .agg(F.collect_set("number").alias("wanted"))
    )

    candidate_texts_df = lookup_join(texts, candidates_df, ["doc"]).dropDuplicates(
        ["doc"]
    )
    suffixes_df = with_arrow_columns(
        candidate_texts_df,
        SUFFIXES_SCHEMA,
        matcher.suffixes,
        F.col("text"),
        F.col("wanted"),
    )
    skewed_seeds_df = repeated_seeds.rows.filter(F.col("count") > suffixes_per_bucket)
    suffixes_df = lookup_join(
        suffixes_df.select("doc", F.inline("suffixes")),
        skewed_seeds_df,
        ["seed"],
        "left",
    )
    salt = F.pmod(
        F.xxhash64("doc", "place"), F.ceil(F.col("count") / suffixes_per_bucket)
    )
    return suffixes_df.withColumns(
        {"bucket": F.xxhash64("seed", salt), "is_split": F.isnotnull("count")}
    ).drop("count")


def _match_across_parts(first_occurrences_df: DataFrame) -> DataFrame:
    """Find windows repeated across salted sub-buckets, given their first occurrence in each sub-bucket."""
    position = F.struct("doc", "start")
    window_stats_df = first_occurrences_df.groupBy("window").agg(
        F.min(position).alias("first"), F.count("*").alias("parts")
    )
    repeated_df = lookup_join(
        first_occurrences_df, window_stats_df.filter(F.col("parts") > 1), ["window"]
    )
    return repeated_df.withColumn("is_later", position != F.col("first")).drop(
        "first", "parts"
    )


def _passages(matches: pa.Array) -> dict:
    repeated_words, removed_spans = [], []
    for doc_matches in matches:
        starts, ends, is_later = (
            field.to_numpy(False) for field in doc_matches.values.flatten()
        )
        repeated_words.append(np.subtract(*merged(starts, ends)[::-1]).sum())
        removed_spans.append(
            list(zip(*merged(starts[is_later], ends[is_later]), strict=True))
        )
    return {"repeated_words": repeated_words, "removed": removed_spans}


def _remove_passages(texts: pa.Array, passages: pa.Array) -> dict:
    words = Words(texts.fill_null(""))
    results = texts.cast(pa.binary()).to_pylist()
    repeated_words, removed_words = np.zeros((2, len(texts)), np.int64)
    removed_spans = [[] for _ in results]
    for row, doc_passages in enumerate(passages.to_pylist()):
        if doc_passages:
            original = results[row]
            segments = []
            byte_offset = 0
            char_offset = 0
            starts = (
                words.starts[words.bounds[row] : words.bounds[row + 1]]
                - words.text_starts[row]
            )
            starts = np.append(starts, len(original))
            for span in doc_passages["removed"]:
                segments.append(original[byte_offset : starts[span["start"]]])
                char_start = char_offset + len(segments[-1].decode())
                byte_offset = starts[span["end"]]
                char_offset = char_start + len(
                    original[starts[span["start"]] : byte_offset].decode()
                )
                removed_spans[row].append((char_start, char_offset))
                removed_words[row] += span["end"] - span["start"]
            results[row], repeated_words[row] = (
                b"".join([*segments, original[byte_offset:]]),
                doc_passages["repeated_words"],
            )
    return {
        "text": results,
        "n_words": words.counts,
        "n_repeated_words": repeated_words,
        "n_removed_words": removed_words,
        "removed_spans": removed_spans,
    }
