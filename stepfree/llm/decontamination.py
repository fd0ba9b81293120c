"""Detect benchmark passages in documents to keep evaluation data out of the training set.

The benchmark is compiled into Wu-Manber tables that are shipped to the executors, so the documents aren't shuffled.
A benchmark too large for one set of tables is sharded, and the documents are scanned once per shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.llm.documents import (
    join_findings,
    document_key,
    sanitize_text,
    with_arrow_columns,
)
from stepfree.llm.words import ASCII_NON_ALPHANUMERIC, Words, merged, concat_ranges
from stepfree.llm.wu_manber import WuManber
from stepfree.operators.joins import unique_column_name
from stepfree.storage.scratch import materialize

WINDOW_WORDS = 10

# Bytes of benchmark text per shard. A shard's tables use about 15x this much memory in every Python worker.
SHARD_BYTES = 8 * 1024 * 1024

SPANS = "array<struct<start: bigint, end: bigint>>"
SCHEMA = f"n_words bigint, n_hit bigint, hit_spans {SPANS}, item_ids array<string>"
NULL_FINDINGS_SQL = (
    f"cast(null as array<struct<hit_spans: {SPANS}, item_ids: array<string>>>)"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the items (``item_id``, ``text``) of ``benchmark``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z folded to lowercase. Every
    ``window_words`` consecutive words of an item form a window; a shorter item is a single window, and an item
    without words has none. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window.
    - ``hit_spans``: the matched words, as zero-based, half-open ranges of word indices.
    - ``item_ids``: the items with a matching window, as sorted distinct strings. Null ids are omitted.
    - ``contaminated``: whether any word matched.

    A null or empty text has no words and is not contaminated. An empty benchmark matches no documents.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = max(math.ceil((total_bytes or 0) / shard_bytes), 1)

    def search_shard(df: DataFrame, shard: int, prior_hits: Column) -> DataFrame:
        in_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        index = _BenchmarkIndex(items.filter(in_shard).toArrow(), window_words)
        annotated = with_arrow_columns(
            df, SCHEMA, index.findings, sanitize_text(), prior_hits
        )
        return annotated.withColumn("contaminated", F.col("n_hit") > 0)

    def materialize_shard_hits(shard: int) -> DataFrame:
        matched = search_shard(
            docs.select("doc_id", "text"), shard, F.expr(NULL_FINDINGS_SQL)
        ).filter("contaminated")
        return materialize(
            matched.select(
                document_key().alias("doc"),
                F.struct("hit_spans", "item_ids").alias("hits"),
            )
        )

    if n_shards == 1:
        return search_shard(docs, 0, F.expr(NULL_FINDINGS_SQL))
    hits = (
        reduce(DataFrame.union, map(materialize_shard_hits, range(1, n_shards)))
        .groupBy("doc")
        .agg(F.collect_set("hits"))
    )
    prior_hits_col = unique_column_name("_earlier", docs)
    return search_shard(
        join_findings(docs, hits, prior_hits_col), 0, F.col(prior_hits_col)
    ).drop(prior_hits_col)


class _BenchmarkIndex:
    """Index of benchmark windows. Each length has its own tables, so a short item doesn't limit all shift distances."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = Words(items["text"], ASCII_NON_ALPHANUMERIC, fold_case=True)
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].to_pylist()
        self.searches = []
        for length in range(1, window_words + 1):
            starts = (
                words.windows(length)
                if length == window_words
                else words.bounds[:-1][words.counts == length]
            )
            if len(starts):
                windows = encoded.indices.to_numpy()[
                    starts[:, None] + np.arange(length)
                ]
                patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
                order = np.argsort(pattern_ids)
                bounds = np.searchsorted(
                    pattern_ids[order], np.arange(len(patterns) + 1)
                )
                self.searches.append(
                    (WuManber(patterns), bounds, words.text_of(starts)[order])
                )

    def findings(self, texts: pa.Array, prior_hits: pa.Array) -> dict:
        """Compute the result columns for ``texts``, merging in the hits from other shards."""
        words = Words(texts, ASCII_NON_ALPHANUMERIC, fold_case=True)
        spans_by_row = defaultdict(list)
        item_ids = [set() for _ in range(len(texts))]
        for row, spans, ids in self._occurrences(words):
            spans_by_row[row].append(spans)
            item_ids[row].update(ids)
        for row, shard_hits in enumerate(prior_hits.to_pylist()):
            for hits in shard_hits or ():
                spans_by_row[row].append(
                    np.array(
                        [(span["start"], span["end"]) for span in hits["hit_spans"]]
                    ).T
                )
                item_ids[row].update(hits["item_ids"])
        hit_spans = [[] for _ in range(len(texts))]
        for row, spans in spans_by_row.items():
            hit_spans[row] = list(zip(*merged(*np.hstack(spans)), strict=True))
        return {
            "n_words": words.counts,
            "n_hit": [sum(end - start for start, end in spans) for spans in hit_spans],
            "hit_spans": hit_spans,
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
        }

    def _occurrences(self, words: Words) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        """Yield (row index, match starts and ends, item ids) for each window length and each text with hits."""
        token_ids = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        for matcher, bounds, items in self.searches:
            starts, pattern_ids = matcher.search(token_ids)
            rows = words.text_of(starts)
            valid_hits = np.flatnonzero(
                starts + matcher.length <= words.bounds[rows + 1]
            )
            sorted_hits = valid_hits[np.argsort(rows[valid_hits])]
            hit_rows, split_points = np.unique(rows[sorted_hits], return_index=True)
            for row, hits in zip(
                hit_rows.tolist(), np.split(sorted_hits, split_points)[1:], strict=True
            ):
                span_starts = starts[hits] - words.bounds[row]
                matched_ids = np.unique(pattern_ids[hits])
                item_rows = np.unique(
                    items[
                        concat_ranges(
                            bounds[matched_ids],
                            bounds[matched_ids + 1] - bounds[matched_ids],
                        )
                    ]
                )
                yield row, np.stack([span_starts, span_starts + matcher.length]), [
                    self.item_ids[i] for i in item_rows
                ]
