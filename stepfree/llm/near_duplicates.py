"""Cluster near-duplicate documents using a chosen-path similarity join on their word shingle sets.

Identical sets are deduplicated first. The trees in :mod:`stepfree.llm.chosen_path` then generate candidate groups,
and only the candidates' texts are shuffled to verify the edges against the full sets.

A group too large for one task is hash-partitioned into blocks twice, with different salts, which connects a cluster
of near duplicates at a cost linear in its size. Sets still outside the largest component are then compared with the
whole group, block by block. An edge is therefore only skipped if its endpoints are already connected.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.llm.chosen_path import SMALL_NODE, find_candidate_groups
from stepfree.llm.documents import (
    document_key,
    doc_id_from_key,
    map_groups,
    iter_slices,
    sanitize_text,
    with_arrow_columns,
)
from stepfree.llm.shingles import (
    find_component_roots,
    compute_shingle_sets,
    find_similar_pairs,
    sketch_texts,
)
from stepfree.llm.union_find import UnionFind
from stepfree.operators.joins import (
    materialize_and_coalesce,
    lookup_join,
    measured,
    unique_column_name,
)

THRESHOLD = 0.8
SHINGLE_WORDS = 5
RECALL = 0.9999

# Target number of shingles per block. A block also holds at most about SMALL_NODE sets.
SHINGLES_PER_BLOCK = 2**20


def near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Words are split on ASCII whitespace, with A-Z folded to lowercase. A text with fewer than ``shingle_words`` words
    is a single shingle. Two documents match if their Jaccard similarity is at least ``threshold``. There are no false
    positives, and a pair exactly at the threshold is found with a probability of about ``recall`` or higher.

    ``component_id`` is the id of the first document in the connected component, and only that document is ``kept``.
    A null text, or one without words, has an empty set and matches nothing. Rows with the same id are distinguished
    by their text. Rows with a null id are included, and a component containing only such rows has a null id.
    """
    labelled = _with_component_representative(docs, threshold, shingle_words, recall)
    return labelled.select(
        doc_id_from_key(F.col("doc")).alias("doc_id"),
        "n_shingles",
        doc_id_from_key(F.col("first")).alias("component_id"),
        (F.col("doc") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as ``kept``, deduplicated by id and text."""
    labelled = _with_component_representative(docs, threshold, shingle_words, recall)
    join_key = unique_column_name("_doc", docs)
    keep_col = unique_column_name("_stays", docs)
    labelled = labelled.groupBy(
        F.col("doc").alias(join_key), (F.col("doc") == F.col("first")).alias(keep_col)
    ).count()
    duplicates = labelled.filter(~F.col(keep_col) | (F.col("count") > 1)).drop("count")
    duplicates = measured(duplicates, repeated=F.count_if(keep_col))
    flagged_docs = lookup_join(
        docs.withColumn(join_key, document_key()), duplicates, [join_key], "left"
    )
    deduplicated = flagged_docs.filter(F.isnull(keep_col))
    if duplicates.metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged_docs.filter(keep_col).dropDuplicates([join_key])
        )
    return deduplicated.drop(join_key, keep_col)


def _with_component_representative(
    docs: DataFrame, threshold: float, shingle_words: int, recall: float
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    sketch_func = partial(sketch_texts, length=shingle_words)
    sketches = with_arrow_columns(
        texts,
        "n_shingles bigint, fingerprint binary, sketch binary",
        sketch_func,
        F.col("text"),
    )
    sketches = materialize_and_coalesce(sketches.drop("text"))
    min_aggs = (F.min(name).alias(name) for name in ("doc", "n_shingles", "sketch"))
    sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(*min_aggs, F.count("*").alias("copies"))
    )
    sets = materialize_and_coalesce(
        sets.withColumn("set_id", F.monotonically_increasing_id())
    )

    candidate_groups = find_candidate_groups(
        sets.select("set_id", "sketch"), threshold, recall
    )
    members = materialize_and_coalesce(
        candidate_groups.join(sets.select("set_id", "doc", "n_shingles"), "set_id")
    )
    compare_func = partial(
        _compare_sets, shingle_words=shingle_words, threshold=Fraction(str(threshold))
    )
    components = _verify_candidates(members, texts, compare_func).find(
        sets.drop("sketch"), "set_id"
    )

    representatives = components.groupBy("component").agg(
        F.min("doc").alias("first"), F.sum("copies").alias("documents")
    )
    representatives = lookup_join(
        components, representatives.filter(F.col("documents") > 1), ["component"]
    ).select("fingerprint", "first")
    labelled = lookup_join(
        sketches.drop("sketch"), representatives, ["fingerprint"], "left"
    )
    return labelled.select(
        "doc", "n_shingles", F.coalesce("first", "doc").alias("first")
    )


def _verify_candidates(
    members: DataFrame, texts: DataFrame, compare_func: partial
) -> UnionFind:
    """Verify the candidate pairs within each group and return the resulting connected components."""
    candidate_docs = members.select("doc", "set_id").distinct()
    texts = materialize_and_coalesce(
        lookup_join(texts, candidate_docs, ["doc"])
        .select("set_id", "text")
        .dropDuplicates(["set_id"])
    )

    def find_block_edges(assignments: DataFrame) -> DataFrame:
        blocks = assignments.select(
            F.xxhash64("group", "row", "column").alias("block"), "set_id"
        ).join(texts, "set_id")
        return map_groups(
            blocks, "block", ["set_id"], compare_func, "set_id bigint, leader bigint"
        )

    weight = (
        F.greatest("n_shingles", F.lit(SHINGLES_PER_BLOCK // SMALL_NODE))
        / SHINGLES_PER_BLOCK
    )
    large_groups = measured(
        members.groupBy("group")
        .agg(F.ceil(F.sum(weight)).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    members = lookup_join(members, large_groups, ["group"], "left").fillna(
        {"blocks": 1}
    )
    assignments = members.withColumn(
        "row", _explode_block_ids(F.least("blocks", F.lit(2)))
    )
    assignments = assignments.withColumn(
        "column", F.pmod(F.xxhash64("set_id", "row"), "blocks")
    )
    components = UnionFind().union(find_block_edges(assignments))
    if not large_groups.count:
        return components

    members = components.find(members.filter(F.col("blocks") > 1), "set_id")
    component_weights = (
        members.groupBy("group", "component")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("group")
    )
    group_stats = component_weights.agg(
        F.max_by("component", F.struct("weight", "component")).alias("crowd"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
    )
    members = lookup_join(
        members, group_stats.filter(F.col("stray_blocks") > 0), ["group"]
    )
    all_members = members.withColumn(
        "row", _explode_block_ids(F.col("stray_blocks"))
    ).withColumn("column", _hash_to_block("blocks"))
    unmatched = members.filter(F.col("component") != F.col("crowd"))
    unmatched = unmatched.withColumn("row", _hash_to_block("stray_blocks")).withColumn(
        "column", _explode_block_ids(F.col("blocks"))
    )
    return components.union(find_block_edges(all_members.union(unmatched)))


def _explode_block_ids(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def _hash_to_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), blocks)


def _compare_sets(
    batch: pa.RecordBatch, bounds: np.ndarray, shingle_words: int, threshold: Fraction
) -> Iterator[dict]:
    """Compare the full shingle sets in each block and map every set to the first set in its connected component."""

    def iter_shingle_sets() -> Iterator[np.ndarray]:
        for row_slice in iter_slices(batch["text"]):
            shingles, set_bounds = compute_shingle_sets(
                batch["text"][row_slice], shingle_words
            )
            yield from np.split(shingles, set_bounds[1:-1])

    sets = iter_shingle_sets()
    roots = np.empty(batch.num_rows, np.int64)
    for start, end in pairwise(bounds.tolist()):
        roots[start:end] = start + find_component_roots(
            find_similar_pairs(list(islice(sets, end - start)), threshold)
        )
    yield {"set_id": batch["set_id"], "leader": batch["set_id"].take(roots)}
