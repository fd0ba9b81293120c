"""Candidate generation for a set similarity join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples on average ``1 / threshold`` MinHash tokens from the sketches and assigns each of its sets
to one child per sampled token. Two sets that meet the threshold therefore share at least one child on average,
while dissimilar sets quickly diverge. A node stops splitting when it is small enough for all-pairs comparison, or
when its sets are too similar for a split to separate them. Independent trees are added to reach the target recall.

The output is candidate groups that contain the similar pairs, rather than the pairs, so it is linear in the input.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.documents import map_groups
from stepfree.llm.shingles import SKETCH_TOKENS, find_component_roots
from stepfree.llm.union_find import UnionFind
from stepfree.llm.words import GOLDEN_GAMMA, mix64
from stepfree.operators.joins import materialize_and_coalesce, lookup_join, measured

SMALL_NODE = 256

# Computing node sizes requires a shuffle, so split this many levels between counts.
LEVELS_PER_ROUND = 3

# The tree count is chosen to meet the target recall for pairs whose nodes only become small at this depth.
PLANNED_DEPTH = 9

# A large node is dense if the mean similarity of its sampled members reaches this fraction of the threshold.
DENSE_SHARE, DRAWN_MEMBERS = 0.8, 8

# False negative rate of the sketch filter for a pair whose similarity equals the threshold.
SKETCH_MISS_PROBABILITY = 1e-6


def find_candidate_groups(
    sets: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return (``group``, ``set_id``) rows for a materialized table of ``set_id`` and ``sketch``. Groups may overlap."""
    nodes = sets.withColumn(
        "node",
        F.explode(F.sequence(F.lit(1), F.lit(required_tree_count(threshold, recall)))),
    )
    small_dfs, dense_dfs = [], []
    while True:
        for _ in range(LEVELS_PER_ROUND):
            nodes = _split_nodes(nodes, threshold)
        sizes = (
            nodes.groupBy("node")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        sizes = measured(sizes, large=F.count_if(F.col("size") > SMALL_NODE))
        # Most sets are in singleton nodes, so filter those out before joining the sketches.
        members = materialize_and_coalesce(
            lookup_join(nodes.select("node", "set_id"), sizes, ["node"]).join(
                sets, "set_id"
            )
        )
        small_dfs.append(members.filter(F.col("size") <= SMALL_NODE))
        if not sizes.metrics["large"]:
            break
        large_df = members.filter(F.col("size") > SMALL_NODE)
        dense_nodes = measured(_find_dense_nodes(large_df, threshold))
        large_df = lookup_join(large_df, dense_nodes, ["node"], "left")
        dense_dfs.append(
            large_df.filter(F.isnotnull("leader")).select("set_id", "leader")
        )
        if dense_nodes.count == sizes.metrics["large"]:
            break
        nodes = large_df.filter(F.isnull("leader")).select("node", "set_id", "sketch")

    groups = _group_small_nodes(reduce(DataFrame.union, small_dfs), threshold)
    return (
        groups.union(_group_dense_nodes(reduce(DataFrame.union, dense_dfs)))
        if dense_dfs
        else groups
    )


def required_tree_count(threshold: float, recall: float) -> int:
    """Return how many trees a pair at the threshold needs to collide at ``PLANNED_DEPTH`` with the given ``recall``."""
    n_children, p_extra_child = divmod(1 / threshold, 1)
    p_collision = 1.0
    for _ in range(PLANNED_DEPTH):
        p_miss = 1 - threshold * p_collision
        p_collision = 1 - p_miss**n_children * (
            1 - p_extra_child + p_extra_child * p_miss
        )
    return (
        1
        if p_collision == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - p_collision))
    )


def min_matching_tokens(threshold: float) -> int:
    """Return the minimum number of matching tokens for two sketches to be a candidate pair."""
    binomial_pmf = (
        math.comb(SKETCH_TOKENS, n_matches)
        * threshold**n_matches
        * (1 - threshold) ** (SKETCH_TOKENS - n_matches)
        for n_matches in range(SKETCH_TOKENS)
    )
    return sum(
        p_cumulative <= SKETCH_MISS_PROBABILITY
        for p_cumulative in accumulate(binomial_pmf)
    )


def _split_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    """Split nodes into children. Sampling hashes the node's path, so all its members agree without a shuffle."""
    n_children = F.floor(
        1 / threshold + F.pmod(F.xxhash64("node"), F.lit(2**20)) / 2**20
    )
    token_index = F.pmod(F.xxhash64("node", "child"), F.lit(SKETCH_TOKENS)).cast("int")
    children = nodes.withColumn("child", F.explode(F.sequence(F.lit(1), n_children)))
    path_hash = F.xxhash64(
        "node", "child", F.substring("sketch", 2 * token_index + 1, 2)
    )
    return children.select(path_hash.alias("node"), "set_id", "sketch")


def _find_dense_nodes(members: DataFrame, threshold: float) -> DataFrame:
    samples = (
        F.min_by("sketch", F.xxhash64("node", "set_id", F.lit(seed)))
        for seed in range(DRAWN_MEMBERS)
    )
    nodes = members.groupBy("node").agg(
        F.min("set_id").alias("leader"), F.concat(*samples).alias("drawn")
    )
    n_tokens = (DRAWN_MEMBERS - 1) * SKETCH_TOKENS
    adjacent_matches = F.filter(
        F.sequence(F.lit(1), F.lit(2 * n_tokens), F.lit(2)),
        lambda pos: F.substring("drawn", pos, 2)
        == F.substring("drawn", pos + 2 * SKETCH_TOKENS, 2),
    )
    return nodes.filter(
        F.size(adjacent_matches) >= DENSE_SHARE * threshold * n_tokens
    ).select("node", "leader")


def _group_dense_nodes(members: DataFrame) -> DataFrame:
    """Merge overlapping dense nodes into one group, since the trees repeatedly find the same near-duplicate cluster."""
    components = (
        UnionFind().union(members).find(members.select("set_id").distinct(), "set_id")
    )
    return components.select(
        F.xxhash64(F.lit("dense"), "component").alias("group"), "set_id"
    )


def _group_small_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Group similar sets per node. Merge overlapping groups if the result is small, so most sets are compared once."""
    compare = partial(_compare_sketches, least_equal=min_matching_tokens(threshold))
    groups = map_groups(
        members.drop("size"),
        "node",
        ["set_id"],
        compare,
        "group bigint, set_id bigint, leader bigint",
    )
    groups = materialize_and_coalesce(groups)
    components = (
        UnionFind().union(groups.select("set_id", "leader")).find(groups, "set_id")
    )
    # An approximate count is enough, as it only selects between two ways of comparing the same sets.
    sizes = components.groupBy("component").agg(
        F.approx_count_distinct("set_id", 0.2).alias("size")
    )
    sizes = sizes.filter(F.col("size") > SMALL_NODE)
    group = F.when(
        F.isnull("size"), F.xxhash64(F.lit("merged"), "component")
    ).otherwise(F.col("group"))
    return (
        lookup_join(components, sizes, ["component"], "left")
        .select(group.alias("group"), "set_id")
        .distinct()
    )


def _compare_sketches(
    batch: pa.RecordBatch, bounds: np.ndarray, least_equal: int
) -> Iterator[dict]:
    """Compare all sketch pairs in each node and yield the non-singleton groups, keyed by a hash of their members."""
    set_ids = batch["set_id"].to_numpy()
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint16).reshape(
        -1, SKETCH_TOKENS
    )
    roots = np.empty(len(set_ids), np.int64)
    for start, end in pairwise(bounds.tolist()):
        node = sketches[start:end]
        roots[start:end] = start + find_component_roots(
            (node[:, None] == node).sum(axis=2, dtype=np.uint8) >= least_equal
        )
    group_ids = np.zeros(len(set_ids), np.uint64)
    np.add.at(group_ids, roots, mix64(set_ids.astype(np.uint64) + GOLDEN_GAMMA))
    has_match = np.bincount(roots)[roots] > 1
    roots = roots[has_match]
    yield {
        "group": group_ids[roots].astype(np.int64),
        "set_id": set_ids[has_match],
        "leader": set_ids[roots],
    }
