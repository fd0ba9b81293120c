"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative among the nodes it is known to reach, then rewrites the edges
to connect representatives. The graph shrinks by a constant factor per iteration, regardless of its diameter.
No step collects a node's neighbours, so high-degree nodes and giant components stay distributed across tasks.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.operators.joins import lookup_join
from stepfree.storage.scratch import as_table, materialize

# Maximum number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the bigint edges (``src``, ``dst``) with its ``component``, the id of a member node.

    Nodes with only self-loops are omitted.
    """
    edges = _normalize_edges(edges)
    contractions = []
    for seed in count():
        representatives = materialize(_find_representatives(edges, seed))
        contractions.append(representatives)
        edges = _normalize_edges(
            _relabel(_relabel(edges, "src", representatives), "dst", representatives)
        )
        if edges.isEmpty():
            break
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels.select("node", "component")


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node; a node without edges is its own component."""
    return _relabel(
        df.withColumn("component", F.col(node_col)),
        "component",
        connected_components(edges),
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected_df = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return as_table(undirected_df.filter(F.col("src") != F.col("dst")).distinct())


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, lookup_df, [column], "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among those connected to it within a chunk."""
    hashed_df = edges.select(
        "src",
        "dst",
        *(
            F.xxhash64(F.lit(seed), column).alias(f"{column}_draw")
            for column in ("src", "dst")
        ),
    )
    candidates_df = hashed_df.mapInArrow(
        _contract_chunks, "node bigint, component bigint, draw bigint"
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("component", "draw").alias("component")
    )


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_CHUNK:
            yield _contract(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _contract(pa.Table.from_batches(chunk))


def _contract(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find on one chunk, using the node with the lowest hash as each component's root."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    # Hashing a single bigint is a bijection, so each hash uniquely identifies its node.
    endpoint_hashes = np.concatenate(
        [edges["src_draw"].to_numpy(), edges["dst_draw"].to_numpy()]
    )
    hashes, first_indices, node_indices = np.unique(
        endpoint_hashes, return_index=True, return_inverse=True
    )
    nodes, (src, dst) = endpoints[first_indices], np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch(
        {"node": nodes, "component": nodes[root], "draw": hashes[root]}
    )
