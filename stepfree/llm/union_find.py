"""Union-find over an edge table, using only built-in Spark functions.

Each iteration attaches every root to its smallest adjacent root, then compresses paths by pointer jumping.
The number of roots that still have edges at least halves every two iterations. No step collects a node's
neighbours or a component's members, so high-degree nodes and giant components stay distributed.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.operators.joins import MeasuredTable, lookup_join, measured
from stepfree.storage.scratch import as_table

# The tables shrink with each iteration, so the partition count scales with their size.
EDGES_PER_TASK = 200_000

# A broadcast parent table allows several pointer jumps without a shuffle.
JUMPS_PER_STEP = 3


class UnionFind:
    """Disjoint sets of bigint nodes. A set's root is its smallest node; a node without edges is its own root."""

    def __init__(self) -> None:
        self.roots: MeasuredTable | None = None

    def find(
        self, df: DataFrame, node_col: str, output_col: str = "component"
    ) -> DataFrame:
        """Add the root of each row's node as ``output_col``."""
        return _replace_with_parent(
            df.withColumn(output_col, F.col(node_col)), output_col, self.roots
        )

    def union(self, edges: DataFrame) -> "UnionFind":
        """Merge the sets of each edge's endpoints. Duplicates, self-loops and null endpoints have no effect."""
        edges = measured(
            _map_edges_to_roots(edges.toDF("_node", "_parent"), self.roots)
        )
        while edges.count:
            new_roots = _compress_paths(
                _coalesce_partitions(edges)
                .groupBy("_node")
                .agg(F.min("_parent").alias("_parent"))
            )
            edges = measured(
                _map_edges_to_roots(_coalesce_partitions(edges), new_roots).distinct(),
                as_table,
            )
            if self.roots:
                remapped_df = _replace_with_parent(
                    _coalesce_partitions(self.roots), "_parent", new_roots
                )
                new_roots = measured(
                    remapped_df.unionByName(_coalesce_partitions(new_roots)), as_table
                )
            self.roots = new_roots
        return self


def _replace_with_parent(
    df: DataFrame, column: str, parents: MeasuredTable | None
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    if parents is None:
        return df
    lookup = replace(
        parents,
        rows=parents.rows.select(
            F.col("_node").alias(column), F.col("_parent").alias("_next")
        ),
    )
    return (
        lookup_join(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("_next", column))
        .select(df.columns)
    )


def _map_edges_to_roots(edges: DataFrame, roots: MeasuredTable | None) -> DataFrame:
    endpoint_cols = "_node", "_parent"
    edges = _replace_with_parent(
        _replace_with_parent(edges, "_node", roots), "_parent", roots
    ).filter(F.col("_node") != F.col("_parent"))
    return edges.select(F.greatest(*endpoint_cols), F.least(*endpoint_cols)).toDF(
        *endpoint_cols
    )


def _compress_paths(forest: DataFrame) -> MeasuredTable:
    """Apply pointer jumping until every node points directly to its root."""
    parents = measured(forest, as_table, moved=F.count("*"))
    while parents.metrics["moved"]:
        updated_df = _coalesce_partitions(parents)
        for _ in range(JUMPS_PER_STEP if parents.is_small else 1):
            updated_df = _replace_with_parent(
                updated_df.withColumn("_before", F.col("_parent")), "_parent", parents
            )
        parents = measured(
            updated_df, as_table, moved=F.count_if(F.col("_parent") != F.col("_before"))
        )
    return parents


def _coalesce_partitions(table: MeasuredTable) -> DataFrame:
    return table.rows.select("_node", "_parent").coalesce(
        max(math.ceil(table.count / EDGES_PER_TASK), 1)
    )
