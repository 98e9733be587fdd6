"""Connected components for graphs of any size, by contracting size-bounded edge partitions."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirestats.operators.lookups import lookup, salted_lookup, with_salt
from shirestats.storage.workspace import checkpoint, ship_library

EDGES_PER_PARTITION = 500_000


def connected_components(
    edges: DataFrame, edges_per_piece: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each edge endpoint as ``node``, with the smallest node in its component as ``root``.

    ``edges`` must have two non-null integer columns. Each iteration partitions the edges and
    contracts every partition within a task. A node that appears in several partitions links their
    local roots, and these links are the edges of the next iteration. Edges are partitioned by one
    endpoint, so adjacent edges are co-located and each iteration removes a constant fraction.
    """
    ship_library(edges.sparkSession)
    edges = edges.toDF("a", "b").selectExpr(
        "CAST(a AS BIGINT) AS a", "CAST(b AS BIGINT) AS b"
    )
    root_mappings = []
    while True:
        edges = checkpoint(edges)
        n_partitions = ceil(edges.count() / edges_per_piece)
        local_roots = checkpoint(
            _contract_edges(edges, n_partitions, seed=len(root_mappings))
        )
        if n_partitions <= 1:
            break
        min_roots = checkpoint(
            local_roots.groupBy("node").agg(F.min("root").alias("least"))
        )
        root_mappings.append(min_roots)
        root_links = salted_lookup(
            local_roots, min_roots, ["node"], spread_by=["root"]
        ).where("root <> least")
        edges = root_links.selectExpr("root AS a", "least AS b").distinct()

    roots = local_roots
    for min_roots in reversed(root_mappings):
        joined_df = lookup(
            min_roots, roots.toDF("least", "root"), ["least"], ["node"], "left"
        )
        roots = checkpoint(
            joined_df.selectExpr("node", "coalesce(root, least) AS root")
        )
    return roots


def _contract_edges(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    if n_partitions <= 1:
        partitioned_df = edges.withColumn("piece", F.lit(0))
    else:
        anchor = F.expr(f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)")
        salted_df = with_salt(
            edges.withColumn("anchor", anchor), ["anchor"], ["a", "b"], "salt"
        )
        partitioned_df = salted_df.withColumn(
            "piece", F.pmod(F.xxhash64("anchor", "salt"), F.lit(n_partitions))
        )
    grouped = partitioned_df.select("piece", "a", "b").groupBy("piece")
    return grouped.applyInArrow(_find_partition_roots, "node bigint, root bigint")


def _find_partition_roots(piece: pa.Table) -> pa.Table:
    """Find each node's root within one partition, using vectorized union-find.

    Each iteration links the larger root of every edge to the smaller one, then compresses paths.
    """
    endpoints = np.concatenate([piece["a"].to_numpy(), piece["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (roots_differ := a != b).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    return pa.table({"node": nodes, "root": nodes[parent]})
