"""Distributed connected components for graphs too large for one machine."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterbook.llm.frames import choose_bucket_count, hash_bucket
from meterbook.llm.workers import ship_package
from meterbook.operators.joins import join_aggregates
from meterbook.runtime import checkpoint

EDGES_PER_PARTITION = 500_000


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star: one edge from every other node to the component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``links`` is an edge list with long columns ``node`` and ``root``, where ``node`` is the larger. Each
    iteration first redirects every edge to its root's own root (pointer jumping), which halves path lengths,
    and then contracts each bucket's edges into stars. Edges are partitioned by their larger endpoint, so the
    centre of a huge star is only ever a join key, where Spark can handle skew. Every iteration is checkpointed.
    """
    spark = links.sparkSession
    ship_package(spark)
    links = checkpoint(links.select("node", "root").distinct())
    num_buckets = choose_bucket_count(spark, links.count(), EDGES_PER_PARTITION)
    links = links.coalesce(num_buckets)
    while True:
        next_roots = links.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("onward")
        )
        star_edges = checkpoint(
            join_aggregates(links, next_roots, ["root"], "left")
            .withColumn("share", hash_bucket(num_buckets, "node"))
            .groupBy("share")
            .applyInArrow(_contract_edges, "node long, root long, settled boolean")
            .coalesce(num_buckets)
        )
        links = star_edges.drop("settled")
        if star_edges.filter("NOT settled").isEmpty():
            return links


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract one bucket's edges into stars.

    ``settled`` marks convergence: no input root has a root of its own, and no input node has multiple roots.
    """
    src = links["node"].to_numpy()
    nodes, roots = compute_star_edges(
        src, pc.coalesce(links["onward"], links["root"]).to_numpy()
    )
    converged = links["onward"].null_count == len(src) == len(np.unique(src))
    return pa.table(
        {"node": nodes, "root": roots, "settled": np.full(len(nodes), converged)}
    )
