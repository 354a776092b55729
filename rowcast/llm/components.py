"""Connected components of arbitrarily large graphs, using iterative graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.llm.batches import Batches, Columns, map_batches, splitmix64
from rowcast.sources.staging import StagingArea

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, staging_area: StagingArea, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to a `label`, its component's representative.

    Edges are partitioned evenly, regardless of node degree. Each task computes its local
    components, every node is assigned its lowest-ranked root, and the edges that still connect
    different roots form a smaller graph. Ranks are re-randomized on every iteration, so even a long
    chain converges in a logarithmic number of iterations.
    """

    def contract(edges: DataFrame, depth: int) -> DataFrame:
        n_tasks = -(-edges.count() // links_per_task)
        partitioned = (
            edges.repartition(n_tasks, "a", "b") if n_tasks > 1 else edges.coalesce(1)
        )
        find_roots = partial(_find_local_roots, salt=depth)
        local_roots = staging_area.table(
            map_batches(partitioned, find_roots, "node long, root long, rank long")
        )
        if n_tasks <= 1:
            return local_roots.select("node", F.col("root").alias("label"))

        targets = staging_area.table(
            local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("target"))
        )
        remaining_edges = (
            local_roots.join(targets.toDF("node", "a"), "node")
            .join(targets.toDF("root", "b"), "root")
            .filter("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        labels = contract(staging_area.table(remaining_edges), depth + 1).toDF(
            "target", "label"
        )
        labeled = targets.join(labels, "target", "left")
        return staging_area.table(
            labeled.select("node", F.coalesce("label", "target").alias("label"))
        )

    return contract(edges.select("a", "b"), 0)


def _find_local_roots(edges: Batches, salt: int) -> Iterator[Columns]:
    """Find each node's root within a partition using vectorized union-find.

    Attach higher-ranked roots to lower-ranked ones and compress paths until no edge connects two
    different trees.
    """
    endpoints = [np.column_stack([batch["a"], batch["b"]]) for batch in edges]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints).ravel()
    hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(salt)).view(
        np.int64
    )
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    parent = np.arange(len(ranks))
    a, b = inverse[::2], inverse[1::2]
    while (roots_differ := a != b).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    nodes = endpoints[first_indices]
    yield [nodes, nodes[parent], ranks[parent]]
