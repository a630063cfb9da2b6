"""Connected components by randomised contraction.

In each iteration, every task computes the components of its local edges. Each node is then merged into its leader,
the lowest-ranked node that any task connected it to. Ranks are re-randomised per iteration, so a constant fraction of
the nodes is eliminated each time: the iteration count is logarithmic in the graph's size, regardless of its diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The edges of a high-degree node are
distributed across tasks like any other rows.
"""

import math
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import lookup_join, skew_join
from shoreledger.sources.workspace import staged

# Number of Arrow batches of edges that a task processes at a time.
_BATCHES_PER_CHUNK = 100

# Target number of edges per task. Components that span fewer tasks converge in fewer iterations.
EDGES_PER_TASK = 200_000


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a `component` column identifying the connected component of each row's `node_col`.

    `edges` must have non-null columns `one` and `other` of the same type as `node_col`: string, binary or integer.
    Convergence is fastest when adjacent edges have similar values of `one`.
    """
    components = find_connected_components(edges, edges_per_task).selectExpr(
        f"node AS {node_col}", "leader AS component"
    )
    return lookup_join(df, components, [node_col]).withColumn(
        "component", F.coalesce("component", node_col)
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per `node` in `edges`, with its component's representative as `leader`."""
    node_type = dict(edges.dtypes)["one"]
    leader_mappings = []
    for seed in count():
        edges = staged(edges.select("one", "other"))
        n_tasks = math.ceil(edges.count() / edges_per_task)
        # Range partitioning keeps most components in one task and splits a high-degree node's edges across many.
        partitioned = (
            edges.repartitionByRange(n_tasks, "one", "other")
            if n_tasks > 1
            else edges.coalesce(1)
        )
        ranked = partitioned.selectExpr(
            "*",
            f"xxhash64(one, {seed}) AS one_rank",
            f"xxhash64(other, {seed}) AS other_rank",
        )
        star_edges = staged(
            ranked.mapInPandas(
                _build_star_edges, f"node {node_type}, centre {node_type}"
            )
        )
        leader_mapping = aggregate_by(
            star_edges,
            ["node"],
            leader=f"min_by(centre, struct(xxhash64(centre, {seed}), centre))",
            is_torn="min(centre) <> max(centre)",
        )
        leader_mappings.append(staged(leader_mapping))
        if leader_mappings[-1].where("is_torn").isEmpty():
            break
        edges = _contract_edges(star_edges, leader_mappings[-1])

    leaders = leader_mappings.pop()
    for previous_mapping in reversed(leader_mappings):
        next_mapping = leaders.selectExpr("node AS leader", "leader AS onward")
        leaders = staged(
            skew_join(previous_mapping, next_mapping, ["leader"]).selectExpr(
                "node", "nvl(onward, leader) AS leader"
            )
        )
    return leaders.select("node", "leader")


def _contract_edges(star_edges: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    relabelled = skew_join(
        star_edges, leader_mapping.selectExpr("node", "leader AS a"), ["node"]
    )
    relabelled = skew_join(
        relabelled,
        leader_mapping.selectExpr("node AS centre", "leader AS b"),
        ["centre"],
    )
    return (
        relabelled.where("a <> b")
        .selectExpr("least(a, b) AS one", "greatest(a, b) AS other")
        .distinct()
    )


def _build_star_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link every node to the lowest-ranked node of its component within each chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoints = pd.DataFrame(
            {
                "rank": np.concatenate([edges["one_rank"], edges["other_rank"]]),
                "node": np.concatenate([edges["one"], edges["other"]]),
            }
        )
        nodes = pd.Index(
            endpoints.drop_duplicates("node").sort_values(["rank", "node"])["node"]
        )
        roots = union_components(
            np.arange(len(nodes)),
            nodes.get_indexer(edges["one"]),
            nodes.get_indexer(edges["other"]),
        )
        yield pd.DataFrame({"node": nodes, "centre": nodes[roots]})


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along the given edges and return the updated `roots`, the lowest index in each node's component."""
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
