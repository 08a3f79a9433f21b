"""Cluster similar rows into connected components without materializing the pairwise links.

Exact duplicates collapse into one *node*, identified by their minimum id. Each task emits only the
link count of each node and the minimum node reachable through the links that the task found.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.llm.tasks import Columns
from radiolog.plans.components import connected_components
from radiolog.plans.joins import salted_join
from radiolog.plans.scratch import staged

LINK_SUMMARY_SCHEMA = "node long, n_links long, root long"


def summarize_links(
    nodes: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns | None:
    """Aggregate links into `LINK_SUMMARY_SCHEMA` columns, or return None if there are no links.

    `left` and `right` are indices into `nodes`. Each link must appear only once.
    """
    if not len(left):
        return None
    n_links = np.bincount(left, row_counts[right], len(nodes)) + np.bincount(
        right, row_counts[left], len(nodes)
    )
    roots = _find_component_roots(len(nodes), left, right)
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, roots, nodes)
    has_links = n_links > 0
    return (
        nodes[has_links],
        n_links[has_links].astype(np.int64),
        min_node_ids[roots[has_links]],
    )


def classes(members: DataFrame, nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each `id` with its link count `n_links` and its `class_id`, the minimum id in its component.

    `members` (id, digest) and `nodes` (digest, node, copies) must be materialized. Members that share a
    digest are all linked to each other, and members with a null digest have no links.
    """
    summaries = staged(summaries)
    components = connected_components(
        summaries.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    linked_nodes = (
        summaries.groupBy("node")
        .agg(F.sum("n_links").alias("found"))
        .join(components, "node")
    )
    node_classes = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("class_id"),
    )
    return salted_join(
        members, node_classes, "digest", spread_by="id", how="left"
    ).select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's component, using union-find with pointer jumping."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
