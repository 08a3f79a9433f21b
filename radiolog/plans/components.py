"""Connected components: groups of transitively linked ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.plans.joins import Salts, salted_join
from radiolog.plans.scratch import checkpoint_eagerly, staged


def connected_components_by_key(node_keys: DataFrame) -> DataFrame:
    """Compute `connected_components` from (node, key) rows, linking nodes that share a key.

    Each node is linked only to the smallest node with the same key, rather than pairwise.
    `node_keys` is read several times, so it should be checkpointed.
    """
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("smallest"), F.max("node").alias("largest"))
        .where(F.col("smallest") < F.col("largest"))
    )
    edges = salted_join(node_keys, shared_keys, "key", spread_by="node")
    return connected_components(
        edges.select(F.col("node").alias("a"), F.col("smallest").alias("b"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in the edges (a, b) with the smallest id in its `component`.

    Each pass contracts the graph by merging every node into a representative of its neighbourhood,
    until no edges remain. Even a long chain takes a logarithmic number of passes (Bögeholz et al.,
    "In-database connected component analysis").
    """
    edges = _simplify_edges(edges)
    mappings = []
    while not edges.isEmpty():
        symmetric_edges = edges.union(edges.select("b", "a"))
        representatives = staged(
            _select_representatives(symmetric_edges, pass_no=len(mappings))
        )
        mappings.append(representatives)
        salts = Salts.measure(symmetric_edges, "a")
        edges = salts.join(
            edges, representatives.toDF("a", "leader_a"), "a", spread_by="b"
        )
        edges = salts.join(
            edges, representatives.toDF("b", "leader_b"), "b", spread_by="a"
        )
        edges = _simplify_edges(edges.select("leader_a", "leader_b").toDF("a", "b"))

    labels = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, labels.toDF("leader", "later"), "leader", "node", "left"
        )
        labels = joined.select("node", F.coalesce("later", "leader").alias("leader"))
    labels = checkpoint_eagerly(labels)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return salted_join(labels, component_ids, "leader", spread_by="node").drop("leader")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return staged(edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct())


def _select_representatives(symmetric_edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the node that sorts first among itself and its neighbours.

    Passes alternate between id order, which contracts a star centred on its smallest node in one
    step, and a new pseudorandom order, which shortens any chain by a constant factor.
    """

    def sort_key(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(pass_no)) if pass_no % 2 else F.col(node_col)

    representative = F.when(sort_key("b") < sort_key("a"), F.col("b")).otherwise(
        F.col("a")
    )
    return (
        symmetric_edges.groupBy("a")
        .agg(F.min_by("b", sort_key("b")).alias("b"))
        .select(F.col("a").alias("node"), representative.alias("leader"))
    )
