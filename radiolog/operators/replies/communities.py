"""Louvain community detection on the reply graph.

Each radio starts in its own community and repeatedly moves to the neighbouring community with the highest
modularity gain. Communities are then contracted into the nodes of a smaller graph, and the process repeats
until no move improves modularity (Blondel et al., "Fast unfolding of communities in large networks"). Plain
label propagation is unsuitable: a gateway linked to every radio would collapse the graph into one community.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.operators.replies.graph import build_symmetric_edges
from radiolog.plans.joins import (
    BROADCAST_ROWS,
    MIN_ROWS_PER_TASK,
    Salts,
    repeated_join,
    salted_join,
)
from radiolog.plans.scratch import staged

# Contract the graph once the combined modularity gain of two sweeps falls below this threshold.
MIN_MODULARITY_GAIN = 0.01
# Updates are synchronous, so only some nodes move per sweep. Otherwise neighbours would oscillate forever.
MOVING_PERCENT = 70
# Approximate maximum number of edges per task, chosen to fit in memory.
EDGES_PER_TASK = 500_000
_EPSILON = 1e-12

# Takes the community assignments and the sweep number, and returns that sweep's moves.
_Sweep = Callable[[DataFrame, int], DataFrame]


def detect_communities(graph: DataFrame) -> DataFrame:
    """Assign each radio in the reply graph to a community, identified by its smallest radio id."""
    edges = staged(build_symmetric_edges(graph).drop("are_mutual"))
    nodes = staged(edges.groupBy("radio_id").agg(F.sum("weight").alias("strength")))
    level = _Level.of(nodes, edges, total=nodes.agg(F.sum("strength")).first()[0] or 1)
    # A final refinement pass reassigns radios that an early merge put in the wrong community.
    members, _ = level.improved(level.merged())

    communities = members.groupBy("community").agg(
        F.min("radio_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return salted_join(members, communities, "community", spread_by="radio_id").select(
        "radio_id", "community_id", "community_size"
    )


@dataclass(frozen=True)
class _Level:
    """One level of the Louvain hierarchy. Nodes are radios, or communities keyed by a member's `radio_id`.

    Intra-community edges count towards a node's `strength` but need no weight, since no move cuts them.
    Each node has a zero-weight self-loop so that its current community is always a candidate.
    """

    nodes: DataFrame
    edges: DataFrame
    total: int
    has_few_nodes: bool

    @classmethod
    def of(cls, nodes: DataFrame, input_edges: DataFrame, total: int) -> "_Level":
        can_broadcast = nodes.count() <= BROADCAST_ROWS
        self_loops = nodes.withColumns(
            {"neighbour": F.col("radio_id"), "weight": F.lit(0)}
        )
        edges = _join_lookup(
            input_edges, nodes, "radio_id", "neighbour", can_broadcast
        ).unionByName(self_loops)
        return cls(nodes, staged(edges), total, can_broadcast)

    def merged(self) -> DataFrame:
        """Return each node's community after optimizing this level and, recursively, all contracted levels."""
        members, gain = self.improved(
            self.nodes.withColumn("community", F.col("radio_id"))
        )
        if gain <= _EPSILON:
            return members
        parents = (
            self._contracted(members)
            .merged()
            .select("radio_id", "community")
            .toDF("community", "above")
        )
        with_parents = _join_lookup(
            members, parents, "community", "radio_id", self.has_few_nodes
        )
        return staged(
            with_parents.select(
                "radio_id", "strength", F.col("above").alias("community")
            )
        )

    def improved(self, members: DataFrame) -> tuple[DataFrame, float]:
        """Run local-move sweeps from `members` and return the best assignment and its modularity gain."""
        modularities = []
        with (
            self._sweeps_in_place() if self.has_few_nodes else self._sweeps_by_shuffle()
        ) as run_sweep:
            for sweep_no in itertools.count():
                moves = staged(run_sweep(members, sweep_no))
                modularity, has_converged = _evaluate_sweep(moves, self.total)
                if not modularities or modularity > max(modularities):
                    best_members = members.select("radio_id", "strength", "community")
                modularities.append(modularity)
                if (
                    has_converged
                    or max(modularities) - max(modularities[:-2], default=-1)
                    < MIN_MODULARITY_GAIN
                ):
                    return best_members, max(modularities) - modularities[0]
                members = moves

    @contextmanager
    def _sweeps_in_place(self) -> Iterator[_Sweep]:
        """Yield a sweep function that broadcasts community assignments to cached edges partitioned by node."""
        partitioned_edges = self.edges.repartition(
            self._n_tasks(), "radio_id"
        ).sortWithinPartitions("radio_id")

        def run_sweep(members: DataFrame, sweep_no: int) -> DataFrame:
            labelled_edges = partitioned_edges.join(
                F.broadcast(self._homes(members)), "neighbour"
            )
            return _choose_moves(
                _get_candidate_communities(labelled_edges), self.total, sweep_no
            )

        partitioned_edges.persist()
        try:
            yield run_sweep
        finally:
            partitioned_edges.unpersist()

    @contextmanager
    def _sweeps_by_shuffle(self) -> Iterator[_Sweep]:
        """Yield a sweep function that joins edges to their neighbour's community, then shuffles once by source.

        Hub edges would skew that shuffle, so they are pre-aggregated in their existing partitions.
        """
        hub_salts = Salts.measure(self.edges, "radio_id")
        n_tasks = self._n_tasks()
        is_hub_edge = hub_salts.is_frequent("radio_id")
        with repeated_join(self.edges, "neighbour", spread_by="radio_id") as join_edges:

            def run_sweep(members: DataFrame, sweep_no: int) -> DataFrame:
                labelled_edges = join_edges(self._homes(members))
                non_hub_edges = labelled_edges.where(~is_hub_edge).repartition(
                    n_tasks, "radio_id"
                )
                moves = _choose_moves(
                    _get_candidate_communities(non_hub_edges), self.total, sweep_no
                )
                if hub_salts.pieces:
                    moves = moves.union(
                        _choose_moves(
                            _get_candidate_communities(
                                labelled_edges.where(is_hub_edge)
                            ),
                            self.total,
                            sweep_no,
                        )
                    )
                return moves

            yield run_sweep

    def _n_tasks(self) -> int:
        n_edges = self.edges.count()
        n_cores = self.edges.sparkSession.sparkContext.defaultParallelism
        n_waves = n_edges // (n_cores * EDGES_PER_TASK) + 1
        return min(n_edges // MIN_ROWS_PER_TASK + 1, n_waves * n_cores)

    def _homes(self, members: DataFrame) -> DataFrame:
        """Build a lookup from each node, keyed as `neighbour`, to its `community` and community `volume`."""
        volumes = members.groupBy("community").agg(F.sum("strength").alias("volume"))
        assignments = members.select(F.col("radio_id").alias("neighbour"), "community")
        return _join_lookup(
            assignments, volumes, "community", "neighbour", self.has_few_nodes
        )

    def _contracted(self, members: DataFrame) -> "_Level":
        assignments = members.select("radio_id", "community")
        if self.has_few_nodes:
            assignments = F.broadcast(assignments)
            salts = Salts({})
        else:
            salts = Salts.measure(self.edges, "radio_id")
        edges = salts.join(
            self.edges,
            assignments.toDF("radio_id", "near"),
            "radio_id",
            spread_by="neighbour",
        )
        edges = salts.join(
            edges,
            assignments.toDF("neighbour", "far"),
            "neighbour",
            spread_by="radio_id",
        )
        community_edges = (
            edges.where("near != far").groupBy("near", "far").sum("weight")
        )
        nodes = (
            members.groupBy("community").sum("strength").toDF("radio_id", "strength")
        )
        return _Level.of(
            staged(nodes),
            staged(community_edges.toDF("radio_id", "neighbour", "weight")),
            self.total,
        )


def _join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, can_broadcast: bool
) -> DataFrame:
    return (
        df.join(F.broadcast(lookup), key)
        if can_broadcast
        else salted_join(df, lookup, key, spread_by)
    )


def _get_candidate_communities(labelled_edges: DataFrame) -> DataFrame:
    """Return each radio's current and neighbouring communities, with their `volume` and its edge `weight` to each."""
    return labelled_edges.groupBy("radio_id", "strength", "community", "volume").agg(
        F.sum("weight").alias("weight"),
        F.bool_or(F.col("neighbour") == F.col("radio_id")).alias("is_own"),
    )


def _choose_moves(candidates: DataFrame, total: int, sweep_no: int) -> DataFrame:
    """Return each radio's next `community`, its previous one (`left`) and its edge `weight` to the latter."""
    strength = F.col("strength")
    radio_id = F.col("radio_id")
    volume_without_node = F.col("volume") - F.when(F.col("is_own"), strength).otherwise(
        0
    )
    gain = F.col("weight") - strength * (volume_without_node / total)
    ranking_key = F.struct(gain.alias("gain"), "is_own", "community")
    # A singleton may move in any sweep, but only to a community with a larger volume (ties broken by id).
    is_larger = (F.col("volume") > strength) | (
        (F.col("volume") == strength) & (F.col("community") < radio_id)
    )
    own_aggs = {
        name: F.max(F.when(F.col("is_own"), F.col(name)))
        for name in ("community", "volume", "weight")
    }
    # This aggregation requires a sort, which is much faster on one integer key than on two.
    best_candidates = candidates.groupBy("radio_id").agg(
        F.max("strength").alias("strength"),
        *(value.alias(f"own_{name}") for name, value in own_aggs.items()),
        F.max(ranking_key).alias("best"),
        F.max(F.when(F.col("is_own") | is_larger, ranking_key)).alias("best_larger"),
    )
    can_move = (
        F.pmod(F.xxhash64(radio_id, F.lit(sweep_no)), F.lit(100)) < MOVING_PERCENT
    )
    community = (
        F.when(F.col("own_volume") == strength, F.col("best_larger.community"))
        .when(can_move, F.col("best.community"))
        .otherwise(F.col("own_community"))
    )
    return best_candidates.select(
        "radio_id",
        "strength",
        community.alias("community"),
        F.col("own_community").alias("left"),
        F.col("own_weight").alias("weight"),
        F.col("best.is_own").alias("is_content"),
    )


def _evaluate_sweep(moves: DataFrame, total: int) -> tuple[float, bool]:
    """Return the modularity before the moves, excluding intra-node edges, and whether all nodes have converged."""
    modularity_term = F.sum("weight") / total - (F.sum("strength") / total) ** 2
    terms = moves.groupBy("left").agg(
        modularity_term.alias("term"), F.bool_and("is_content").alias("is_content")
    )
    return tuple(
        terms.agg(
            F.zeroifnull(F.sum("term")), F.count_if(~F.col("is_content")) == 0
        ).first()
    )
