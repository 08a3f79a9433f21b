"""Centrality measures for the reply graph: PageRank and k-core."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.operators.replies.graph import build_symmetric_edges
from radiolog.plans.joins import repeated_join, salted_join
from radiolog.plans.scratch import checkpoint_eagerly

DAMPING = 0.85
ITERATIONS = 20
K_CORE_MIN_PARTNERS = 5


def compute_page_rank(
    graph: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute weighted PageRank. Dangling nodes (radios that never reply) spread their score over all nodes.

    Each score is a uniform base score plus the contributions from incoming edges. Scores sum to 1,
    so the base score is derived from the total contributions without an extra join.
    """
    edges = checkpoint_eagerly(
        graph.select(
            F.col("from_radio_id").alias("radio_id"), "to_radio_id", "n_replies"
        )
    )
    replies_sent = edges.groupBy("radio_id").agg(
        F.sum("n_replies").alias("replies_sent")
    )
    replies_received = (
        edges.groupBy("to_radio_id")
        .agg(F.sum("n_replies"))
        .toDF("radio_id", "replies_received")
    )
    radios = checkpoint_eagerly(replies_sent.join(replies_received, "radio_id", "full"))
    n_radios = max(radios.count(), 1)
    normalized_edges = checkpoint_eagerly(
        salted_join(edges, radios, "radio_id", spread_by="to_radio_id").select(
            "radio_id",
            "to_radio_id",
            (F.col("n_replies") / F.col("replies_sent")).alias("share"),
        )
    )

    base_score = 1 / n_radios
    contributions = radios.select("radio_id", F.lit(0.0).alias("received"))
    with repeated_join(
        normalized_edges, "radio_id", spread_by="to_radio_id"
    ) as join_edges:
        for _ in range(iterations):
            # Keep `base_score` out of the join so that the join's generated code is compiled only once.
            inflow = F.sum(
                F.col("share") * F.zeroifnull("received")
            ) + base_score * F.sum("share")
            contributions = checkpoint_eagerly(
                join_edges(contributions, "left")
                .groupBy(F.col("to_radio_id").alias("radio_id"))
                .agg((damping * inflow).alias("received"))
            )
            base_score = (
                1 - contributions.agg(F.zeroifnull(F.sum("received"))).first()[0]
            ) / n_radios
    return radios.join(contributions, "radio_id", "left").select(
        "radio_id",
        (base_score + F.zeroifnull("received")).alias("score"),
        F.zeroifnull("replies_received").alias("replies_received"),
    )


def find_k_core(graph: DataFrame, min_partners: int = K_CORE_MIN_PARTNERS) -> DataFrame:
    """Return the k-core: the largest subgraph where each radio has at least `min_partners` mutual-reply partners.

    Radios with too few remaining partners are pruned iteratively until convergence. Degrees only
    decrease, so a pruned radio can never qualify again and the edge table never needs updating.
    """

    def filter_by_min_degree(edges: DataFrame) -> DataFrame:
        return checkpoint_eagerly(
            edges.groupBy("radio_id").count().where(F.col("count") >= min_partners)
        )

    mutual_edges = checkpoint_eagerly(
        build_symmetric_edges(graph).where("are_mutual").select("radio_id", "neighbour")
    )
    candidates = core = filter_by_min_degree(mutual_edges)
    size, previous_size = core.count(), None
    with repeated_join(mutual_edges, "neighbour", spread_by="radio_id") as join_edges:
        while size != previous_size:
            core = filter_by_min_degree(
                join_edges(core.select(F.col("radio_id").alias("neighbour")))
            )
            size, previous_size = core.count(), size
    return candidates.toDF("radio_id", "n_partners").join(
        core.toDF("radio_id", "n_core_partners"), "radio_id"
    )
