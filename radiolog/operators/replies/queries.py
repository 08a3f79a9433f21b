"""Reply graph queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from radiolog.operators.replies import centrality, communities, graph
from radiolog.sources.tables import read_table


def reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replies from each radio to each other radio."""
    return graph.reply_graph(read_table(spark, data_dir, "calls"))


def reply_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each radio in the reply graph."""
    return centrality.compute_page_rank(reply_graph(spark, data_dir))


def reply_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply graph's k-core: radios with at least five neighbours also in the core."""
    return centrality.find_k_core(reply_graph(spark, data_dir))


def reply_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of radios that mostly reply to each other."""
    return communities.detect_communities(reply_graph(spark, data_dir))
