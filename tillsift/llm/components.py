"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, isnull, least

from tillsift.operators.skew import find_hot_key_hashes, salted_join
from tillsift.sources.scratch import ScratchDirectory, snapshot


def connected_components(df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column integer edge list to its component's smallest node, `root`.

    Root nodes are omitted. The number of rounds is logarithmic in component size, the edge count
    never grows, and joins on high-degree nodes are salted.
    """
    src_col, dst_col = df.columns
    directed_df = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    ).filter("node > root")
    with ScratchDirectory(df.sparkSession) as scratch:
        edges = scratch.snapshot(directed_df.distinct())
        while not _is_star_forest(
            nodes := scratch.snapshot(_compute_node_stats(edges))
        ):
            edges = scratch.snapshot(_small_star(_large_star(edges, nodes), nodes))
        return snapshot(edges)


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Count the `lesser` and `greater` neighbours of each `id` and find the `lowest` lesser one."""
    endpoints_df = edges.selectExpr("stack(2, node, root, root, NULL) AS (id, below)")
    return endpoints_df.groupBy("id").agg(
        count("below").alias("lesser"),
        count_if(isnull("below")).alias("greater"),
        F.min("below").alias("lowest"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_df = nodes.filter("lesser > 0 AND greater > 0").selectExpr(
        "id AS root", "lowest"
    )
    joined_df = salted_join(
        edges, min_df, "root", "left", find_hot_key_hashes(nodes, "id", "greater")
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_df = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = salted_join(
        edges, min_df, "node", "inner", find_hot_key_hashes(nodes, "id", "lesser")
    )
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(nodes: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    return nodes.filter("lesser + least(greater, 1) > 1").count() == 0
