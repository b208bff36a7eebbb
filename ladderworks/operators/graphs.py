"""Iterative graph algorithms built from joins and aggregations, with a reliable checkpoint after every iteration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from ladderworks.operators.skew import find_hot_keys, skew_join
from ladderworks.sources.scratch import checkpoint_rows


def with_node_ids(
    df: DataFrame, key_col: str, *agg_exprs: str
) -> tuple[DataFrame, DataFrame]:
    """Replace the long string ids in ``key_col`` with a numeric surrogate key, ``node``, that is cheaper to shuffle.

    Returns a node table (one row per id, with its ``node`` and the SQL ``agg_exprs``) and the rekeyed input rows.
    """
    nodes = df.groupBy(key_col).agg(*map(expr, agg_exprs))
    nodes = checkpoint_rows(
        nodes.sortWithinPartitions(key_col).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    return nodes, checkpoint_rows(
        skew_join(df, nodes.select(key_col, "node"), [key_col]).drop(key_col)
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``: the smallest node connected to it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). These steps never increase the edge count, and each iteration halves the length of a chain.
    """
    pairs = edge_list.toDF("a", "b").filter("a <> b")
    edges = checkpoint_rows(
        pairs.selectExpr("greatest(a, b) AS child", "least(a, b) AS parent").distinct()
    )
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(
            edges.selectExpr("explode(array(child, parent)) AS node"),
            ["node"],
            2 * edges.count(),
        )

        grandparents = _min_parents(edges).toDF("parent", "lowest")
        reparented = skew_join(edges, grandparents, ["parent"], "left", hot_keys)
        reparented = reparented.selectExpr(
            "child", "coalesce(lowest, parent) AS parent"
        )

        joined = skew_join(
            reparented, _min_parents(reparented), ["child"], hot=hot_keys
        )
        edges = checkpoint_rows(
            joined.selectExpr(
                "if(parent = lowest, child, parent) AS child", "lowest AS parent"
            ).distinct()
        )
    return edges.union(edges.select("parent", "parent").distinct()).toDF(
        "node", "component"
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(expr("min(parent) AS lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_child) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
