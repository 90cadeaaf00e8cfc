"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, lit

from tabreg.llm.staging import stage
from tabreg.operators.skew import salted_join


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own. The edge count never grows, long chains converge in a
    logarithmic number of iterations, and each iteration is materialized.
    """
    node_cols = input_edges.columns
    edges = stage(
        input_edges.select(
            greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
        )
        .filter("node != root")
        .distinct()
        .withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        edges = stage(_small_star(_large_star(edges)))
    return edges.drop("moved")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if lower."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lower")
    joined = salted_join(edges, min_neighbours, ["root"], col("node"), "left")
    return _deduplicate_edges(
        joined.selectExpr(
            "node", "coalesce(lower, root) AS root", "lower IS NOT NULL AS moved"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its smallest neighbour."""
    with_min_root = edges.withColumn(
        "lowest", F.min("root").over(Window.partitionBy("node"))
    )
    return _deduplicate_edges(
        with_min_root.selectExpr(
            "IF(root = lowest, node, root) AS node",
            "lowest AS root",
            "moved OR root != lowest AS moved",
        )
    )
