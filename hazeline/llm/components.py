"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.llm.frames import join_summary


def connected_components(links: DataFrame) -> DataFrame:
    """`doc_id` and `component_id`, the smallest id within reach, for both ends of the two-column `links`.

    Every step is a pre-aggregated minimum and a splittable join, so a hub's links never meet in one
    task. The number of steps grows with the logarithm of a component's size.
    """
    left, right = links.columns
    edges = links.select(
        F.greatest(left, right).alias("child"), F.least(left, right).alias("parent")
    )
    while True:
        edges = checkpoint(edges.filter("child != parent").distinct())
        if _is_star_forest(edges):
            roots = edges.selectExpr("parent AS child", "parent").distinct()
            return edges.unionByName(roots).toDF("doc_id", "component_id")
        edges = _large_star(_small_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every child has one parent and no children."""
    ends = edges.selectExpr("stack(2, child, 1, parent, 0) AS (node, is_child)")
    degrees = ends.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_child").alias("is_child")
    )
    return degrees.filter("is_child = 1 AND degree > 1").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each child, and its other parents, under its lowest parent."""
    joined = join_summary(edges, _min_parents(edges), "child")
    return joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Pass each parent's children on to its own lowest parent."""
    above = _min_parents(edges).withColumnRenamed("child", "parent")
    return join_summary(edges, above, "parent", "left").selectExpr(
        "child", "coalesce(lowest, parent) AS parent"
    )
