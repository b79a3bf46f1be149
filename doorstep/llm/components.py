"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from doorstep.llm.frames import Workspace
from doorstep.operators.lookup import lookup_join


def find_component_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, returned as ``parent``.

    Each row of ``edges`` links a ``node`` to a smaller ``parent``. Root nodes get no output row.
    The number of iterations is logarithmic in the longest path, and no step collects a node's
    neighbours, so components can be arbitrarily large.
    """
    edges = workspace.store(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        grandparent_edges = workspace.store(_link_to_grandparents(previous_edges))
        edges = workspace.store(_link_to_min_parent(grandparent_edges))
        workspace.release(previous_edges, grandparent_edges)
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    new_parent = coalesce("lowest", "parent").alias("parent")
    return (
        lookup_join(edges, grandparents, ["parent"])
        .select("node", new_parent)
        .distinct()
    )


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each node and all its other parents to its smallest parent (the small-star step)."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        lookup_join(edges, _get_min_parents(edges), ["node"], "inner")
        .select(child.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    is_non_leaf_child = (F.max("is_child") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_non_leaf_child.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
