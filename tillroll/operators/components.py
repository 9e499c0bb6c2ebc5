"""Find connected components among records linked by shared values.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of the
longest path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tillroll.operators.joins import lookup_join
from tillroll.scratch import ScratchSpace, materialize_to_storage


def find_connected_components(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Return one row per node with its ``group_id``, the smallest node in its component.

    Nodes that share a non-null ``link_col`` value are connected. Each gets an edge only to the
    smallest node with that value, so the edge count is linear rather than quadratic.
    """
    with ScratchSpace(df.sparkSession) as scratch:
        node_links = scratch.keep(
            df.select(col(node_col).alias("node"), link_col).distinct()
        )
        linked = node_links.dropna(subset=[link_col])
        hubs = (
            linked.groupBy(link_col)
            .agg(F.min("node").alias("parent"), count("*").alias("members"))
            .filter(col("members") > 1)
            .drop("members")
        )
        edges = lookup_join(linked, scratch.keep(hubs), [link_col], "inner").select(
            "node", "parent"
        )
        roots = collapse_to_stars(edges.filter(col("node") != col("parent")), scratch)
        return materialize_to_storage(
            node_links.select("node", col("node").alias("parent"))
            .unionByName(roots)
            .groupBy(col("node").alias(node_col))
            .agg(F.min("parent").alias("group_id"))
        )


def collapse_to_stars(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Reparent edges with ``parent < node`` until every parent is the root of its component."""
    edges = scratch.keep(edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, scratch), scratch)
    return edges


def _find_min_parents(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    return scratch.keep(edges.groupBy("node").agg(F.min("parent").alias("smallest")))


def _large_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _find_min_parents(edges, scratch).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"])
    return scratch.keep(
        joined.select("node", coalesce("smallest", "parent").alias("parent"))
    )


def _small_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = lookup_join(edges, _find_min_parents(edges, scratch), ["node"], "inner")
    reparented = joined.select(child.alias("node"), col("smallest").alias("parent"))
    return scratch.keep(reparented.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("n")
    )
    return degrees.filter((col("has_parent") == 1) & (col("n") > 1)).isEmpty()
