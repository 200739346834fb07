"""Iterative graph algorithms: connected components and root resolution in a forest.

For both, the number of iterations grows with the logarithm of the longest path. Every iteration is
checkpointed to the shared scratch folder, and no step collects all of a node's neighbours in one place.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dosemart.operators.joins import LookupTable, find_hot_keys, salted_join
from dosemart.storage.scratch import ScratchFolder


def edges_by_shared_key(members: DataFrame) -> DataFrame:
    """Convert (node, link) rows to (node, parent) edges that connect all nodes sharing a `link` key.

    Each node is connected to the smallest node with its key, so a key shared by n nodes yields n - 1 edges.
    """
    shared_keys = (
        members.groupBy("link")
        .agg(F.min("node").alias("parent"), F.max("node").alias("greatest"))
        .filter("parent <> greatest")
        .drop("greatest")
    )
    return (
        LookupTable(shared_keys)
        .join_to(members, ["link"])
        .filter("node <> parent")
        .select("node", "parent")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every node with its component's `root` and `size`, given (node, parent) edges with parent < node.

    The root is the smallest node. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """
    spark = edges.sparkSession
    folder = ScratchFolder(spark, "components")
    edges = folder.store(edges.distinct())
    while not _is_star_forest(edges):
        previous_folder = folder
        folder = ScratchFolder(spark, "components")
        edges = folder.store(_small_star(_large_star(edges)))
        previous_folder.remove()
    children = edges.selectExpr("node", "parent AS root")
    sizes = children.groupBy("root").agg(expr("count(*) + 1 AS size"))
    return _join_on_end(children, sizes, "root").unionByName(
        sizes.selectExpr("root AS node", "*")
    )


def _join_on_end(
    edges: DataFrame, nodes: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join node attributes to materialized edges on one endpoint, salting hot keys since most edges may share it."""
    return salted_join(edges, nodes, [join_key], find_hot_keys(edges, [join_key]), how)


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect every edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = _join_on_end(edges, grandparents, "parent", "left")
    return joined_df.selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that one."""
    joined_df = _join_on_end(edges, _min_parents(edges), "node")
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (vertex, is_child)"
    )
    violations = (
        endpoints.groupBy("vertex")
        .agg(expr("any(is_child) AND count(*) > 1 AS loose"))
        .filter("loose")
    )
    return violations.isEmpty()


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Add each node's `root` and `hops` to a forest of (node, next) rows, where `next` is null for a root.

    Uses pointer jumping: each iteration points a node at its target's target, doubling the distance covered.
    """
    paths = pointers.selectExpr(
        "node",
        "next",
        "coalesce(next, node) AS root",
        "int(next IS NOT NULL) AS hops",
        "next IS NULL AS arrived",
    )
    folder, previous_unresolved_count = None, None
    while True:
        observation = Observation()
        previous_folder = folder
        folder = ScratchFolder(pointers.sparkSession, "paths")
        paths = folder.store(
            paths.observe(observation, expr("count_if(NOT arrived) AS travelling"))
        )
        if previous_folder:
            previous_folder.remove()
        unresolved_count = observation.get["travelling"]
        if not unresolved_count:
            return paths.drop("arrived")
        if unresolved_count == previous_unresolved_count:
            raise ValueError("the pointers form a cycle")
        previous_unresolved_count = unresolved_count
        ancestor_paths = paths.selectExpr(
            "node AS root", "root AS further", "hops AS more_hops", "arrived"
        )
        paths = _join_on_end(paths.drop("arrived"), ancestor_paths, "root").selectExpr(
            "node", "next", "further AS root", "hops + more_hops AS hops", "arrived"
        )
