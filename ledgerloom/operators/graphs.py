"""Root resolution and connected components, in a number of iterations logarithmic in the graph size.

Each iteration is materialized to shared scratch storage, which truncates the lineage and limits recomputation
after an executor failure to one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.operators.skew import is_broadcastable
from ledgerloom.storage.scratch import materialize

# Joins per iteration when the graph is small enough to broadcast. Three joins quadruple the length of every
# unresolved path. Large graphs use one, so that hot keys (nodes where many paths converge) can be detected
# from the previous materialized iteration.
_NUM_POINTER_JUMPS = 3


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` from each ``node`` to its root, an id with no parent. Expects one row per node.

    Returns ``node``, ``root`` and ``depth``; the last two are null if the path leads into a cycle.
    """
    links = materialize(links, "links")
    edges = links.where("parent IS NOT NULL")
    # Most nodes are leaves, so exclude them from the iterations and derive their result from their parent's.
    internal_edges = materialize(
        edges.join(edges.selectExpr("parent AS node").distinct(), "node", "semi"),
        "inner-links",
    )
    parent_roots = _find_roots_by_pointer_jumping(internal_edges).selectExpr(
        "node AS parent", "root", "depth", "true AS is_inner"
    )
    return skewed_lookup(links, parent_roots, "parent").selectExpr(
        "node",
        "IF(is_inner, root, coalesce(parent, node)) AS root",
        "CASE WHEN is_inner THEN depth + 1 WHEN parent IS NULL THEN 0 ELSE 1 END AS depth",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with its ``component``, the minimum connected id.

    The minimum ids themselves are omitted. In each phase, every node is linked to its smallest neighbour with
    a lower id, and the resulting trees are contracted to their roots. Every two phases at least halve the
    number of nodes that have edges.
    """
    root_mappings = [edges.selectExpr("a AS node", "b AS parent").limit(0)]
    while True:
        oriented_edges = edges.where("a <> b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = materialize(oriented_edges.distinct(), "edges")
        if edges.isEmpty():
            return _find_roots_by_pointer_jumping(
                reduce(DataFrame.union, root_mappings)
            ).selectExpr("node", "root AS component")
        roots = _find_roots_by_pointer_jumping(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        root_mappings.append(roots.select("node", "root"))
        edges_with_roots = skewed_lookup(
            edges, roots.selectExpr("node AS a", "root AS root_of_a"), "a"
        )
        edges_with_roots = skewed_lookup(
            edges_with_roots,
            roots.selectExpr("node AS b", "root AS root_of_b"),
            "b",
            origin=edges,
        )
        edges = edges_with_roots.selectExpr(
            "coalesce(root_of_a, a) AS a", "coalesce(root_of_b, b) AS b"
        )


def _find_roots_by_pointer_jumping(edges: DataFrame) -> DataFrame:
    """Compute ``root`` and ``depth`` for every ``node`` in ``edges`` by pointer jumping."""
    active_paths = edges.selectExpr(
        "node", "parent AS reached", "1L AS depth", "false AS ended"
    )
    resolved_paths: list[DataFrame] = []
    while True:
        all_paths = reduce(DataFrame.union, resolved_paths, active_paths)
        jump_table = all_paths.selectExpr(
            "node AS reached", "reached AS beyond", "depth AS further", "ended AS ends"
        )
        for _ in range(_NUM_POINTER_JUMPS if is_broadcastable(jump_table) else 1):
            active_paths = skewed_lookup(
                active_paths, jump_table, "reached"
            ).selectExpr(
                "node",
                "coalesce(beyond, reached) AS reached",
                "depth + coalesce(further, 0) AS depth",
                "coalesce(ends, true) AS ended",
            )
        paths = materialize(active_paths, "walks")
        resolved_paths.append(paths.where("ended"))
        active_paths = paths.where("NOT ended")
        # All active paths have the same length, and all shorter paths are resolved. A path that can still reach
        # a root must pass through a node whose depth is that length minus one; if none exists, only cycles remain.
        if not paths.selectExpr(
            "max(IF(ended, NULL, depth)) = max(IF(ended, depth, NULL)) + 1"
        ).first()[0]:
            paths = reduce(DataFrame.union, resolved_paths, active_paths)
            return paths.selectExpr(
                "node",
                "IF(ended, reached, NULL) AS root",
                "IF(ended, depth, NULL) AS depth",
            )
