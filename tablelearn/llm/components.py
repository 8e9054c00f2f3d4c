"""Connected components of an edge list, for grouping near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.lookup import LookupTable
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import stage_table, stage_with_metrics


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges(a, b)`` to its ``root``, the smallest node in its component.

    Root nodes get no row. Edges point from the larger node to the smaller. In each iteration a node
    keeps the edge to its smallest target and transfers its other edges to that target, while
    pointer jumping advances every edge one hop. Path lengths therefore halve, and the table never
    grows. Iteration stops when every component is a star. High-degree nodes are salted, and each
    iteration is staged to shared storage.
    """
    pointers, num_changed = _settle(edges.select("a", "b", F.lit(True).alias("moved")))
    while num_changed:
        min_targets = LookupTable.of(
            aggregate_by(pointers, ["node"], lowest="min(root)")
        )
        next_hops = min_targets.select("node AS root", "lowest AS onward")
        joined_df = next_hops.attach(
            min_targets.attach(pointers, ["node"]), ["root"], keys_like=pointers
        )
        pointers, num_changed = _settle(
            joined_df.selectExpr(
                "if(root = lowest, node, lowest) AS a",
                "coalesce(onward, root) AS b",
                "root != lowest OR onward IS NOT NULL AS moved",
            )
        )
    return pointers


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` to ``nodes(node, first_id)``, which has one row per node.

    The component id is the smallest ``first_id`` in the component, or null if all are null.
    """
    joined_df = nodes.join(find_component_roots(edges), "node", "left")
    nodes_with_roots = stage_table(
        joined_df.withColumn("root", F.coalesce("root", "node")), "components"
    )
    components = aggregate_by(
        nodes_with_roots, ["root"], component_id="min(first_id)", members="count(1)"
    )
    labeled_df = LookupTable.of(components.where("members > 1").drop("members")).attach(
        nodes_with_roots, ["root"]
    )
    return labeled_df.withColumn("component_id", F.coalesce("component_id", "first_id"))


def _settle(edges: DataFrame) -> tuple[DataFrame, int]:
    """Orient edges from larger to smaller node, deduplicate and stage them, and count changes."""
    oriented_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root", "moved"
    )
    distinct_edges = aggregate_by(
        oriented_edges, ["node", "root"], moved="bool_or(moved)"
    )
    pointers, metrics = stage_with_metrics(
        distinct_edges, "pointers", moved="count_if(moved)"
    )
    return pointers.drop("moved"), metrics["moved"]
