"""Connected components of a graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.execution import skew_safe_join, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. The root is a component's smallest id.

    ``pairs`` is an edge list with two id columns. In each iteration, a node takes its smallest
    neighbour as its parent, connects its other smaller neighbours to that parent, and then points
    to its grandparent (hooking and pointer jumping). Path lengths halve until every component is a
    star centred on its root.
    """
    id_columns = pairs.columns
    edges = pairs.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    edges = edges.filter("node != root")
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("hook")))
        shortcuts = skew_safe_join(
            parents, parents.toDF("hook", "above"), "hook", "node"
        ).select(
            "node",
            F.coalesce("above", "hook").alias("root"),
            F.isnotnull("above").alias("moved"),
        )
        rewired = skew_safe_join(edges, parents, "node", "root").filter("root != hook")
        edges = materialize(
            shortcuts.union(rewired.select("root", "hook", F.lit(True)).distinct())
        )
        if not edges.filter("moved").count():
            return edges.drop("moved")
