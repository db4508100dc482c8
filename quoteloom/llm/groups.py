"""Group rows by connected component, where each graph node represents a set of equivalent rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.graph.components import connected_components
from quoteloom.operators.joins import join_lookup


def with_component_leader(
    members: DataFrame, edges: DataFrame, order: Column
) -> DataFrame:
    """Add ``leader``: the minimum ``order`` in the connected component of each member's ``node``.

    Each row of ``edges`` connects the nodes ``one`` and ``other``. Members may share a node.
    """
    # Both sides of both joins scale with the number of members, so neither is safe to broadcast.
    components = connected_components(edges, "one", "other")
    assigned = join_lookup(members, components.hint("merge"), ["node"], "left")
    assigned = assigned.withColumn("component", F.coalesce("component", "node"))
    leaders = assigned.groupBy("component").agg(F.min(order).alias("leader"))
    return join_lookup(assigned, leaders.hint("merge"), ["component"]).drop("component")
