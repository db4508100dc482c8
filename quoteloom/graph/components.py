"""Connected components: groups of currencies that can be traded into each other.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond", which turn each component into a star centred on its smallest id. The number
of iterations is logarithmic in chain length, and the edges of high-degree nodes are only aggregated
or joined, never collected. All joins are sort-merge joins, because broadcasts would accumulate in
memory across iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import PAIR_KEY
from quoteloom.graph.links import filter_valid_pairs, symmetrize_edges
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint, drop_working_tables, working_table


def _large_star(edges: DataFrame, min_ids: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    centres = min_ids.select(F.col("node").alias("low"), "smallest").hint("merge")
    return join_lookup(edges, centres, ["low"]).select(
        "high", F.col("smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    min_ids = edges.groupBy("high").agg(F.min("low").alias("smallest")).hint("merge")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = join_lookup(edges, min_ids, ["high"]).select(new_high, "smallest")
    return new_edges.toDF("high", "low").distinct()


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component``. Self-loops are dropped first."""
    edges = links.select(F.greatest(one, other), F.least(one, other)).toDF(
        "high", "low"
    )
    edges = edges.filter(F.col("high") != F.col("low")).distinct()
    min_id = F.min(F.least("source", "target")).alias("smallest")
    edges = working_table(edges, "component-edges")
    while True:
        neighbourhoods = checkpoint(
            symmetrize_edges(edges, "high", "low")
            .groupBy(F.col("source").alias("node"))
            .agg(min_id, F.count("*").alias("degree")),
            # In a star, every node but the centre has the centre as its only neighbour.
            unsettled=F.count_if(
                (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
            ),
        )
        if not neighbourhoods.figures["unsettled"]:
            drop_working_tables(edges)
            return neighbourhoods.frame.select(
                "node", F.col("smallest").alias("component")
            )
        next_edges = _small_star(_large_star(edges, neighbourhoods.frame))
        edges, previous_edges = working_table(next_edges, "component-edges"), edges
        drop_working_tables(previous_edges)


def find_trading_components(markets: DataFrame) -> DataFrame:
    """Return each traded currency with its component's id (the smallest member id) and size."""
    components = connected_components(filter_valid_pairs(markets), *PAIR_KEY)
    with_sizes = join_lookup(
        components, components.groupBy("component").count(), ["component"]
    )
    return with_sizes.toDF("currency_id", "component_id", "component_size")
