"""Currency centrality as a means of payment, measured by PageRank over base-to-quote edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import PAIR_KEY
from quoteloom.graph.links import filter_valid_pairs
from quoteloom.operators.joins import all_not_null, join_lookup
from quoteloom.operators.lineage import checkpoint


def _compute_transition_weights(markets: DataFrame) -> DataFrame:
    """Compute base-to-quote transition probabilities, weighted by each pair's exchange count."""
    listings = filter_valid_pairs(markets).filter(all_not_null("exchangeId"))
    edges = listings.groupBy(*PAIR_KEY).agg(
        F.count_distinct("exchangeId").alias("weight")
    )
    totals = edges.groupBy("baseId").agg(F.sum("weight").alias("total"))
    probability = F.col("weight") / F.col("total")
    return join_lookup(edges, totals, ["baseId"]).select(
        *PAIR_KEY, probability.alias("share")
    )


def compute_currency_pagerank(
    markets: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run a fixed number of PageRank iterations from a uniform distribution. Scores sum to 1.

    A score is the sum of a currency's incoming contributions plus a uniform share of the remaining
    rank mass. Each iteration therefore stores rows only for quote currencies, plus one scalar.
    """
    edges = checkpoint(_compute_transition_weights(markets)).frame
    currencies = checkpoint(
        edges.select(F.explode(F.array(*PAIR_KEY)).alias("baseId")).distinct()
    )
    num_nodes = max(currencies.rows, 1)

    def with_scores(df: DataFrame) -> DataFrame:
        if contributions is None:
            return df.withColumn("score", F.lit(1 / num_nodes))
        uniform_share = (1 - (contributions.figures["total"] or 0)) / num_nodes
        score = F.coalesce("received", F.lit(0)) + uniform_share
        return join_lookup(df, contributions.join_side, ["baseId"], "left").withColumn(
            "score", score
        )

    contributions = None
    for _ in range(iterations):
        next_contributions = (
            with_scores(edges)
            .groupBy(F.col("quoteId").alias("baseId"))
            .agg((damping * F.sum(F.col("score") * F.col("share"))).alias("received"))
        )
        contributions = checkpoint(next_contributions, total=F.sum("received"))
    return with_scores(currencies.frame).select(
        F.col("baseId").alias("currency_id"), "score"
    )
