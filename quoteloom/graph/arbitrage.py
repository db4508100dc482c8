"""Detect arbitrage cycles of any length that are profitable after fees, per exchange and hour.

A cycle is profitable if its log rates sum to more than zero. All books are searched at once using
joins. The graph is first contracted by pruning leaves and collapsing chains into single edges,
which takes O(log n) iterations for a chain of length n. Bellman-Ford relaxation then runs on the
remaining nodes.

An edge connects the currencies ``low`` and ``high``. Its directed paths ``up`` and ``down`` each
have a ``weight`` (the log rate) and ``stops`` (the intermediate currencies).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import PAIR_KEY
from quoteloom.graph.links import BOOK_KEY, get_book_prices
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.latest import latest
from quoteloom.operators.lineage import iterate_until_converged

# Log-rate improvements below this tolerance are treated as floating-point noise.
_EPSILON = 1e-12


def _edge_struct(source: Column, target: Column, path: Column) -> Column:
    return F.struct(source.alias("source"), target.alias("target"), path.alias("way"))


def _path_struct(weight: Column, stops: Column) -> Column:
    return F.struct(weight.alias("weight"), stops.alias("stops"))


def _bidirectional_edges() -> Column:
    low, high = F.col("low"), F.col("high")
    return F.array(
        _edge_struct(low, high, F.col("up")), _edge_struct(high, low, F.col("down"))
    )


def _build_best_edges(edges: DataFrame) -> DataFrame:
    """Keep the highest-weight path in each direction for every pair of adjacent currencies."""
    endpoints = ("source", "target")
    is_ascending = F.col("source") < F.col("target")
    return edges.groupBy(
        *BOOK_KEY,
        F.least(*endpoints).alias("low"),
        F.greatest(*endpoints).alias("high"),
    ).agg(
        F.max(F.when(is_ascending, F.col("way"))).alias("up"),
        F.max(F.when(~is_ascending, F.col("way"))).alias("down"),
        F.bool_or("changed").alias("changed"),
    )


def _contract_graph(links: DataFrame) -> DataFrame:
    """Contract nodes of degree at most two, but never two adjacent nodes in the same iteration.

    Each edge is assigned to the endpoint with the lower ``lot`` (degree, hash, id), and a node that
    owns all its edges is contracted. An edge with a profitable round trip is already a cycle, so
    its endpoints are preserved.
    """
    is_profitable = F.col("up.weight") + F.col("down.weight") > 0
    incident_edges = links.select(
        *BOOK_KEY, is_profitable.alias("gains"), F.inline(_bidirectional_edges())
    )
    tiebreaker = F.min(F.xxhash64("source", "target")).alias("draw")
    priority = F.struct(
        F.count("*").alias("links"), tiebreaker, F.col("source").alias("currency")
    )
    candidates = incident_edges.groupBy(*BOOK_KEY, "source").agg(
        F.when(~F.bool_or("gains"), priority).alias("lot")
    )
    candidates = candidates.filter(F.col("lot.links") <= 2)
    for endpoint in ("low", "high"):
        links = join_lookup(
            links,
            candidates.toDF(*BOOK_KEY, endpoint, f"{endpoint}_lot"),
            [*BOOK_KEY, endpoint],
            "left",
        )
    links = links.select(
        *BOOK_KEY, F.least("low_lot", "high_lot").alias("lot"), _bidirectional_edges()
    )
    links = links.toDF(*BOOK_KEY, "lot", "trades")

    def merge_edges(in_edge: Column, out_edge: Column) -> Column:
        stops = F.concat(
            in_edge.way.stops, F.array(out_edge.source), out_edge.way.stops
        )
        path = _path_struct(in_edge.way.weight + out_edge.way.weight, stops)
        return _edge_struct(in_edge.source, out_edge.target, path)

    edges_by_owner = links.filter(F.col("lot").isNotNull()).groupBy(*BOOK_KEY, "lot")
    edges_by_owner = edges_by_owner.agg(
        F.flatten(F.collect_list("trades")).alias("trades")
    )
    in_edges = F.filter("trades", lambda edge: edge.target == F.col("lot.currency"))
    out_edges = F.filter("trades", lambda edge: edge.source == F.col("lot.currency"))
    shortcuts = F.zip_with(in_edges, F.reverse(out_edges), merge_edges)
    owns_all_edges = F.size("trades") == 2 * F.col("lot.links")
    edges_by_owner = edges_by_owner.withColumn(
        "trades", F.when(owns_all_edges, shortcuts).otherwise(F.col("trades"))
    )

    edges = (
        links.filter(F.isnull("lot"))
        .unionByName(edges_by_owner)
        .select(*BOOK_KEY, F.inline("trades"))
    )
    active_books = (
        candidates.select(*BOOK_KEY).distinct().withColumn("changed", F.lit(True))
    )
    return _build_best_edges(
        join_lookup(
            edges.filter(F.col("source") != F.col("target")),
            active_books,
            BOOK_KEY,
            "left",
        )
    )


def _extract_cycle() -> Column:
    """Return the suffix of a walk's ``route`` starting at the first visit to its current node."""
    start_position = F.array_position("route", F.col("source")).cast("int")
    return F.slice("route", start_position, F.size("route"))


def _relax_edges(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each ``changed`` walk by one edge and keep the best walk per currency.

    An improving walk that revisits a currency contains a profitable cycle. Once a book has one,
    its search stops and only the walks with cycles are retained.
    """
    extended = join_lookup(
        edges, walks.filter("changed"), [*BOOK_KEY, "source"]
    ).select(
        *BOOK_KEY,
        F.col("target").alias("source"),
        (F.col("worth") + (F.col("way.weight") - _EPSILON)).alias("worth"),
        F.array_append("route", F.col("target")).alias("route"),
        F.lit(False).alias("is_old"),
    )
    candidates = (
        walks.drop("changed").withColumn("is_old", F.lit(True)).unionByName(extended)
    )
    best_walks = latest(candidates, [*BOOK_KEY, "source"], ["worth", "is_old", "route"])
    has_cycle = F.size(_extract_cycle()) > 1
    solved_books = (
        best_walks.filter(has_cycle)
        .select(*BOOK_KEY)
        .distinct()
        .withColumn("solved", F.lit(True))
    )
    next_walks = join_lookup(best_walks, solved_books, BOOK_KEY, "left").filter(
        has_cycle | F.isnull("solved")
    )
    return next_walks.withColumn("changed", ~F.col("is_old") & ~has_cycle).select(
        *walks.columns
    )


def _expand_cycles(cycles: DataFrame, edges: DataFrame) -> DataFrame:
    """Restore the contracted nodes in each book's cycle and compute its gain."""
    steps = cycles.select(
        *BOOK_KEY, "cycle", F.posexplode("cycle").alias("step", "source")
    )
    steps = steps.withColumn("target", F.get("cycle", F.col("step") + 1)).drop("cycle")
    cycle_edges = edges.join(steps, [*BOOK_KEY, "source", "target"])
    stops = F.array_prepend("way.stops", F.col("source")).alias("stops")
    leg = F.struct("step", stops, "way.weight")
    legs = cycle_edges.groupBy(*BOOK_KEY).agg(
        F.sort_array(F.collect_list(leg)).alias("legs")
    )
    visited = F.flatten("legs.stops")
    route = F.array_append(visited, visited[0])
    gain = F.exp(
        F.aggregate("legs.weight", F.lit(0.0), lambda acc, weight: acc + weight)
    )
    return legs.select(*BOOK_KEY, route.alias("route"), gain.alias("gain"))


def find_arbitrage_cycles(
    markets: DataFrame, fee_multiplier: float = 0.999
) -> DataFrame:
    """Return one profitable ``route`` and its ``gain`` for each book with an arbitrage cycle.

    ``fee_multiplier`` is the fraction of each trade that remains after fees.
    """
    base, quote = map(F.col, PAIR_KEY)
    log_fee = F.ln(F.lit(fee_multiplier))
    log_price = F.ln("priceQuote")
    no_stops = F.array().cast("array<string>")
    sell_edge = _edge_struct(base, quote, _path_struct(log_fee + log_price, no_stops))
    buy_edge = _edge_struct(quote, base, _path_struct(log_fee - log_price, no_stops))
    market_edges = get_book_prices(markets).select(
        *BOOK_KEY, F.inline(F.array(sell_edge, buy_edge))
    )
    contracted = iterate_until_converged(
        _build_best_edges(market_edges.withColumn("changed", F.lit(True))),
        _contract_graph,
        "links",
    )

    edges = contracted.select(*BOOK_KEY, F.inline(_bidirectional_edges()))
    initial_state = {
        "worth": F.lit(0.0),
        "route": F.array("source"),
        "changed": F.lit(True),
    }
    walks = edges.select(*BOOK_KEY, "source").distinct().withColumns(initial_state)
    walks = iterate_until_converged(walks, lambda df: _relax_edges(df, edges), "walks")
    cycles = walks.select(*BOOK_KEY, "worth", _extract_cycle().alias("cycle")).filter(
        F.size("cycle") > 1
    )
    return _expand_cycles(latest(cycles, BOOK_KEY, ["worth", "cycle"]), edges)
