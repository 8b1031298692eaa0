"""Iterative graph algorithms on DataFrames.

Each iteration is checkpointed to the shared folder to truncate lineage and tolerate executor loss. Skew from
high-degree nodes is handled by partial aggregation and salted joins, so a node's neighbours are never collected
into one task.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.money import total
from tallyfx.operators.skew import OrderedBlocks, KeySalter, salted_join
from tallyfx.sinks.folders import ScratchFolder, cached, materialize

# Most searches converge within this many iterations and avoid the cost of building shortcuts.
_STEPS_WITHOUT_SHORTCUTS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. Edges must be distinct, with ``high > low``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), until every component is a star centred on its minimum node. The edge count never grows, and the number
    of iterations is logarithmic in the length of the longest path.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        while not _is_star_forest(edges):
            edges = scratch.save(_small_star(scratch.save(_large_star(edges))))
        leaves = edges.select(
            F.col("high").alias("node"), F.col("low").alias("component")
        )
        return materialize(leaves.union(edges.select("low", "low").distinct()))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score``, ``weight_in`` and ``weight_out`` per ``node`` from (source, target, weight) edges.

    A score is the node's damped inflow plus an equal share of the residual mass: the teleport probability and the
    scores of dangling nodes. Scores sum to 1, so the residual mass is derived from the total inflow.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = scratch.save(edges)
        endpoints = edges.selectExpr(
            "target AS node", "weight AS weight_in", "0 AS weight_out"
        ).union(edges.selectExpr("source", "0", "weight"))
        weights = (F.sum(name).alias(name) for name in ("weight_in", "weight_out"))
        nodes = scratch.save(endpoints.groupBy("node").agg(*weights))
        node_count = max(nodes.count(), 1)

        salter = KeySalter(edges, ["source"])
        transitions = salter.spread(edges, ["target"]).join(
            salter.repeat(nodes.select(F.col("node").alias("source"), "weight_out")),
            salter.join_keys,
        )
        transitions = transitions.select(
            *salter.join_keys,
            "target",
            (F.col("weight") / F.col("weight_out")).alias("share")
        )
        # Caching preserves the partitioning, so each iteration's join only shuffles the scores.
        with cached(transitions.repartition(*salter.join_keys)) as transitions:
            scores = nodes.select("node", F.lit(1 / node_count).alias("score"))
            for _ in range(iterations):
                source_scores = salter.repeat(
                    scores.withColumnRenamed("node", "source")
                )
                contributions = transitions.join(
                    source_scores, salter.join_keys
                ).select(
                    F.col("target").alias("node"),
                    (damping * F.col("score") * F.col("share")).alias("inflow"),
                )
                padded_contributions = contributions.union(
                    nodes.select("node", F.lit(0.0))
                )
                inflows = scratch.save(
                    padded_contributions.groupBy("node").agg(
                        F.sum("inflow").alias("inflow")
                    )
                )
                residual_mass = 1 - inflows.agg(total("inflow")).first()[0]
                scores = inflows.select(
                    "node",
                    (F.col("inflow") + residual_mass / node_count).alias("score"),
                )
            return materialize(nodes.join(scores, "node"))


def earliest_arrivals(connections: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Compute the earliest time each ``node`` is ``reached`` from ``start_nodes``, which has the same two columns.

    A connection (source, target, departs, arrives) can be traversed if its source is reached by its departure time.
    Each iteration expands the nodes whose arrival time just improved, until none improves. Long-running searches
    also use shortcut edges to avoid traversing long paths one connection at a time.
    """
    with ScratchFolder(connections.sparkSession) as scratch:
        fastest = connections.groupBy("source", "target", "departs").agg(
            F.min("arrives").alias("arrives")
        )
        connections = scratch.save(fastest)
        salter = KeySalter(connections, ["source"])
        shortcuts = _generate_shortcuts(connections, start_nodes, scratch)
        arrivals, iteration = (
            scratch.save(
                start_nodes.select("node", "reached", F.lit(True).alias("improved"))
            ),
            0,
        )
        while not arrivals.filter("improved").isEmpty():
            sources, iteration = (
                arrivals.withColumnRenamed("node", "source"),
                iteration + 1,
            )
            outgoing = salter.join(
                connections, sources.filter("improved"), ["target", "departs"]
            )
            if iteration > _STEPS_WITHOUT_SHORTCUTS:
                outgoing = outgoing.unionByName(
                    salted_join(next(shortcuts), sources, ["source"], ["target"])
                )
            candidates = outgoing.filter(
                F.col("departs") >= F.col("reached")
            ).selectExpr("target AS node", "arrives AS offered")
            best, candidate = F.min("reached"), F.min("offered")
            arrivals = scratch.save(
                arrivals.unionByName(candidates, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.least(best, candidate).alias("reached"),
                    (best.isNull() | (candidate < best)).alias("improved"),
                )
            )
        return materialize(arrivals.select("node", "reached"))


def _generate_shortcuts(
    connections: DataFrame, start_nodes: DataFrame, scratch: ScratchFolder
) -> Iterator[DataFrame]:
    """Yield paths of 2, 4, 8, ... hops with the schema of ``connections``, restarting from 2 once none remain.

    Uses pointer jumping: each path ends in a different connection and extends backwards along predecessor links,
    doubling in length on every iteration.
    """
    paths = single_hops = scratch.save(
        _with_predecessors(connections, start_nodes, scratch)
    )
    while True:
        prefixes = paths.selectExpr(
            "id AS predecessor", "struct(source, departs, predecessor) AS earlier"
        )
        joined = salted_join(
            paths.dropna(subset="predecessor"), prefixes, ["predecessor"], ["id"]
        )
        paths = scratch.save(joined.select("id", "target", "arrives", "earlier.*"))
        yield paths.select(*connections.columns)
        if paths.isEmpty():
            paths = single_hops


def _with_predecessors(
    connections: DataFrame, start_nodes: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Add each connection's ``id`` and ``predecessor``, the ID of the last one to reach its source by departure time.

    Connections that depart before the first arrival at their source can never be traversed, so they are dropped.
    """
    inbound = connections.selectExpr("target AS source", "arrives").union(
        start_nodes.select("node", "reached")
    )
    first_arrivals = inbound.groupBy("source").agg(F.min("arrives").alias("opened"))
    usable = salted_join(connections, first_arrivals, ["source"], ["target"]).filter(
        "opened <= departs"
    )
    usable = scratch.save(
        usable.select(*connections.columns, F.monotonically_increasing_id().alias("id"))
    )
    arrivals = usable.selectExpr(
        "target AS node", "arrives AS time", "false AS leaves", "*"
    )
    departures = usable.selectExpr("source", "departs", "true", "*")
    timeline = OrderedBlocks(
        arrivals.union(departures), ["node"], ["time", "leaves", "id"]
    )
    events = timeline.running(
        timeline.rows,
        last=(F.max, F.when(~F.col("leaves"), F.struct("time", "departs", "id"))),
    )
    return events.filter("leaves").select(
        *usable.columns, F.col("last.id").alias("predecessor")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = salted_join(edges, min_neighbours, ["low"], ["high"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join(edges, min_neighbours, ["high"], ["low"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("has_smaller")
    )
    return degrees.filter((F.col("has_smaller") == 1) & (F.col("degree") > 1)).isEmpty()
