"""Matching of transfer legs between accounts, and graph analysis of the resulting transfer network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfx.operators import graph
from tallyfx.operators.skew import salted_join
from tallyfx.sinks.folders import materialize

OUTGOING_PREFIX = "TRF TO "
INCOMING_PREFIX = "TRF FROM "
_REF_PATTERN = " REF ([A-Za-z0-9]*)"


def pair_transfer_legs(postings: DataFrame) -> DataFrame:
    """Return one row per transfer ref, with its first outgoing and first incoming leg from SGD-converted postings.

    A single aggregation selects both legs, so each task shuffles one row per ref no matter how often it is reused.
    """
    is_outgoing = F.col("details").startswith(OUTGOING_PREFIX) & (
        F.col("withdrawal_amt") > 0
    )
    is_incoming = F.col("details").startswith(INCOMING_PREFIX) & (
        F.col("deposit_amt") > 0
    )

    def aggregate_first_leg(condition: Column, **columns: str) -> list[Column]:
        return [
            F.min_by(column, F.when(condition, F.col("txn_id"))).alias(name)
            for name, column in columns.items()
        ]

    pairs = (
        postings.filter(F.col("account_id").isNotNull() & (is_outgoing | is_incoming))
        .withColumn("transfer_ref", F.regexp_extract("details", _REF_PATTERN, 1))
        .filter(F.col("transfer_ref") != "")
        .groupBy("transfer_ref")
        .agg(
            *aggregate_first_leg(
                is_outgoing,
                out_txn_id="txn_id",
                payer_id="account_id",
                sent_on="txn_date",
                sent_sgd="withdrawal_sgd",
            ),
            *aggregate_first_leg(
                is_incoming,
                in_txn_id="txn_id",
                payee_id="account_id",
                credited_on="txn_date",
                credited_sgd="deposit_sgd",
            ),
        )
    )
    status = (
        F.when(F.col("in_txn_id").isNull(), "out_only")
        .when(F.col("out_txn_id").isNull(), "in_only")
        .otherwise("matched")
    )
    return pairs.select("transfer_ref", status.alias("status"), *pairs.columns[1:])


def filter_inter_account_transfers(pairs: DataFrame) -> DataFrame:
    """Return the matched transfers whose payer and payee are different accounts."""
    return pairs.filter(F.col("payer_id") != F.col("payee_id"))


def find_account_clusters(transfers: DataFrame) -> DataFrame:
    """Find the connected components of the transfer graph, each identified by its smallest account ID."""
    endpoints = ("payer_id", "payee_id")
    edges = materialize(
        transfers.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        ).distinct()
    )
    degrees = (
        edges.select(F.explode(F.array("high", "low")).alias("node"))
        .groupBy("node")
        .count()
    )
    components = graph.connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        salted_join(components, component_sizes, ["component"], ["node"])
        .join(degrees, "node")
        .select("node", "component", "cluster_size", "count")
        .toDF("account_id", "cluster_id", "cluster_size", "partner_count")
    )


def compute_account_pagerank(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, with edges weighted by transfer count."""
    by_edge = transfers.groupBy(
        F.col("payer_id").alias("source"), F.col("payee_id").alias("target")
    )
    ranks = graph.page_rank(
        by_edge.agg(F.count("*").alias("weight")), iterations, damping
    )
    return ranks.select("node", "score", "weight_in", "weight_out").toDF(
        "account_id", "score", "transfers_in", "transfers_out"
    )


def trace_defaults(transfers: DataFrame, applications: DataFrame) -> DataFrame:
    """Return every account that funds from a defaulted loan could have reached, with the earliest possible date."""
    defaulters = (
        applications.filter(F.col("account_id").isNotNull() & (F.col("defaulted") == 1))
        .groupBy(F.col("account_id").alias("node"))
        .agg(F.min("applied_on").alias("reached"))
    )
    edges = transfers.select(
        F.col("payer_id").alias("source"),
        F.col("payee_id").alias("target"),
        F.col("sent_on").alias("departs"),
        F.greatest("sent_on", "credited_on").alias("arrives"),
    )
    reachable = graph.earliest_arrivals(edges, defaulters)
    return reachable.join(
        defaulters.select("node", F.lit(True).alias("defaulted")), "node", "left"
    ).select(
        F.col("node").alias("account_id"),
        F.col("defaulted").isNotNull().alias("is_defaulter"),
        F.col("reached").alias("reached_on"),
    )
