"""Queries on transfers between accounts within the bank."""

from pyspark.sql import DataFrame, SparkSession

from tallyfx.operators import transfers
from tallyfx.queries.shared import load_sgd_postings
from tallyfx.sources.inputs import InputReader


def match_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outgoing and incoming transfer legs across accounts and currencies, keeping unmatched legs."""
    return transfers.pair_transfer_legs(load_sgd_postings(spark, data_dir))


def transfer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components of the transfer graph, to assess linked borrowers together."""
    return transfers.find_account_clusters(
        transfers.filter_inter_account_transfers(match_transfers(spark, data_dir))
    )


def transfer_account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the transfer graph, to find where funds concentrate."""
    return transfers.compute_account_pagerank(
        transfers.filter_inter_account_transfers(match_transfers(spark, data_dir))
    )


def trace_defaulted_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts reachable from defaulted borrowers through time-ordered transfers."""
    edges_df = transfers.filter_inter_account_transfers(
        match_transfers(spark, data_dir)
    )
    return transfers.trace_defaults(
        edges_df, InputReader(spark, data_dir).applications()
    )
