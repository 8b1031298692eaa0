"""Spark jobs that validate a multi-currency bank ledger, convert it at daily rates and analyse it."""

__version__ = "0.1.0"
