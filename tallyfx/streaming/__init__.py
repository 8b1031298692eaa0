"""Structured Streaming jobs over the ledger feed and the rate topic."""
