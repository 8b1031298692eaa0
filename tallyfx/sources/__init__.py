"""Readers for the input tables, ledger CSV files, the rate folder and streams."""
