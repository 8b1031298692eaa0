"""Helpers for building test data, comparing results and simulating job crashes."""
