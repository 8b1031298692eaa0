"""Idempotent batch jobs that chain operators and keep stored tables up to date."""
