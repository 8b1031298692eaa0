"""Expressions that select one row per group or prevent Spark from re-evaluating a value."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_row(columns: Sequence[Column | str], order: Sequence[str]) -> Column:
    """Return ``columns`` from each group's last row by ``order``, as a struct. Supports map-side aggregation."""
    return F.max_by(F.struct(*columns), F.struct(*order))


def first_row(columns: Sequence[Column | str], order: Sequence[str]) -> Column:
    """Return ``columns`` from each group's first row by ``order``, as a struct. Supports map-side aggregation."""
    return F.min_by(F.struct(*columns), F.struct(*order))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so downstream filters reuse its result instead of recomputing it."""
    return F.explode(F.array(expr))
