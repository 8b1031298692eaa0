"""Table partition layouts. The number of partitions is bounded by the date range or a fixed bucket count."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 16
UNDATED_PERIOD = "period=0"


@dataclass(frozen=True)
class PartitionLayout:
    """The partition columns of a table, each with the SQL expression that derives it from a row."""

    columns: Mapping[str, str] = field(default_factory=dict)
    date_column: str | None = None
    folder_of_day: str | None = None
    one_folder_per_day: bool = False

    @property
    def expressions(self) -> list[str]:
        """The SQL select expressions that derive the partition columns."""
        return [f"{expr} AS `{name}`" for name, expr in self.columns.items()]

    def folder_name(self) -> Column:
        """Return an expression for a row's partition path. The partition columns must already be present."""
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
                for name in self.columns
            ),
        )

    def then_by(self, column: str) -> Self:
        """Subpartition by a batch or run number, so that a retried write overwrites only its own rows."""
        return replace(self, columns={**self.columns, column: column})

    def folders_of_days(self, days: Iterable[date]) -> list[str]:
        """Return the sorted, distinct partition paths for the given dates."""
        return sorted({self.folder_of_day.format(day=day) for day in days})


UNPARTITIONED = PartitionLayout()


def by_date(column: str) -> PartitionLayout:
    """Partition by a date column, e.g. ``txn_date=2024-03-09``."""
    return PartitionLayout(
        {column: column}, column, column + "={day}", one_folder_per_day=True
    )


def by_year_month_day(column: str) -> PartitionLayout:
    """Partition by year, month and day, e.g. ``year=2024/month=3/day=9``."""
    partition_exprs = {part: f"{part}({column})" for part in ("year", "month", "day")}
    return PartitionLayout(
        partition_exprs,
        column,
        "year={day.year}/month={day.month}/day={day.day}",
        one_folder_per_day=True,
    )


def by_day(column: str) -> PartitionLayout:
    """Partition by day, e.g. ``period=20240309``, for tables with nullable dates. Null dates go to period 0."""
    period_expr = (
        f"coalesce(year({column}) * 10000 + month({column}) * 100 + day({column}), 0)"
    )
    return PartitionLayout(
        {"period": period_expr},
        column,
        "period={day.year}{day.month:02}{day.day:02}",
        one_folder_per_day=True,
    )


def by_month(column: str) -> PartitionLayout:
    """Partition by month, e.g. ``period=202403``, for tables too small to partition daily. Null dates go to period 0."""
    period_expr = f"coalesce(year({column}) * 100 + month({column}), 0)"
    return PartitionLayout(
        {"period": period_expr}, column, "period={day.year}{day.month:02}"
    )


def by_year(column: str) -> PartitionLayout:
    """Partition by year, e.g. ``period=2024``, for tables with about one row per day."""
    return PartitionLayout({"period": f"year({column})"}, column, "period={day.year}")


def by_hash(column: str, num_buckets: int = DEFAULT_BUCKETS) -> PartitionLayout:
    """Partition by hash bucket, e.g. ``bucket=7``. The number of buckets must not change once the table is written."""
    return PartitionLayout({"bucket": f"pmod(xxhash64({column}), {num_buckets})"})
