"""An append-only table deduplicated by key, regardless of how often or how late duplicates arrive."""

from datetime import date

from pyspark.sql import DataFrame

from tallyfx.sinks.batch_log import BatchLog
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_month


class DeduplicationLog(BatchLog):
    """Deduplicates across batches without a watermark or unbounded in-memory state.

    All rows with the same key must have the same date, since a batch is compared only with stored rows for its dates.
    """

    def __init__(self, lake: Lake, name: str, schema: str, key: str, date_column: str):
        super().__init__(
            lake, name, schema, by_month(date_column), sort_by=(date_column,)
        )
        self._key = key

    def admit(self, df: DataFrame, batch_id: int) -> list[date]:
        """Append one row for each key not seen in an earlier batch, and return the batch's distinct dates.

        ``df`` is evaluated more than once, so cache it if it is expensive to compute.
        """
        batch_dates = [
            day for (day,) in df.select(self.layout.date_column).distinct().collect()
        ]
        existing_df = self.read_days(batch_dates, before_batch=batch_id)
        self.add(
            df.dropDuplicates([self._key]).join(existing_df, self._key, "left_anti"),
            batch_id,
        )
        return batch_dates
