"""Incrementally load ledger rows that no previous run has processed."""

import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.dates import is_in_dates
from tallyfx.operators.validation import filter_invalid
from tallyfx.plans.normalization import build_processed_rows
from tallyfx.sinks.folders import (
    ScratchFolder,
    glob_paths,
    read_text_file,
    write_text_file,
)
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import UNPARTITIONED, by_month


class IncrementalLoad:
    """Appends new rows to a processed table, writing late arrivals to their transaction date's partition.

    Progress is tracked as the set of loaded IDs, so rows may become visible in any order. To keep this cheap, each run
    computes stats per arrival date and compares individual IDs only on dates whose stats changed since the last run.

    A run writes only its own partitions, ``txn_date=<date>/load_run=<n>``, and checkpoints its stats last.
    Existing postings are therefore never read or rewritten, and a retry overwrites the output of a failed run.
    """

    def __init__(self, lake: Lake):
        processed = lake.processed()
        quarantine = lake.quarantine
        run_layout = UNPARTITIONED.then_by("load_run")
        self.processed = lake.table(
            "incremental/processed",
            f"{processed.schema}, load_run INT",
            processed.layout.then_by("load_run"),
        )
        self.quarantine = lake.table(
            "incremental/quarantine", f"{quarantine.schema}, load_run INT", run_layout
        )
        arrival_layout = by_month("received_on").then_by("load_run")
        self._taken = lake.table(
            "incremental/taken",
            "txn_id BIGINT, received_on DATE, load_run INT",
            arrival_layout,
        )
        self._spark = lake.spark
        self._finished_runs = lake.folder("incremental/finished_runs")

    def run(self, ledger: DataFrame, rate_sheets: DataFrame) -> int:
        """Load unprocessed rows and return the run number, which increments even if there are no new rows."""
        last_run, previous_stats = self._last_tallies()
        df = ledger.withColumn("received_on", F.col("received_at").cast("date"))
        current_stats = _compute_arrival_stats(df)
        if dates := [
            date.fromisoformat(day)
            for day, stats in current_stats.items()
            if stats != previous_stats.get(day)
        ]:
            loaded = self._taken.read_days(dates).filter(F.col("load_run") <= last_run)
            # Unlike the date list, a lower bound on the stored column can be pushed down to skip old files.
            recent = df.filter(
                F.col("received_at") >= F.lit(min(dates)).cast("timestamp_ntz")
            )
            with ScratchFolder(self._spark) as scratch:
                new_rows = scratch.save(
                    recent.filter(is_in_dates("received_on", dates)).join(
                        loaded, "txn_id", "left_anti"
                    )
                )
                batch = new_rows.withColumn("load_run", F.lit(last_run + 1))
                self.quarantine.replace(filter_invalid(batch))
                self.processed.replace(build_processed_rows(batch, rate_sheets))
                self._taken.replace(batch)
        write_text_file(
            self._spark,
            f"{self._finished_runs}/{last_run + 1}.txt",
            json.dumps(previous_stats | current_stats),
        )
        return last_run + 1

    def progress(self) -> tuple[int, str]:
        """Return the completed run count and the latest loaded arrival time (a string, to avoid time zone shifts)."""
        last_run, stats = self._last_tallies()
        return last_run, max(
            (max_received_at for *_, max_received_at in stats.values()), default=""
        )

    def _last_tallies(self) -> tuple[int, dict[str, list]]:
        checkpoints = glob_paths(self._spark, self._finished_runs, "*.txt")
        last_run = max(
            (int(checkpoint.removesuffix(".txt")) for checkpoint in checkpoints),
            default=0,
        )
        return last_run, (
            json.loads(
                read_text_file(self._spark, f"{self._finished_runs}/{last_run}.txt")
            )
            if last_run
            else {}
        )


def _compute_arrival_stats(df: DataFrame) -> dict[str, list]:
    """Return the row count, ID checksum and latest arrival time for each arrival date."""
    aggregations = (
        F.count("*"),
        F.bit_xor(F.xxhash64("txn_id")),
        F.max("received_at").cast("string"),
    )
    return {
        day.isoformat(): stats
        for day, *stats in df.groupBy("received_on").agg(*aggregations).collect()
    }
