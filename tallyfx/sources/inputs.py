"""Reader for the input tables, each stored as a ``NAME.parquet`` file or folder in one data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyfx import schemas


@dataclass(frozen=True)
class InputReader:
    """Reads input tables from a data folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def ledger(self) -> DataFrame:
        """Read the raw ledger, one row per posting."""
        return self._read("ledger_entries", schemas.LEDGER_ENTRIES_SCHEMA)

    def csv_lines(self) -> DataFrame:
        """Read the raw text of the ledger CSV files, one row per line."""
        return self._read("ledger_csv_lines", schemas.LEDGER_CSV_LINES_SCHEMA)

    def changes(self) -> DataFrame:
        """Read the ledger's change data capture (CDC) events: inserts, updates and deletes made after ingestion."""
        return self._read("ledger_changes", schemas.LEDGER_CHANGES_SCHEMA)

    def landings(self) -> DataFrame:
        """Read the landing history of the daily rate folder, one row per file arrival."""
        return self._read("rate_files", schemas.RATE_FILES_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the rate topic's messages, including redeliveries."""
        return self._read("rate_messages", schemas.RATE_MESSAGES_SCHEMA)

    def applications(self) -> DataFrame:
        """Read loan applications and their outcomes."""
        return self._read("loan_applications", schemas.LOAN_APPLICATIONS_SCHEMA)

    def judgements(self) -> DataFrame:
        """Read the manually assigned category labels for postings."""
        return self._read("txn_categories", schemas.TXN_CATEGORIES_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
