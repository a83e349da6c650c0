"""Streaming job that maintains each country's current tables from delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gridloom.ingestion.deliveries import (
    QUARANTINE_SCHEMA,
    ROW_SCHEMA,
    Deliveries,
    get_latest_files,
)
from gridloom.operators.joins import join_lookup
from gridloom.operators.relational import union_all
from gridloom.sinks.changes import AppendTable, ReplaceTable
from gridloom.streaming.job import StreamJob
from gridloom.workspace import run_concurrently

_TABLE_KEY = ["country", "param"]


class DeliveriesJob(StreamJob):
    """Overwrite each (country, param) table with its latest accepted file by ``sent_at``.

    A null ``sent_at`` ranks as oldest. Rejected files and late-arriving older files leave the
    table unchanged, while a newer header-only file empties it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        files_schema = "country string, param string, file_id bigint, sent_at timestamp"
        self._files = AppendTable(spark, f"{folder}/files", files_schema)
        self._rows = ReplaceTable(spark, f"{folder}/rows", ROW_SCHEMA, _TABLE_KEY)
        self._quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        super().__init__(folder, self._files, self._rows, self._quarantine)

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        deliveries = Deliveries.from_bodies(batch_df).materialized()
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._files.write(deliveries.accepted_files(), label),
            lambda: self._quarantine.write(deliveries.quarantine(), label),
        )
        # Write a marker row (null line_no) per latest file, so empty files also overwrite old rows.
        latest_files = (
            get_latest_files(self._files.read())
            .join(deliveries.files, "file_id", "left_semi")
            .select(*_TABLE_KEY, "file_id")
        )
        accepted_rows = deliveries.accepted_rows()
        latest_rows = join_lookup(
            accepted_rows, latest_files, ["file_id"], ["line_no"], "left_semi"
        )
        self._rows.write(union_all([latest_rows, latest_files]), label)

    def current_rows(self) -> DataFrame:
        """Return the accepted rows of all current files, excluding marker rows."""
        return self._rows.read().filter("line_no IS NOT NULL")

    def quarantine(self) -> DataFrame:
        """Return all files and lines rejected so far."""
        return self._quarantine.read()

    def result(self) -> DataFrame:
        """Return the current file, version count, row count and total per country and parameter."""
        file_stats = (
            self.current_rows()
            .groupBy("file_id")
            .agg(count("*").alias("n_rows"), F.sum("val").alias("total"))
        )
        return (
            get_latest_files(self._files.read())
            .join(file_stats, "file_id", "left")
            .selectExpr(
                *_TABLE_KEY,
                "file_id",
                "n_versions",
                "coalesce(n_rows, 0) AS n_rows",
                "total",
            )
        )
