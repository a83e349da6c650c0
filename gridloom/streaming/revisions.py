"""Streaming job that maintains the latest value for each national key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from gridloom.catalog import NATIONAL_KEY
from gridloom.functions.numbers import nan_to_null
from gridloom.operators.relational import get_latest_per_key, repartition_by_size
from gridloom.sinks.changes import UpsertTable
from gridloom.sources.tables import SCHEMAS
from gridloom.streaming.job import StreamJob
from gridloom.translation.series import SERIES_KEY

_RECENCY_COLUMNS = ("sent_at", "line_id")


class LatestRevisionsJob(StreamJob):
    """Upsert national lines, keeping the latest by ``sent_at``; nulls rank as oldest.

    There are about as many keys as lines, so they are stored only in the table rather than
    duplicated in streaming state. A late-arriving line cannot overwrite its own correction,
    because the table ranks rows by event time rather than write time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._lines = UpsertTable(
            spark,
            f"{folder}/lines",
            SCHEMAS["national_params"],
            NATIONAL_KEY,
            _RECENCY_COLUMNS,
            SERIES_KEY,
        )
        super().__init__(folder, self._lines)

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        latest_df = get_latest_per_key(
            repartition_by_size(batch_df, *SERIES_KEY),
            NATIONAL_KEY,
            struct(*_RECENCY_COLUMNS),
        )
        self._lines.write(latest_df.withColumn("val", nan_to_null("val")), label)

    def result(self) -> DataFrame:
        """Return the latest record for each key."""
        return self._lines.read().select(*NATIONAL_KEY, "val", "line_id", "sent_at")
