"""Streaming job that tracks each country's delivery progress."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bit_count, bit_or, col, count, expr

from gridloom.functions.literals import sql_array
from gridloom.sinks.changes import UpsertTable
from gridloom.streaming.job import AggregatingJob
from gridloom.translation.rules import RULES

_MICROS_PER_DAY = 86_400_000_000


class DeliveryProgressJob(AggregatingJob):
    """Count lines per country and UTC date of ``sent_at``.

    The translated parameters received each day are stored as a bitmask, one bit per parameter.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "country string, sent_day date, n_lines bigint, n_missing bigint, param_bits int"
        self._days = UpsertTable(
            spark, f"{folder}/days", schema, ["country", "sent_day"]
        )
        super().__init__(folder, self._days)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        micros = "unix_micros(sent_at)"
        epoch_day = (
            f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}"
        )
        param_bit = f"shiftright(shiftleft(1, int(array_position({sql_array(RULES)}, param))), 1)"
        return (
            stream_df.filter("sent_at IS NOT NULL")
            .groupBy(
                "country", expr(f"date_from_unix_date(int({epoch_day})) AS sent_day")
            )
            .agg(
                count("*").alias("n_lines"),
                expr("count_if(val IS NULL OR isnan(val)) AS n_missing"),
                expr(f"bit_or({param_bit}) AS param_bits"),
            )
        )

    def _upsert(self, batch_df: DataFrame, label: str) -> bool:
        return self._days.write(batch_df, label)

    def result(self) -> DataFrame:
        """Return one row per country and day, with a running count of required parameters received."""
        cumulative_window = Window.partitionBy("country").orderBy("sent_day")
        return (
            self._days.read()
            .withColumn(
                "params_so_far", bit_count(bit_or("param_bits").over(cumulative_window))
            )
            .withColumn("is_ready", col("params_so_far") == len(RULES))
            .drop("param_bits")
        )
