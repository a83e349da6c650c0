"""Row numbers and medians within groups of any size.

A window function would send each group to a single task. These operators range-partition and sort
the rows instead, which splits a large group across tasks. Each task counts its own rows, and only
those counts go through a window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id, struct, when

from gridloom.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROWS_PER_TASK = 1 << 33


def row_index_in_partition() -> Column:
    """Return the 0-based index of each row within its partition."""
    return expr(f"monotonically_increasing_id() % {ROWS_PER_TASK}")


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_cols``."""
    indexed_df = df.orderBy(*group_cols, *order_cols).withColumns(
        {"run": spark_partition_id(), "counter": row_index_in_partition()}
    )
    return number_rows_in_runs(indexed_df, group_cols, output_col)


def number_rows_in_runs(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for rows that are already in sorted runs.

    ``run`` orders the runs of a group, and ``counter`` increments by one per row within a run.
    Both depend on Spark's partitioning, so they are materialized before being read twice.
    """
    group_key = struct(*group_cols) if group_cols else lit(0)
    materialized_df = materialize(df).withColumn(
        "run_key", struct(group_key.alias("of"), "run")
    )
    runs_df = materialized_df.groupBy("run_key").agg(
        F.min("counter").alias("first_counter"), count("*").alias("n_rows")
    )
    cumulative_window = Window.partitionBy("run_key.of").orderBy("run_key.run")
    offset = F.sum("n_rows").over(cumulative_window) - expr(
        "n_rows + first_counter - 1"
    )
    return (
        materialized_df.join(
            runs_df.select("run_key", offset.alias("shift")), "run_key"
        )
        .withColumn(output_col, expr("counter + shift"))
        .drop("run_key", "run", "counter", "shift")
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return the ``median`` and ``n_values`` of each group. Keys and values must be non-null.

    ``id_col`` breaks ties, so the sort can split even a run of equal values across tasks.
    """
    ranked_df = number_rows(
        df.select(*group_cols, value_col, id_col),
        group_cols,
        [value_col, id_col],
        "rank",
    )
    counts_df = df.groupBy(*group_cols).agg(count("*").alias("n_values"))
    # Each group has two middle ranks, which are equal if its size is odd.
    middle_ranks_df = counts_df.withColumn(
        "rank", expr("explode(array((n_values + 1) DIV 2, n_values DIV 2 + 1))")
    )
    low, high = F.min(value_col), F.max(value_col)
    return (
        ranked_df.join(middle_ranks_df, [*group_cols, "rank"])
        .groupBy(*group_cols, "n_values")
        .agg(when(low == high, low).otherwise(low / 2 + high / 2).alias("median"))
    )
