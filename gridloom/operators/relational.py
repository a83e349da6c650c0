"""Filter, deduplicate, merge, explode and repartition DataFrames.

Deduplication always uses an aggregate rather than a window, so each task partially aggregates its
rows before the shuffle and a key with a billion duplicates costs no more than any other. Only a
large :func:`upsert`, whose keys rarely repeat, repartitions before aggregating.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, max_by, min_by, struct, xxhash64

from gridloom.functions.literals import sql_array, sql_in

# The number of parameter rows that a task can sort or aggregate in about 100 MB.
ROWS_PER_PARTITION = 500_000

# Low estimates of a parameter row's size on disk. They only affect partition counts.
_BYTES_PER_ROW = {"csv": 32, "csv.gz": 2, "parquet": 4}


def filter_by_codes(
    df: DataFrame, column: str, codes: Iterable[str] | None
) -> DataFrame:
    """Keep rows whose ``column`` is in ``codes``. ``None`` or an empty list matches no rows."""
    return df.filter(sql_in(column, codes or ()))


def filter_to_horizon(df: DataFrame, horizon: range) -> DataFrame:
    """Keep rows whose ``model_year`` is within the horizon."""
    return df.filter(f"model_year >= {horizon.start} AND model_year < {horizon.stop}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_values(
    df: DataFrame, column: str, values: Iterable[str | int]
) -> DataFrame:
    """Replicate each row once per value of a setting, such as the years, modes or timeslices."""
    return df.withColumn(column, expr(f"explode({sql_array(values)})"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by their input, so it would assign a small DataFrame to a single task
    regardless of how much output that task produces.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def estimate_partitions(df: DataFrame) -> int:
    """Return a partition count that keeps tasks small and all cores busy.

    This triggers a count, so ``df`` should be cheap to count.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, ceil(df.count() / ROWS_PER_PARTITION))


def repartition_by_size(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition using :func:`estimate_partitions` before a high-cardinality aggregation.

    Grouping by a superset of ``columns`` then needs no further shuffle, and holds one partition in
    memory rather than all the rows of a decompressed input block.
    """
    return df.repartition(estimate_partitions(df), *columns)


def _detect_format(source) -> str:
    format_name = source.toString()
    paths = source.inputFiles() if format_name == "csv" else ()
    return "csv.gz" if paths and paths[0].endswith(".gz") else format_name


def _estimate_source_rows(plan) -> float:
    """Estimate the row count of a plan's source files from their size."""
    leaves = plan.collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    sources = (
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    )
    return sum(
        source.sizeInBytes() / bytes_per_row
        for source in sources
        if (bytes_per_row := _BYTES_PER_ROW.get(_detect_format(source)))
    )


def estimate_partitions_if_large(df: DataFrame) -> int | None:
    """Estimate a partition count from source file sizes, or ``None`` if Spark's defaults suffice.

    Tables pruned by a filter are excluded. Finding them requires query optimization, so the
    analyzed plan is checked first.
    """
    if df.isStreaming:
        return None
    spark = df.sparkSession
    query_execution = df._jdf.queryExecution()
    for get_plan in (query_execution.analyzed, query_execution.optimizedPlan):
        partitions = ceil(_estimate_source_rows(get_plan()) / ROWS_PER_PARTITION)
        if partitions <= min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        ):
            return None
    return partitions


def repartition_if_large(df: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`repartition_by_size`, for when a count would require parsing or joining.

    Streaming DataFrames and those small enough for Spark's default partitioning are unchanged.
    """
    partitions = estimate_partitions_if_large(df)
    return df.repartition(partitions, *columns) if partitions else df


def repartition_sorted(
    df: DataFrame, *columns: str, partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort into ``partitions`` partitions, regardless of data size.

    Defaults to the number of shuffle partitions.
    """
    partitions = partitions or get_shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(partitions, *columns).sortWithinPartitions(*columns)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Spark would inline a regular column's expression into every filter that references it. It
    cannot do so with the output of a generator.
    """
    if not columns:
        return df
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def prefix_keys_with_hash(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash of the grouping keys, for sort-based aggregates and windows.

    Spark's sort is fast only when the first key distinguishes rows, which a low-cardinality column
    such as country or parameter name rarely does.
    """
    return [xxhash64(*keys), *keys]


def first_seen(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Null keys compare equal."""
    return _deduplicate_by_key(min_by, df, keys, order)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Null keys compare equal."""
    return _deduplicate_by_key(max_by, df, keys, order)


def _deduplicate_by_key(
    agg_func, df: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*prefix_keys_with_hash(keys)).agg(
        agg_func(non_key_struct, order).alias("row")
    )
    return deduplicated_df.select(*keys, "row.*")


def upsert(
    base: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    series_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one ``val`` per key: the update's, even if null, or else the last base row's.

    ``updates`` must have unique keys, and ``base`` is ordered by ``position``. The result also has
    ``is_updated``, ``n_base_lines`` and ``old_val``, which cost nothing unless selected. Rows with
    the same ``series_keys``, a subset of ``keys``, are co-partitioned to keep the shuffle compact.
    """
    combined_df = union_all(
        [
            base.selectExpr(*keys, "position", "val AS old_val"),
            updates.selectExpr(*keys, "val AS new_val"),
        ]
    )
    partitioned_df = repartition_if_large(combined_df, *(series_keys or keys))
    merged_df = partitioned_df.groupBy(*keys).agg(
        expr("bool_or(position IS NULL) AS is_updated"),
        expr("count(position) AS n_base_lines"),
        expr("max_by(old_val, position) AS old_val"),
        expr("max(new_val) AS new_val"),
    )
    return merged_df.selectExpr(
        *keys,
        "IF(is_updated, new_val, old_val) AS val",
        "is_updated",
        "n_base_lines",
        "old_val",
    )


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames, keeping duplicates, with a ``position`` that follows the argument order.

    Rows within each DataFrame keep the order of their existing ``position``, if any.
    """
    positioned_dfs = []
    for index, df in enumerate(dfs):
        position_field = (
            f", position AS in_layer_{index}" if "position" in df.columns else ""
        )
        positioned_dfs.append(
            df.withColumn("position", expr(f"struct({index} AS layer{position_field})"))
        )
    return union_all(positioned_dfs)


def insert_missing(
    existing: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the ``candidates`` whose key is not already in ``existing``."""
    return append_rows(
        existing, candidates.join(existing.select(*keys), list(keys), "left_anti")
    )
