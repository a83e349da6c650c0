"""Shared Spark helpers for the corpus operators.

A document DataFrame has ``doc_id`` and ``text`` columns. Operators read only the columns they
name, pass all others through unchanged, and overwrite any column named like an output column.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from gridloom.llm.arrays import CHUNK_BYTES, iter_chunks
from gridloom.operators.components import connected_components
from gridloom.workers import Batches, release_unused_memory, map_batches
from gridloom.workspace import materialize

DOCUMENT_KEY = ["doc_id", "variant"]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(wide: bool = False) -> dict[str, Column]:
    """Return the key columns: the id and a ``variant`` hash to distinguish texts sharing an id.

    With ``wide``, the hash is 64 bits instead of 32, enough to distinguish texts without their ids.
    """
    hash_func = xxhash64 if wide else F.hash
    return {"doc_id": col("doc_id").cast("bigint"), "variant": hash_func("text")}


def select_keyed_texts(docs: DataFrame, wide: bool = False) -> DataFrame:
    """Select the :func:`document_key` columns and ``text``."""
    return docs.select(
        *(key.alias(name) for name, key in document_key(wide).items()), "text"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    name = unique_column_name(df, "fields")
    struct_df = df.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.fieldNames()
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def join_annotations(
    df: DataFrame,
    annotations: DataFrame,
    join_keys: dict[str, Column],
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``annotations`` and add the fields of ``build_result(annotation)`` as columns.

    Each row should match at most one annotation, which is passed as a struct (null if unmatched).
    ``join_keys`` maps each key column of ``annotations`` to its expression in ``df``. The join is
    null-safe. Annotations grow with the corpus, so they are never broadcast, however small their
    compressed files are.
    """
    name = unique_column_name(df, "note")
    annotation = col(name)
    conditions = [
        value.eqNullSafe(annotation[column]) for column, value in join_keys.items()
    ]
    joined = df.join(
        annotations.select(struct("*").alias(name)).hint("merge"), conditions, "left"
    )
    return with_struct_fields(joined, build_result(annotation)).drop(name)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes for long texts, unless the session already sets a limit."""
    if not spark.conf.get(_MAX_BATCH_BYTES_KEY, None):
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "1m")


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func(texts, ...)`` to chunks of rows."""
    limit_arrow_batch_size(spark)
    schema = StructType.fromDDL(ddl)
    result_type = to_arrow_type(schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            results = (
                func(*(column[chunk] for column in columns)).cast(result_type)
                for chunk in iter_chunks(columns[0], chunk_bytes)
            )
            yield pa.chunked_array(results, result_type).combine_chunks()
        release_unused_memory()

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    udf = arrow_udf(apply, schema).asNondeterministic()
    return lambda *args: udf(struct(*args))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each chunk of a text DataFrame. It yields output as dicts of columns."""
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                for columns in func(batch[chunk]):
                    yield pa.record_batch(columns, schema)

    return map_batches(df, apply, ddl)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of rows, with input and output rows as tuples.

    Output is flushed whenever ``func`` reaches a new input batch, so long texts do not accumulate
    in memory.
    """
    schema = arrow_schema(ddl)

    def apply(batches: Batches) -> Batches:
        batch_index = 0

        def iter_input_rows() -> Iterator[tuple]:
            nonlocal batch_index
            for batch_index, batch in enumerate(batches):
                yield from zip(*(column.to_pylist() for column in batch.columns))

        for _, output_rows in groupby(func(iter_input_rows()), lambda _: batch_index):
            yield pa.record_batch(list(zip(*output_rows)), schema)

    return map_batches(df, apply, ddl)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


@contextmanager
def preserve_settings(
    spark: SparkSession, keys: Iterable[str] = (_MAX_BATCH_BYTES_KEY,)
) -> Iterator[None]:
    """Restore session settings on exit, by default the one :func:`limit_arrow_batch_size` sets."""
    original_values = {key: spark.conf.get(key, None) for key in keys}
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make each action in this context delete its shuffle files as soon as it finishes.

    The setting is session-wide, so jobs that must not be affected need their own sessions.
    """
    with preserve_settings(spark, [_SHUFFLE_CLEANUP_KEY]):
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        yield


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory and delete its shuffle files immediately."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of edges ``a``-``b`` with its connected component.

    ``component_id`` is the smallest vertex in the component.
    """
    leaders = connected_components(edges.selectExpr("0 AS layer", "a", "b"))
    component_ids = leaders.groupBy("leader").agg(F.min("vertex").alias("component_id"))
    # Spark only splits skewed join keys (here, a giant component) when both sides are plain tables.
    return leaders.join(materialize(component_ids), "leader").select(
        "vertex", "component_id"
    )
