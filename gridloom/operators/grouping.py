"""Apply NumPy functions to row groups of bounded size.

``applyInArrow`` opens an Arrow stream with its own buffers for every group, which is expensive for
many small groups. This module splits a single stream of sorted rows into groups instead.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridloom.operators.relational import spread
from gridloom.workers import Batches, map_batches, register_pickle_by_value

register_pickle_by_value(__name__)

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each group in a sorted batch, plus the final end offset."""
    columns = [batch[key].to_numpy() for key in keys]
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(np.pad(is_boundary, 1, constant_values=True))


def _apply_to_whole_groups(
    keys: Sequence[str], func: BatchFunction, batches: Batches
) -> Batches:
    pending = []
    for batch in batches:
        last_start = group_offsets(batch, keys)[-2]
        if (
            last_start
            or pending
            and pending[0][:1].select(keys) != batch[:1].select(keys)
        ):
            yield func(pa.concat_batches([*pending, batch[:last_start]]))
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield func(pa.concat_batches(pending))


def _apply_per_group(
    keys: Sequence[str], func: BatchFunction, batch: pa.RecordBatch
) -> pa.RecordBatch:
    group_bounds = pairwise(group_offsets(batch, keys).tolist())
    return pa.concat_batches([func(batch[start:stop]) for start, stop in group_bounds])


def map_whole_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete, sorted groups. Keys must be numeric and non-null."""
    sorted_df = spread(df, *keys).sortWithinPartitions(*keys)
    return map_batches(sorted_df, partial(_apply_to_whole_groups, keys, func), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Like :func:`map_whole_groups`, but call ``func`` once per group."""
    return map_whole_groups(df, keys, partial(_apply_per_group, keys, func), schema)
