"""Shuffle large numbers of small entries as a few compressed binary payloads.

An *entry* is a tuple of 64-bit integers whose first field is its key, and a batch of entries is a
matrix with one column per entry. Storing entries as Spark rows would take several times their size,
so each task buffers them and sends one compressed *payload* (the ``parcel`` column) per bucket.

With more than ``FAN_OUT`` buckets, payloads would degenerate to single entries. The shuffle then
runs in multiple stages: payloads target ranges of buckets and are repartitioned into narrower
ranges until each range is a single bucket. This keeps the bytes per entry independent of the input
size, while the number of stages grows only logarithmically.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.llm.arrays import run_offsets
from gridloom.llm.frames import limit_arrow_batch_size
from gridloom.operators.relational import spread
from gridloom.workers import Batches, map_batches

ENTRIES_PER_BUFFER = 1 << 20
FAN_OUT = 1 << 13

_PACKED_SCHEMA = "bucket bigint, parcel binary"

Buckets = Iterator[tuple[int, np.ndarray]]


def pack(entries: np.ndarray) -> bytes:
    """Serialize entries by delta-encoding the keys, byte-shuffling, and compressing with zstd."""
    encoded = np.array(entries, "<i8", order="C")
    encoded[0, 1:] = np.diff(entries[0])
    byte_planes = encoded.view(np.uint8).reshape(len(encoded), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(parcel: bytes, n_fields: int) -> np.ndarray:
    """Deserialize a payload created by :func:`pack` back into entries."""
    byte_planes = np.frombuffer(zstandard.decompress(parcel), np.uint8).reshape(
        n_fields, 8, -1
    )
    entries = byte_planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
    entries[0] = entries[0].cumsum()
    return entries


def _buffer_entries(batches: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for entries in batches:
        buffer.append(entries)
        n_buffered += entries.shape[1]
        if n_buffered >= size:
            entries = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield entries
    if n_buffered:
        yield np.hstack(buffer)


class Exchange(NamedTuple):
    """Hash-partitions entries of ``n_fields`` integers into buckets by their unsigned ``hash_of``."""

    n_fields: int
    n_buckets: int
    hash_of: Callable[[np.ndarray], np.ndarray]

    def send(
        self, df: DataFrame, make_entries: Callable[[Batches], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Apply ``make_entries`` to each partition and pack the resulting entries into payloads."""
        limit_arrow_batch_size(df.sparkSession)
        span = self._spans()[0]
        return map_batches(
            df,
            lambda batches: self._parcels(span, make_entries(batches)),
            _PACKED_SCHEMA,
        )

    def forward(
        self,
        payloads: DataFrame,
        func: Callable[..., np.ndarray],
        next_exchange: "Exchange",
    ) -> DataFrame:
        """Apply ``func(bucket, entries)`` to each complete bucket and pack for ``next_exchange``."""
        return next_exchange.send(
            self._delivered(payloads),
            lambda batches: (func(*bucket) for bucket in self._opened(batches)),
        )

    def receive(
        self,
        payloads: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        fields: str,
    ) -> DataFrame:
        """Apply ``func`` to each complete bucket's entries, returning rows with schema ``fields``."""
        return map_batches(
            self._delivered(payloads),
            lambda batches: (func(entries) for _, entries in self._opened(batches)),
            fields,
        )

    def _spans(self) -> list[int]:
        """Return the number of buckets that a payload targets at each shuffle stage."""
        spans = [1]
        while spans[0] * FAN_OUT < self.n_buckets:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans

    def _parcels(self, span: int, batches: Iterable[np.ndarray]) -> Batches:
        for entries in _buffer_entries(batches, ENTRIES_PER_BUFFER):
            range_ids = ((self.hash_of(entries) >> 32) * self.n_buckets >> 32) // span
            range_ids = range_ids.astype(np.min_scalar_type(self.n_buckets // span))
            order = np.argsort(entries[0], kind="stable")
            order = order[np.argsort(range_ids[order], kind="stable")]
            offsets = run_offsets(range_ids[order])
            payloads = [
                pack(entries.take(order[start:stop], axis=1))
                for start, stop in pairwise(offsets.tolist())
            ]
            buckets = range_ids[order[offsets[:-1]]].astype(np.int64) * span
            yield pa.record_batch({"bucket": buckets, "parcel": payloads})

    def _opened(self, batches: Batches) -> Buckets:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            yield bucket, np.hstack(
                [unpack(payload, self.n_fields) for _, payload in bucket_rows]
            )

    def _relay(self, span: int, batches: Batches) -> Batches:
        return self._parcels(span, (entries for _, entries in self._opened(batches)))

    def _delivered(self, payloads: DataFrame) -> DataFrame:
        for span, next_span in pairwise(self._spans()):
            # Any bucket in the range can relay a payload, so salt across the range to avoid skew.
            salted_bucket_expr = f"bucket + pmod(xxhash64(parcel), least({span}, {self.n_buckets} - bucket))"
            partitioned = _partition_by_bucket(
                payloads.withColumn("bucket", expr(salted_bucket_expr))
            )
            payloads = map_batches(
                partitioned, partial(self._relay, next_span), _PACKED_SCHEMA
            )
        return _partition_by_bucket(payloads)


def _partition_by_bucket(payloads: DataFrame) -> DataFrame:
    return spread(payloads, "bucket").sortWithinPartitions("bucket")
