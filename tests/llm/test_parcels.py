"""Tests for shuffling entries in packed binary batches (parcels)."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from gridloom.llm import parcels
from gridloom.llm.arrays import mix64
from gridloom.llm.parcels import Exchange, pack, unpack
from tests.support import rows


@settings(deadline=None, database=None)
@given(arrays(np.int64, st.tuples(st.integers(1, 3), st.integers(1, 9))))
def test_pack_unpack_round_trip(entries):
    assert np.array_equal(unpack(pack(entries), len(entries)), entries)


@pytest.mark.parametrize("fan_out", [3, 100])
def test_entries_with_same_key_are_routed_to_same_bucket(spark, monkeypatch, fan_out):
    def add_keys(batches):
        return (
            np.stack([batch["id"], batch["id"].to_numpy() % 200]) for batch in batches
        )

    def sum_by_key(entries):
        keys, key_indices = np.unique(entries[1], return_inverse=True)
        return pa.record_batch(
            {"key": keys, "total": np.bincount(key_indices, entries[0])}
        )

    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    exchange = Exchange(2, 20, lambda entries: mix64(entries[1].astype(np.uint64)))
    packed_df = exchange.send(spark.range(0, 3000, numPartitions=2), add_keys)
    assert packed_df.count() <= 2 * min(fan_out, 20)
    actual = rows(exchange.receive(packed_df, sum_by_key, "key bigint, total double"))
    assert sorted(actual) == [(key, sum(range(key, 3000, 200))) for key in range(200)]


def test_shuffle_size_is_nearly_independent_of_bucket_count(spark):
    def generate_doc_hashes(batches):
        ids = np.concatenate([batch["id"] for batch in batches])
        yield np.stack([ids // 300, mix64(ids.astype(np.uint64)).astype(np.int64)])

    def measure_shuffle_bytes(n_buckets: int) -> int:
        exchange = Exchange(2, n_buckets, lambda entries: entries[1].astype(np.uint64))
        packed_df = exchange.send(
            spark.range(0, 1_000_000, numPartitions=1), generate_doc_hashes
        )
        return packed_df.selectExpr("sum(length(parcel))").first()[0]

    assert measure_shuffle_bytes(2400) < 1.15 * measure_shuffle_bytes(64) < 10_000_000
