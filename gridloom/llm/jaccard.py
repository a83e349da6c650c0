"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical shingles are deduplicated into one *set*, keyed by fingerprint and size.
2. Shingle frequencies are counted across all sets. Shingles unique to one set cannot match and are
   pruned, as are sets with too few left to reach the threshold, which removes most of a corpus.
   Shingles are shuffled by shingle hash and then back by document as compressed payloads, tagged
   with the key of a representative document of their set (the ``holder`` column).
3. Each shingle is assigned to the *cell* of the first set that contains it. A set is replicated to
   the cells of its rarest shingles (prefix filtering), so two similar sets are always co-located
   in the cell of their rarest common shingle.
4. Large cells are split into chunks, which are shuffled and stored once. Each task joins a *tile*
   (one chunk or a pair of chunks) with a :class:`SetIndex`, and returns link counts and a spanning
   forest instead of materializing the matching pairs.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, struct, xxhash64

from gridloom.llm.arrays import (
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_chunks,
    ranges,
    row_sums,
    run_offsets,
)
from gridloom.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    select_keyed_texts,
    map_texts,
    settle,
    smallest_reachable,
    unique_column_name,
)
from gridloom.llm.parcels import Exchange
from gridloom.llm.set_relations import SetIndex
from gridloom.llm.words import LOWER_CASED, SequenceHasher, TokenizedTexts
from gridloom.operators.blocks import BlockStore, open_block_store
from gridloom.operators.grouping import map_groups
from gridloom.operators.joins import Lookup
from gridloom.operators.relational import get_shuffle_partitions, spread
from gridloom.workers import Batches, map_batches
from gridloom.workspace import delete_materialized

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Limits on per-task memory and broadcast size. None of them affects the results.
SHINGLES_PER_BUCKET = 2_000_000
SETS_PER_CHUNK = 2048
SHINGLES_PER_CHUNK = 400_000
HOT_SHINGLES = 1 << 18
HOT_FROM_SETS = 64
MOST_COPIED_SETS = 1 << 16

_MIN_BUCKETS = 64
_MIN_SETS_PER_CHUNK = 256
_HOT_SHINGLE_RANK = 1 << 30
_CELL_MASK = (1 << 32) - 1
# Odd multiplier that mixes the upper 32 bits of a document key into its cell id.
_CELL_STRIDE = 0x9E3779B1
_SET_KEY = ["fingerprint", "size"]
_SET_KEY_SCHEMA = "fingerprint bigint, size int"
_CANDIDATE_SCHEMA = (
    "holder bigint, tokens array<bigint>, ranks array<bigint>, cells array<bigint>"
)
_LINK_SCHEMA = f"{_SET_KEY_SCHEMA}, first_id bigint, linked_id bigint, n_links bigint"


class _ShingleSets:
    """Sorted, distinct shingle hashes for each text in a batch."""

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts(texts, LOWER_CASED)
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        widths = np.repeat(np.minimum(words.counts, width), counts)
        shingles = SequenceHasher(words)(ranges(words.offsets[:-1], counts), widths)
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        distinct_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
        self.shingles = shingles[distinct_indices]
        self.offsets = distinct_indices.searchsorted(offsets)
        self.sizes = np.diff(self.offsets)
        self.fingerprints = row_sums(self.shingles, self.offsets)

    def entries(
        self, doc_keys: np.ndarray, is_duplicate: np.ndarray | bool = False
    ) -> np.ndarray:
        """Return (document key, shingle) entries, keeping the smallest key among identical sets."""
        order = np.lexsort([doc_keys, self.sizes, self.fingerprints])
        keep_mask = np.zeros(len(doc_keys), bool)
        keep_mask[
            order[run_offsets(self.fingerprints[order], self.sizes[order])[:-1]]
        ] = True
        keep_mask[is_duplicate] = False
        shingles = self.shingles[np.repeat(keep_mask, self.sizes)]
        return np.stack([np.repeat(doc_keys, self.sizes * keep_mask), shingles])


def _count_shingles(
    shingles: np.ndarray, doc_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each entry's code and, per code, the shingle, its count and its min document key."""
    codes, unique_shingles = pd.factorize(shingles)
    min_keys = np.full(len(unique_shingles), np.iinfo(np.int64).max)
    np.minimum.at(min_keys, codes, doc_keys)
    return codes, unique_shingles, np.bincount(codes), min_keys


def _fingerprint_documents(width: int, docs: pa.RecordBatch) -> Iterator[dict]:
    sets = _ShingleSets(docs["text"], width)
    yield {name: docs[name] for name in DOCUMENT_KEY} | {
        "fingerprint": sets.fingerprints,
        "size": sets.sizes,
    }


def _count_local_shingles(width: int, docs: pa.RecordBatch) -> Iterator[dict]:
    doc_keys, shingles = _ShingleSets(docs["text"], width).entries(
        docs["holder"].to_numpy()
    )
    _, unique_shingles, counts, min_keys = _count_shingles(shingles, doc_keys)
    yield {
        "shingle": unique_shingles[counts > 1],
        "n": counts[counts > 1],
        "first": min_keys[counts > 1],
    }


def _broadcast_hot_shingles(texts: DataFrame, width: int) -> Broadcast:
    """Broadcast the shingles repeated most within batches, with their ranks and min document keys."""
    hot = (
        map_texts(
            texts,
            partial(_count_local_shingles, width),
            "shingle bigint, n bigint, first bigint",
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"))
        .where(col("n") >= HOT_FROM_SETS)
        .orderBy(desc("n"), "shingle")
        .limit(HOT_SHINGLES)
        .toArrow()
    )
    shingles, counts, min_keys = (column.to_numpy() for column in hot.columns)
    ranks = _HOT_SHINGLE_RANK + np.minimum(counts, _HOT_SHINGLE_RANK - 1)
    return texts.sparkSession.sparkContext.broadcast(
        (pd.Index(shingles), ranks, min_keys)
    )


def _broadcast_hot_sets(sets: DataFrame) -> Broadcast:
    """Broadcast a map from the most duplicated sets to their representative document keys."""
    most_duplicated = (
        sets.where("copies > 1")
        .orderBy(desc("copies"), *_SET_KEY)
        .limit(MOST_COPIED_SETS)
    )
    representatives = {
        (row.fingerprint, row.size): row.holder for row in most_duplicated.collect()
    }
    return sets.sparkSession.sparkContext.broadcast(representatives)


def _emit_shingle_entries(
    width: int, hot_sets: Broadcast, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield (document key, shingle) entries, skipping known duplicates of a set's representative."""
    for docs in (
        batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
    ):
        sets = _ShingleSets(docs["text"], width)
        doc_keys = docs["holder"].to_numpy()
        key_pairs = zip(
            zip(sets.fingerprints.tolist(), sets.sizes.tolist()), doc_keys.tolist()
        )
        yield sets.entries(
            doc_keys, doc_keys != [hot_sets.value.get(*pair) for pair in key_pairs]
        )


def _partition_by_doc(entries: np.ndarray) -> np.ndarray:
    return mix64(entries[0].view(np.uint64))


def _partition_by_shingle(hot: Broadcast, entries: np.ndarray) -> np.ndarray:
    """Return partition hashes by shingle. Hot shingles need no count, so are salted by document."""
    hashes = entries[1].astype(np.uint64)
    is_hot = hot.value[0].get_indexer(entries[1]) >= 0
    hashes[is_hot] = _partition_by_doc(entries[:, is_hot])
    return hashes


def _filter_shared_shingles(
    hot: Broadcast, bucket: int, entries: np.ndarray
) -> np.ndarray:
    """Return (document key, token, rank) entries for a bucket's shingles that occur more than once.

    A token is a shingle's index among the hot shingles or within its bucket, which compresses far
    better than its hash. A rank holds the count in its upper 32 bits and the cell in its lower 32.
    """
    doc_keys, shingles = entries
    codes, unique_shingles, counts, min_keys = _count_shingles(shingles, doc_keys)
    tokens = bucket << 32 | np.cumsum(counts > 1)
    hot_shingles, hot_ranks, hot_min_keys = hot.value
    hot_indices = hot_shingles.get_indexer(unique_shingles)
    is_hot = hot_indices >= 0
    hot_indices = hot_indices[is_hot]
    tokens[is_hot], counts[is_hot], min_keys[is_hot] = (
        ~hot_indices,
        hot_ranks[hot_indices],
        hot_min_keys[hot_indices],
    )
    shared_indices = np.flatnonzero((counts > 1)[codes])
    codes = codes[shared_indices]
    cells = min_keys[codes] + (min_keys[codes] >> 32) * _CELL_STRIDE & _CELL_MASK
    return np.stack(
        [doc_keys[shared_indices], tokens[codes], counts[codes] << 32 | cells]
    )


def _emit_set_headers(batches: Batches) -> Iterator[np.ndarray]:
    """Yield a header entry per set: its representative's key, its size as the token, and rank 0."""
    for sets in batches:
        yield np.stack([sets["holder"], sets["size"], np.zeros(len(sets), np.int64)])


def _filter_candidate_sets(threshold: Fraction, entries: np.ndarray) -> pa.RecordBatch:
    """Return sets with enough shared shingles to match, with their tokens (rarest first) and cells.

    A document key without a header is a duplicate of another set and is ignored. Duplicate input
    rows can emit the same entries twice, so tokens are deduplicated per set.
    """
    headers = entries[:, entries[2] == 0]
    min_overlap = (
        headers[1] * threshold.numerator + threshold.denominator - 1
    ) // threshold.denominator
    set_indices = np.where(
        entries[2] > 0, pd.Index(headers[0]).get_indexer(entries[0]), -1
    )
    is_candidate = (
        np.bincount(set_indices[set_indices >= 0], minlength=len(min_overlap))
        >= min_overlap
    )
    candidates = np.flatnonzero(np.append(is_candidate, False)[set_indices])
    candidates = candidates[np.argsort(set_indices[candidates])]
    doc_keys, indices_per_set, cells = [], [], []
    for start, stop in pairwise(run_offsets(set_indices[candidates]).tolist()):
        indices = candidates[start:stop]
        set_idx = set_indices[candidates[start]]
        indices = indices[np.unique(entries[1, indices], return_index=True)[1]]
        indices = indices[np.argsort(entries[2, indices], kind="stable")]
        if len(indices) >= min_overlap[set_idx]:
            doc_keys.append(headers[0, set_idx])
            indices_per_set.append(indices)
            cells.append(
                np.unique(
                    entries[2, indices[: len(indices) - min_overlap[set_idx] + 1]]
                    & _CELL_MASK
                )
            )
    offsets = lengths_to_offsets([*map(len, indices_per_set)])
    flat_indices = np.concatenate([candidates[:0], *indices_per_set])
    return pa.record_batch(
        {
            "holder": pa.array(doc_keys, pa.int64()),
            "tokens": list_array(entries[1, flat_indices], offsets),
            "ranks": list_array(entries[2, flat_indices], offsets),
            "cells": pa.array(cells, pa.list_(pa.int64())),
        }
    )


def _build_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the sets that could reach the threshold, each with the shingles it shares with others."""
    hot = _broadcast_hot_shingles(texts, width)
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, math.ceil(n_shingles / SHINGLES_PER_BUCKET))
    shingle_exchange = Exchange(2, n_buckets, partial(_partition_by_shingle, hot))
    doc_exchange = Exchange(3, n_buckets, _partition_by_doc)
    shingle_payloads = shingle_exchange.send(
        texts, partial(_emit_shingle_entries, width, _broadcast_hot_sets(sets))
    )
    shared_payloads = settle(
        shingle_exchange.forward(
            shingle_payloads, partial(_filter_shared_shingles, hot), doc_exchange
        )
    )
    doc_payloads = shared_payloads.union(
        doc_exchange.send(sets.select("holder", "size"), _emit_set_headers)
    )
    candidate_tokens = doc_exchange.receive(
        doc_payloads, partial(_filter_candidate_sets, threshold), _CANDIDATE_SCHEMA
    )
    candidates = settle(candidate_tokens.join(sets, "holder").drop("holder"))
    delete_materialized(shared_payloads)
    return candidates


def _count_chunks_per_cell(cell_sets: DataFrame) -> DataFrame:
    """Compute ``n_chunks`` for each cell that contains more than one set.

    For parallelism, chunks are made smaller than the per-task limit until a cell has a tile for
    every shuffle partition.
    """
    target_chunks = math.isqrt(2 * get_shuffle_partitions(cell_sets.sparkSession))
    n_chunks_expr = f"""greatest(count(*) / {SETS_PER_CHUNK}, sum(size) / {SHINGLES_PER_CHUNK},
                        least(count(*) / {_MIN_SETS_PER_CHUNK}, {target_chunks}))"""
    return settle(
        cell_sets.groupBy("cell")
        .agg(
            count("*").alias("n_sets"),
            expr(f"int(least(ceil({n_chunks_expr}), count(*))) n_chunks"),
        )
        .where("n_sets > 1")
        .drop("n_sets")
    )


def _build_chunk_pairs(chunked_sets: DataFrame) -> DataFrame:
    """Return the ids (``low``, ``high``) of every pair of non-empty chunks in each ``cell``."""
    chunks = (
        chunked_sets.where("n_chunks > 1")
        .select("cell", "chunk", "n_chunks")
        .distinct()
    )
    higher_chunks_expr = "explode(sequence(chunk + 1, n_chunks)) AS chunk"
    pairs = spread(chunks, "cell", "chunk").selectExpr(
        "cell", "chunk AS low", higher_chunks_expr
    )
    non_empty_pairs = pairs.join(chunks, ["cell", "chunk"], "left_semi")
    return spread(
        non_empty_pairs.selectExpr("cell", "low", "chunk AS high"),
        "cell",
        "low",
        "high",
    )


def _filter_pairs_owned_by_cell(
    index: SetIndex, set_idx: int, in_cell: np.ndarray, is_similar: np.ndarray
) -> np.ndarray:
    """Return the matches of a set whose rarest shingle in common with it belongs to this cell."""
    prefix = index.prefix_of(set_idx)
    prefix_in_cell = in_cell[index.offsets[set_idx] :][: len(prefix)]
    if prefix_in_cell.all():
        return np.flatnonzero(is_similar)
    is_pending = is_similar.copy()
    is_owned = np.zeros_like(is_similar)
    for token, token_in_cell in zip(
        prefix[: np.flatnonzero(prefix_in_cell)[-1] + 1], prefix_in_cell
    ):
        postings = index.holders_of(token)
        if token_in_cell:
            is_owned[postings[is_pending[postings]]] = True
        is_pending[postings] = False
        if not is_pending.any():
            break
    return np.flatnonzero(is_owned)


def _join_tile(threshold: Fraction, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Join one chunk or a pair, returning each matched set's link count and component root."""
    tokens, offsets = flatten_lists(tile["tokens"])
    index = SetIndex(tokens.to_numpy(), offsets, tile["size"].to_numpy(), threshold)
    low = tile["chunk"][0].as_py()
    high = tile["chunk"][-1].as_py()
    in_cell = tile["ranks"].flatten().to_numpy() & _CELL_MASK == tile["cell"][0].as_py()
    chunks = tile["chunk"].to_numpy()
    copies = tile["copies"].to_numpy()
    unvisited = chunks == high
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for set_idx, is_similar in index.answers(chunks == low):
        unvisited[set_idx] = False
        matches = _filter_pairs_owned_by_cell(
            index, set_idx, in_cell, is_similar & unvisited
        )
        n_links[set_idx] += copies[matches].sum()
        n_links[matches] += copies[set_idx]
        roots_to_merge = np.zeros(len(tile), bool)
        roots_to_merge[roots[matches]] = True
        roots[roots_to_merge[roots]] = roots[set_idx]
    return (
        tile.select([*_SET_KEY, "first_id"])
        .append_column("linked_id", tile["first_id"].take(roots))
        .append_column("n_links", pa.array(n_links))
        .filter(n_links > 0)
    )


def _self_join_chunk(
    threshold: Fraction, store: BlockStore, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Self-join a chunk, and write it to the block store if its cell has multiple chunks."""
    if chunk["n_chunks"][0].as_py() > 1:
        store.write(chunk, chunk["cell"][0].as_py(), chunk["chunk"][0].as_py())
    return _join_tile(threshold, chunk)


def _join_chunk_pairs(
    threshold: Fraction, store: BlockStore, tiles: Batches
) -> Batches:
    for cell, *chunks in (
        tile.values() for batch in tiles for tile in batch.to_pylist()
    ):
        yield _join_tile(
            threshold, pa.concat_batches([store.read(cell, chunk) for chunk in chunks])
        )


def _link_similar_sets(
    candidates: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the intra-chunk and cross-chunk links between similar sets."""
    cell_sets = candidates.withColumn("cell", explode("cells")).drop("cells")
    chunk_counts = Lookup(_count_chunks_per_cell(cell_sets), is_stored=True)
    chunked_sets = chunk_counts.attach_to(
        cell_sets, ["cell"], ["fingerprint"]
    ).withColumn("chunk", expr("int(pmod(fingerprint, n_chunks))"))
    with open_block_store(candidates.sparkSession) as store:
        join_fn = partial(_self_join_chunk, threshold, store)
        intra_chunk_links = settle(
            map_groups(chunked_sets, ["cell", "chunk"], join_fn, _LINK_SCHEMA)
        )
        join_fn = partial(_join_chunk_pairs, threshold, store)
        cross_chunk_links = settle(
            map_batches(_build_chunk_pairs(chunked_sets), join_fn, _LINK_SCHEMA)
        )
    delete_materialized(chunk_counts.rows)
    return intra_chunk_links, cross_chunk_links


def _doc_key_column(fingerprints: DataFrame) -> Column:
    """Return ``doc_id``, which compresses best, or a hashed key if any id has different texts."""
    id_conflicts = fingerprints.groupBy("doc_id").agg(
        expr("min(variant) <> max(variant) AS differ")
    )
    return (
        col("doc_id")
        if id_conflicts.where("differ").isEmpty()
        else xxhash64(*DOCUMENT_KEY)
    )


def _cluster_near_duplicates(
    docs: DataFrame, width: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    texts = select_keyed_texts(docs).withColumn(
        "text", expr("IF(doc_id IS NULL, NULL, text)")
    )
    fingerprints = settle(
        map_texts(
            texts,
            partial(_fingerprint_documents, width),
            f"doc_id bigint, variant int, {_SET_KEY_SCHEMA}",
        )
    )
    doc_key = _doc_key_column(fingerprints)
    sets = settle(
        fingerprints.where("size > 0")
        .groupBy(*_SET_KEY)
        .agg(F.min("doc_id"), F.min(doc_key), count("*"))
        .toDF(*_SET_KEY, "first_id", "holder", "copies")
    )
    keyed_texts = texts.where("doc_id IS NOT NULL").select(
        doc_key.alias("holder"), "text"
    )
    rational_threshold = Fraction(threshold).limit_denominator()
    candidates = _build_candidate_sets(keyed_texts, sets, width, rational_threshold)
    intra_chunk_links, cross_chunk_links = _link_similar_sets(
        candidates, rational_threshold
    )
    delete_materialized(candidates)
    links = intra_chunk_links.union(cross_chunk_links)
    components = smallest_reachable(links.selectExpr("first_id AS a", "linked_id AS b"))
    clustered_sets = settle(
        sets.join(
            links.groupBy(*_SET_KEY).agg(F.sum("n_links").alias("n_links")),
            _SET_KEY,
            "left",
        )
        .where("copies > 1 OR n_links > 0")
        .join(components.withColumnRenamed("vertex", "first_id"), "first_id", "left")
    )
    delete_materialized(sets, intra_chunk_links, cross_chunk_links)
    return fingerprints.join(clustered_sets, _SET_KEY, "left").selectExpr(
        *DOCUMENT_KEY,
        "bigint(size) AS n_shingles",
        "coalesce(component_id, first_id, doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
    )


def jaccard_join(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive words, split on ASCII whitespace with A to Z lowercased; a
    shorter text forms a single shingle. Returns one row per row of ``docs``, with ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``n_links``
    (the number of other rows it is directly linked to). Other columns are ignored.

    The threshold is inclusive. Null texts and texts without words have no shingles and no links.
    The same applies to rows with a null id, whose component is null. Repeated rows are treated like
    any other duplicate, but different texts must have different ids. Texts are never truncated.
    """
    return _cluster_near_duplicates(docs, width, threshold).drop("variant")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each :func:`jaccard_join` component.

    All columns are preserved. Rows with a null id are kept, as are all repeats of a kept row.
    """
    duplicates = _cluster_near_duplicates(docs, width, threshold).where(
        "doc_id <> component_id"
    )
    key_col = unique_column_name(docs, "later")
    join_conditions = [
        value == col(key_col)[column] for column, value in document_key().items()
    ]
    duplicate_keys = duplicates.select(struct(*DOCUMENT_KEY).alias(key_col))
    return docs.join(duplicate_keys.hint("merge"), join_conditions, "left_anti")
