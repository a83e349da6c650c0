"""Exact substring deduplication across documents using de Bruijn graph compaction.

Each ``k``-gram of words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a
document is a walk over these edges. An edge's *source* is its position in the earliest document
that contains it.

1. Partition edges by minimizer, the smallest hash among their shorter n-grams. Adjacent edges
   usually share a minimizer, so they are shuffled together as an *edge run*.
2. With all occurrences of an edge in one partition, mark those in later documents as duplicates.
   Emit them as *segments*: runs of duplicate edges with consecutive sources.
3. Compact segments into paths by joining each segment's last node to the next one's first node. A
   path ends where the document diverges from its source.
4. Verify each path's words against those at its source position, then remove them.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lead

from gridloom.llm.arrays import (
    range_mask,
    flatten_strings,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    struct_array,
)
from gridloom.llm.frames import (
    DOCUMENT_KEY,
    arrow_schema,
    document_key,
    select_keyed_texts,
    map_texts,
    settle,
    make_text_udf,
    join_annotations,
)
from gridloom.llm.words import CASE_SENSITIVE, SequenceHasher, TokenizedTexts
from gridloom.workspace import delete_materialized

DEFAULT_WINDOW = 50

# To avoid skew, edges with the most frequent minimizers are partitioned by their own hash instead.
# This does not affect the results.
HOT_MINIMIZERS = 1 << 16
HOT_FROM_STRETCHES = 1000

_POSITION_DTYPE = np.dtype(
    [("doc_id", np.int64), ("variant", np.int32), ("start", np.int32)]
)
_POSITION_SCHEMA = "doc_id bigint, variant int, start int"
_SOURCE_FIELD = f"source struct<{_POSITION_SCHEMA}, n_edges int>"
_SEGMENT_SCHEMA = f"{_POSITION_SCHEMA}, {_SOURCE_FIELD}"
_EDGE_RUN_SCHEMA = f"route bigint, {_SEGMENT_SCHEMA}, edges array<bigint>"


def _get_edge_positions(
    batch: pa.RecordBatch, starts: np.ndarray | int, counts: np.ndarray
) -> np.ndarray:
    """Return the positions of ``counts`` consecutive edges in each row's document."""
    positions = np.empty(counts.sum(), _POSITION_DTYPE)
    for name in DOCUMENT_KEY:
        positions[name] = np.repeat(batch[name].to_numpy(), counts)
    positions["start"] = ranges(starts, counts)
    return positions


def _positions_to_columns(positions: np.ndarray) -> dict[str, np.ndarray]:
    return {
        name: np.ascontiguousarray(positions[name]) for name in _POSITION_DTYPE.names
    }


def _get_run_keys(positions: np.ndarray) -> list[np.ndarray]:
    """Return keys that are constant over each run of consecutive positions in a document."""
    return [
        positions["doc_id"],
        positions["variant"],
        positions["start"] - np.arange(len(positions)),
    ]


def _find_first_occurrences(edges: np.ndarray) -> np.ndarray:
    """Return the index of each edge's first occurrence in the array."""
    codes, _ = pd.factorize(edges)
    return run_offsets(np.maximum.accumulate(codes))[codes]


def _find_repeats(positions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict]:
    """Return a mask of the edges that also occur in an earlier document, and their segments.

    The occurrences of each edge must be ordered earliest first.
    """
    is_duplicate = positions["doc_id"][first] < positions["doc_id"]
    duplicates = positions[is_duplicate]
    sources = positions[first[is_duplicate]]
    runs = run_offsets(*_get_run_keys(duplicates), *_get_run_keys(sources))
    source = struct_array(
        **_positions_to_columns(sources[runs[:-1]]),
        n_edges=np.diff(runs).astype(np.int32),
    )
    return is_duplicate, _positions_to_columns(duplicates[runs[:-1]]) | {
        "source": source
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class _DocumentEdges:
    """The edges of a batch of documents, with duplicates within the batch moved to ``segments``.

    This map-side deduplication means that each batch shuffles an edge for only one document,
    however many contain it.
    """

    def __init__(self, docs: pa.RecordBatch, k: int):
        docs = docs.sort_by("doc_id")
        words = TokenizedTexts(docs["text"], CASE_SENSITIVE)
        hasher = SequenceHasher(words)
        window_starts, offsets = words.windows(k)
        edges = hasher(window_starts, k)
        positions = _get_edge_positions(docs, 0, np.diff(offsets))
        is_duplicate, self.segments = _find_repeats(
            positions, _find_first_occurrences(edges)
        )
        ngram_size = max(k // 3, 1)
        ngram_hashes = hasher(np.arange(len(words) - ngram_size + 1), ngram_size)
        self.minimizers = _sliding_minimum(ngram_hashes, k - ngram_size + 1)[
            window_starts[~is_duplicate]
        ]
        self.edges = edges[~is_duplicate]
        self.places = positions[~is_duplicate]


def _count_minimizers(k: int, docs: pa.RecordBatch) -> Iterator[dict]:
    minimizers = _DocumentEdges(docs, k).minimizers
    distinct, counts = np.unique(
        minimizers[run_offsets(minimizers)[:-1]], return_counts=True
    )
    yield {"minimizer": distinct[counts > 1], "n": counts[counts > 1]}


def _broadcast_hot_minimizers(texts: DataFrame, k: int) -> Broadcast:
    """Broadcast the minimizers that recur most in different contexts, such as in boilerplate."""
    hot_minimizers = (
        map_texts(texts, partial(_count_minimizers, k), "minimizer bigint, n bigint")
        .groupBy("minimizer")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= HOT_FROM_STRETCHES)
        .orderBy(desc("n"), "minimizer")
        .limit(HOT_MINIMIZERS)
        .toArrow()
    )
    return texts.sparkSession.sparkContext.broadcast(
        pd.Index(hot_minimizers["minimizer"].to_numpy())
    )


def _emit_edge_runs(k: int, hot: Broadcast, docs: pa.RecordBatch) -> Iterator[dict]:
    """Yield a batch's edge runs, then its locally found segments as pass-through rows."""
    doc_edges = _DocumentEdges(docs, k)
    partition_keys = np.where(
        hot.value.get_indexer(doc_edges.minimizers) < 0,
        doc_edges.minimizers,
        doc_edges.edges,
    )
    runs = run_offsets(partition_keys, *_get_run_keys(doc_edges.places))
    yield _positions_to_columns(doc_edges.places[runs[:-1]]) | {
        "route": partition_keys[runs[:-1]],
        "source": pa.nulls(len(runs) - 1, doc_edges.segments["source"].type),
        "edges": list_array(doc_edges.edges, runs),
    }
    arbitrary_keys = doc_edges.segments["doc_id"] + doc_edges.segments["start"]
    yield doc_edges.segments | {
        "route": arbitrary_keys,
        "edges": pa.nulls(len(arbitrary_keys)),
    }


def _find_segments(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate segments from a stream of edge runs sorted by ``route`` and document id.

    Only the edges of the current partition key (``route``) are buffered between batches.
    """
    buffered_edges = np.empty(0, np.int64)
    buffered_positions = np.empty(0, _POSITION_DTYPE)
    current_key = 0
    for batch in batches:
        yield batch.filter(batch["source"].is_valid()).select(schema.names).cast(schema)
        values, offsets = flatten_lists(batch["edges"])
        counts = np.diff(offsets)
        edges = np.concatenate([buffered_edges, values.to_numpy()])
        positions = np.concatenate(
            [
                buffered_positions,
                _get_edge_positions(batch, batch["start"].to_numpy(), counts),
            ]
        )
        partition_keys = np.repeat(
            [current_key, *batch["route"].to_numpy()], [len(buffered_edges), *counts]
        )
        first_indices = _find_first_occurrences(edges)
        yield pa.record_batch(_find_repeats(positions, first_indices)[1], schema)
        current_key = batch["route"][-1].as_py()
        buffer_mask = (partition_keys == current_key) & (
            first_indices == np.arange(len(edges))
        )
        buffered_edges = edges[buffer_mask]
        buffered_positions = positions[buffer_mask]


def _build_segments(texts: DataFrame, k: int) -> DataFrame:
    edge_runs = map_texts(
        texts,
        partial(_emit_edge_runs, k, _broadcast_hot_minimizers(texts, k)),
        _EDGE_RUN_SCHEMA,
    )
    return (
        edge_runs.repartition("route")
        .sortWithinPartitions("route", *DOCUMENT_KEY, "start")
        .mapInArrow(
            partial(_find_segments, arrow_schema(_SEGMENT_SCHEMA)), _SEGMENT_SCHEMA
        )
    )


def _merge_segments(segments: DataFrame, k: int) -> DataFrame:
    """Merge segments into paths across every node whose in-degree equals its out-degree."""
    alignment_key = [*DOCUMENT_KEY, "source_id", "source_variant", "shift"]
    endpoints = segments.selectExpr(
        *DOCUMENT_KEY,
        "source.doc_id AS source_id",
        "source.variant AS source_variant",
        "source.start - start AS shift",
        "start AS first_node",
        "start + source.n_edges AS last_node",
    )
    out_degrees, in_degrees = (
        endpoints.groupBy(*alignment_key, col(node_col).alias("start")).agg(
            count("*").alias(degree_col)
        )
        for node_col, degree_col in (("first_node", "n_out"), ("last_node", "n_in"))
    )
    nodes = out_degrees.join(in_degrees, [*alignment_key, "start"], "full").fillna(
        0, ["n_out", "n_in"]
    )
    window_spec = Window.partitionBy(*alignment_key).orderBy("start")
    return (
        nodes.where("n_out <> n_in")
        .withColumn("n_walks", F.sum(col("n_out") - col("n_in")).over(window_spec))
        .withColumn("n_words", lead("start").over(window_spec) - col("start") + (k - 1))
        .where("n_walks > 0")
        .withColumn("source_start", col("start") + col("shift"))
        .drop("shift", "n_out", "n_in", "n_walks")
    )


def _hash_spans(docs: pa.RecordBatch) -> Iterator[dict]:
    words = TokenizedTexts(docs["text"], CASE_SENSITIVE)
    data, text_offsets = flatten_strings(words.spaced())
    spans, offsets = flatten_lists(docs["spans"])
    row_indices = offsets_to_row_indices(offsets)
    start_words = words.offsets[row_indices] + spans.field("start").to_numpy()
    byte_offsets = lengths_to_offsets(words.stops - words.starts + 1)
    shift = text_offsets[row_indices] - byte_offsets[words.offsets[row_indices]]
    starts = byte_offsets[start_words] + shift
    stops = byte_offsets[start_words + spans.field("n_words").to_numpy()] + shift - 1
    text = memoryview(data)
    yield {name: docs[name].take(row_indices) for name in DOCUMENT_KEY} | {
        "start": spans.field("start"),
        "n_words": spans.field("n_words"),
        "digest": [
            hashlib.sha256(text[start:stop]).digest()[:16]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ],
    }


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DOCUMENT_KEY).agg(
        expr("collect_list(struct(start, n_words)) AS spans")
    )


def _verify_paths(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the paths whose words have the same SHA-256 digest as their source span."""
    span_cols = [*DOCUMENT_KEY, "start", "n_words"]
    source_cols = ["source_id", "source_variant", "source_start", "n_words"]
    spans_to_hash = _group_spans_by_document(
        paths.select(*span_cols).union(paths.select(*source_cols)).distinct()
    )
    digest_schema = f"{_POSITION_SCHEMA}, n_words int, digest binary"
    digests = settle(
        map_texts(texts.join(spans_to_hash, DOCUMENT_KEY), _hash_spans, digest_schema)
    )
    source_digests = digests.toDF(*source_cols, "digest")
    matched = paths.join(digests, span_cols).join(
        source_digests, [*source_cols, "digest"], "left_semi"
    )
    verified = settle(matched.select(*span_cols, "source_id", "source_start"))
    delete_materialized(digests)
    return verified


def _compute_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has one word at least")
    texts = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    segments = settle(_build_segments(texts, window))
    paths = settle(_merge_segments(segments, window))
    delete_materialized(segments)
    verified = _verify_paths(paths, texts)
    delete_materialized(paths)
    return verified


def find_repeated_spans(docs: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return the spans that :func:`remove_repeats` removes. Spans may overlap.

    Each row has ``doc_id``, ``start`` (a zero-based word offset) and ``n_words``. ``source_id`` and
    ``source_start`` locate one occurrence of the same words in an earlier document.
    """
    return _compute_repeated_spans(docs, window).drop("variant")


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, CASE_SENSITIVE)
    spans, offsets = flatten_lists(span_lists)
    starts = (
        words.offsets[offsets_to_row_indices(offsets)] + spans.field("start").to_numpy()
    )
    is_removed = range_mask(
        len(words), starts, starts + spans.field("n_words").to_numpy()
    )
    n_removed = np.diff(lengths_to_offsets(is_removed)[words.offsets])
    return struct_array(
        text=words.without(is_removed), n_words=words.counts, n_removed=n_removed
    )


def remove_repeats(docs: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence that also occurs in a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected against the
    original input, not the deduplicated text. All rows are kept, with the added columns ``n_words``
    (the count before removal) and ``n_removed``.

    Only a strictly smaller id counts as a source, so repeats within a text, duplicate rows and rows
    with equal ids are not deduplicated against each other. Rows with a null id are neither modified
    nor used as sources. Null and empty texts are unchanged, and long texts are never truncated.
    """
    spans = _group_spans_by_document(_compute_repeated_spans(docs, window))
    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        _remove_spans,
        "text string, n_words bigint, n_removed bigint",
    )
    return join_annotations(
        docs,
        spans,
        document_key(),
        lambda annotation: remove_spans_udf("text", annotation["spans"]),
    )
