"""Detect and remove benchmark contamination in training texts.

The normalised n-grams of the benchmark are hashed into a set, which is broadcast. Every sliding
window of the corpus is looked up in that set, and each hit is then verified word by word against
the matching n-gram. The corpus is scanned map-side and never shuffled.

The words of the n-grams take ten times as much memory as their hashes. If they need several
broadcasts, the corpus is first screened by hash alone, and only the documents with a hit are
verified against each shard of the words.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gridloom.llm.arrays import (
    range_mask,
    flatten_lists,
    list_array,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    struct_array,
)
from gridloom.llm.frames import unique_column_name, make_text_udf, with_struct_fields
from gridloom.llm.words import NORMALISED, SequenceHasher, TokenizedTexts
from gridloom.workspace import materialize, delete_materialized

WINDOW = 10
SHARD_BYTES = 4 << 20
SHARDS_PER_SCREEN = 12

_SCREENING_SCHEMA = "n_words bigint, is_suspect boolean"
_FINDINGS_SCHEMA = (
    "n_words bigint, hit_words array<int>, items array<string>, clean_text string"
)


def _build_ngram_table(
    grams: np.ndarray, hashes: np.ndarray, items: np.ndarray
) -> dict:
    """Deduplicate n-grams of one length, group them by hash and map each to its benchmark items."""
    order = np.lexsort([items, *grams.T, hashes])
    item_offsets = run_offsets(*grams[order].T)
    distinct = order[item_offsets[:-1]]
    gram_offsets = run_offsets(hashes[distinct])
    return {
        "hashes": pd.Index(hashes[distinct][gram_offsets[:-1]]),
        "gram_offsets": gram_offsets,
        "grams": grams[distinct],
        "item_offsets": item_offsets,
        "items": items[order],
    }


def _item_windows(
    words: TokenizedTexts, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each window length in the items, with the windows' start positions and item indices."""
    sizes = np.minimum(words.counts, window)
    for size in np.unique(sizes[sizes > 0]).tolist():
        starts, offsets = words.windows(size)
        item_indices = offsets_to_row_indices(offsets)
        yield size, starts[sizes[item_indices] == size], item_indices[
            sizes[item_indices] == size
        ]


def _build_index(items: pa.Table, window: int) -> dict:
    """Build the vocabulary of the benchmark items and one lookup table per n-gram length."""
    words = TokenizedTexts(items["text"].combine_chunks(), NORMALISED)
    hasher = SequenceHasher(words)
    encoded = words.strings().dictionary_encode()
    tables = {}
    for size, starts, item_indices in _item_windows(words, window):
        grams = np.lib.stride_tricks.sliding_window_view(
            encoded.indices.to_numpy(), size
        )[starts]
        tables[size] = _build_ngram_table(grams, hasher(starts, size), item_indices)
    item_ids = items["item_id"].combine_chunks()
    return {"vocabulary": encoded.dictionary, "tables": tables, "names": item_ids}


def _find_verified_hits(
    words: TokenizedTexts, index: dict
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram length, with the start positions and n-gram indices of exact matches."""
    hasher = SequenceHasher(words)
    for size, table in index["tables"].items():
        starts, _ = words.windows(size)
        slots = table["hashes"].get_indexer(hasher(starts, size))
        starts = starts[slots >= 0]
        slots = slots[slots >= 0]
        if not len(starts):
            continue
        n_grams = table["gram_offsets"][slots + 1] - table["gram_offsets"][slots]
        starts = np.repeat(starts, n_grams)
        grams = ranges(table["gram_offsets"][slots], n_grams)
        candidate_words = words.strings().take(
            np.add.outer(starts, np.arange(size)).ravel()
        )
        codes = (
            pc.index_in(candidate_words, index["vocabulary"]).fill_null(-1).to_numpy()
        )
        is_match = (codes.reshape(-1, size) == table["grams"][grams]).all(axis=1)
        yield size, starts[is_match], grams[is_match]


def _scan(index_bc: Broadcast, texts: pa.Array, previous_hits: pa.Array) -> pa.Array:
    index = index_bc.value
    words = TokenizedTexts(texts, NORMALISED)
    word_rows = offsets_to_row_indices(words.offsets)
    positions, offsets = flatten_lists(previous_hits)
    hit_mask = np.zeros(len(words), bool)
    hit_mask[positions.to_numpy() + words.offsets[offsets_to_row_indices(offsets)]] = (
        True
    )
    pairs = [np.empty(0, np.int64)]
    for size, starts, grams in _find_verified_hits(words, index):
        table = index["tables"][size]
        hit_mask |= range_mask(len(words), starts, starts + size)
        rows, grams = np.divmod(np.unique(word_rows[starts] << 32 | grams), 1 << 32)
        n_items = table["item_offsets"][grams + 1] - table["item_offsets"][grams]
        items = table["items"][ranges(table["item_offsets"][grams], n_items)]
        pairs.append(np.repeat(rows, n_items) << 32 | items)
    rows, items = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
    hits = np.flatnonzero(hit_mask)
    return struct_array(
        n_words=words.counts,
        hit_words=list_array(
            hits - words.offsets[word_rows[hits]], hits.searchsorted(words.offsets)
        ),
        items=list_array(
            index["names"].take(items), rows.searchsorted(np.arange(len(texts) + 1))
        ),
        clean_text=words.without(hit_mask),
    )


def _build_hash_set(
    shards: Sequence[DataFrame], window: int
) -> tuple[set[int], np.ndarray]:
    """Return the distinct n-gram lengths and the sorted n-gram hashes of the given shards."""
    sizes = set()
    hash_chunks = [np.empty(0, np.int64)]
    for shard in shards:
        words = TokenizedTexts(shard.toArrow()["text"].combine_chunks(), NORMALISED)
        hasher = SequenceHasher(words)
        for size, starts, _ in _item_windows(words, window):
            sizes.add(size)
            hash_chunks.append(hasher(starts, size))
    hashes = np.concatenate(hash_chunks)
    hashes.sort()
    return sizes, hashes


def _screen_texts(
    hash_set_bc: Broadcast, texts: pa.Array, previous_flags: pa.Array
) -> pa.Array:
    sizes, benchmark_hashes = hash_set_bc.value
    words = TokenizedTexts(texts, NORMALISED)
    hasher = SequenceHasher(words)
    is_suspect = np.array(previous_flags.fill_null(False))
    for size in sizes:
        starts, offsets = words.windows(size)
        hashes = hasher(starts, size)
        # Binary search is several times faster when the lookup keys are sorted.
        order = hashes.argsort()
        hit_mask = (
            benchmark_hashes.take(
                benchmark_hashes.searchsorted(hashes[order]), mode="clip"
            )
            == hashes[order]
        )
        is_suspect[offsets_to_row_indices(offsets)[order[hit_mask]]] = True
    return struct_array(n_words=words.counts, is_suspect=is_suspect)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into shards of up to about ``shard_bytes``."""
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws('', item_id, text)))"
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [items.where(shard_id == i) for i in range(n_shards)]


def _apply_with_checkpoints(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps with a checkpoint between them, so each task needs only one broadcast."""
    df, previous_checkpoints = steps[0](df), []
    for step in steps[1:]:
        checkpoint = materialize(df)
        delete_materialized(*previous_checkpoints)
        df = step(checkpoint)
        previous_checkpoints = [checkpoint]
    return df


def _screen_against(
    shards: Sequence[DataFrame], window: int, name: str, docs: DataFrame
) -> DataFrame:
    """Flag documents that match a benchmark n-gram hash, storing the result in column ``name``."""
    hash_set_bc = docs.sparkSession.sparkContext.broadcast(
        _build_hash_set(shards, window)
    )
    screen_udf = make_text_udf(
        docs.sparkSession, partial(_screen_texts, hash_set_bc), _SCREENING_SCHEMA
    )
    return docs.withColumn(name, screen_udf("text", col(name)["is_suspect"]))


def _verify_against(
    shard: DataFrame, window: int, name: str, docs: DataFrame
) -> DataFrame:
    """Merge the verified hits of one shard into the findings in column ``name``."""
    index_bc = docs.sparkSession.sparkContext.broadcast(
        _build_index(shard.toArrow(), window)
    )
    scan_udf = make_text_udf(
        docs.sparkSession, partial(_scan, index_bc), _FINDINGS_SCHEMA
    )
    findings = col(name)
    new_and_old = struct(
        scan_udf("text", findings["hit_words"]).alias("new"), findings.alias("old")
    )
    matched_items = flatten(
        array_compact(array(findings["new"]["items"], findings["old"]["items"]))
    )
    merged = findings["new"].withField(
        "items", sort_array(array_distinct(array_compact(matched_items)))
    )
    return docs.withColumn(name, new_and_old).withColumn(name, merged)


def _compute_findings(
    docs: DataFrame, shards: Sequence[DataFrame], window: int, name: str
) -> DataFrame:
    steps = [partial(_verify_against, shard, window, name) for shard in shards]
    return _apply_with_checkpoints(
        docs.withColumn(name, lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>")), steps
    )


def _screen_and_verify(
    docs: DataFrame, shards: Sequence[DataFrame], window: int, name: str
) -> DataFrame:
    steps = [
        partial(
            _screen_against, shards[start : start + SHARDS_PER_SCREEN], window, name
        )
        for start in range(0, len(shards), SHARDS_PER_SCREEN)
    ]
    screened = _apply_with_checkpoints(
        docs.withColumn(name, lit(None).cast(f"struct<{_SCREENING_SCHEMA}>")), steps
    )
    screening = col(name)
    no_hits = struct(screening["n_words"], array(), array(), "text").cast(
        f"struct<{_FINDINGS_SCHEMA}>"
    )
    clean_docs = screened.where(~screening["is_suspect"]).withColumn(name, no_hits)
    suspect_docs = materialize(screened.where(screening["is_suspect"]))
    return clean_docs.union(_compute_findings(suspect_docs, shards, window, name))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the words of each ``text`` that are part of an n-gram from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lower-cased. An item's n-grams are its sequences of ``window``
    consecutive words; a shorter item is a single n-gram, and a null or wordless item has none.

    Adds ``n_words``, ``hit_words`` (zero-based positions of the matched words), ``items`` (the
    sorted, distinct ids of the matched items, as strings) and ``clean_text`` (the text with matched
    spans removed). Each row is processed independently, regardless of its id and length. A null or
    empty text has no words and is left unchanged. An item with a null id still matches words but is
    not listed in ``items``. An empty benchmark matches nothing.

    A benchmark larger than ``shard_bytes`` is broadcast in shards. The full corpus is then scanned
    once per :data:`SHARDS_PER_SCREEN` shards, and only the flagged documents once per shard. The
    last screening pass runs twice, for the flagged documents and for the rest, which avoids
    materialising the corpus.
    """
    name = unique_column_name(docs, "found")
    shards = _shard_benchmark(benchmark, shard_bytes)
    find_hits = _compute_findings if len(shards) == 1 else _screen_and_verify
    return with_struct_fields(find_hits(docs, shards, window, name), col(name)).drop(
        name
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = WINDOW,
) -> DataFrame:
    """Remove the contaminated ``"documents"``, or only the matched ``"spans"`` of their texts.

    The result has the same columns as ``docs``. See :func:`find_contamination` for matching rules.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    findings = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, window
    )
    if remove == "documents":
        return findings.where("size(hit_words) = 0").select("row.*")
    cleaned_row = col("row").withField("text", col("clean_text"))
    return findings.select(cleaned_row.alias("row")).select("row.*")
