"""Byte-level BPE encoding using a lookup table of the distinct words in a corpus.

Texts are split into words, and each distinct word is encoded once. Its token ids are then joined
back to every occurrence. Word frequencies are heavily skewed, so the join is split in two: the
most common words are broadcast, and only occurrences of the remaining words are shuffled.
Decoding joins token ids with the vocabulary.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    desc,
    expr,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from gridloom.llm.arrays import (
    flatten_strings,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_chunks,
    ranges,
    string_array,
    struct_array,
)
from gridloom.llm.byte_level import ByteLevelTokenizer, split_words
from gridloom.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    map_texts,
    settle,
    make_text_udf,
    with_struct_fields,
    join_annotations,
)
from gridloom.llm.words import hash_texts
from gridloom.operators.relational import compute_once
from gridloom.workers import Batches, map_batches
from gridloom.workspace import delete_materialized

BROADCAST_BYTES = 24 << 20
# Rarer words are not hot keys, so they use the shuffle join even if they would fit in the broadcast.
MIN_COMMON_COUNT = 8

_COMPRESS_CHUNK_BYTES = 1 << 17
_ENCODE_CHUNK_BYTES = 1 << 15
_IDS_PER_ROW = 8


def _count_words(docs: pa.RecordBatch) -> Iterator[dict]:
    counts = split_words(docs["text"])[0].value_counts()
    yield {"word": counts.field("values"), "n": counts.field("counts")}


def _encode_words(settings: Broadcast, batches: Batches) -> Batches:
    tokenizer = Tokenizer.from_str(settings.value)
    for batch in batches:
        encoded_chunks = []
        for chunk in iter_chunks(batch["word"], _ENCODE_CHUNK_BYTES):
            words = batch["word"][chunk].to_pylist()
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            encoded_chunks.append(
                list_array(pa.array(encoding.ids, pa.int32()), offsets)
            )
        yield batch.append_column("ids", pa.concat_arrays(encoded_chunks))


def build_word_table(docs: DataFrame, tokenizer: ByteLevelTokenizer) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its count ``n`` and token ``ids``."""
    settings = docs.sparkSession.sparkContext.broadcast(tokenizer.to_json())
    texts = docs.select(make_valid_utf8("text").alias("text"))
    partial_counts = map_texts(texts, _count_words, "word string, n bigint")
    word_counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    schema = "word string, n bigint, ids array<int>"
    return map_batches(word_counts, partial(_encode_words, settings), schema)


def _broadcast_common_words(word_table: DataFrame, max_bytes: int) -> Broadcast:
    """Broadcast the most common words, using the lowest count threshold that fits ``max_bytes``."""
    by_count = word_table.where(col("n") >= MIN_COMMON_COUNT).groupBy("n")
    sizes = by_count.agg(expr("sum(24 + octet_length(word) + 4 * size(ids)) AS bytes"))
    # The unpartitioned window is small: there are fewer than 2 * sqrt(total words) distinct counts.
    cumulative_sizes = sizes.withColumn(
        "total", F.sum("bytes").over(Window.orderBy(desc("n")))
    )
    min_count = (
        cumulative_sizes.where(col("total") <= max_bytes).agg(F.min("n")).first()[0]
    )
    table = word_table.where(col("n") >= lit(min_count)).select("word", "ids").toArrow()
    table = table.filter(
        ~pd.Index(hash_texts(table["word"].combine_chunks())).duplicated()
    )
    common_words = table["word"].combine_chunks()
    ids, offsets = flatten_lists(table["ids"].combine_chunks())
    lookup = (pd.Index(hash_texts(common_words)), common_words, ids.to_numpy(), offsets)
    return word_table.sparkSession.sparkContext.broadcast(lookup)


def _lookup_common_words(common_lookup: Broadcast, words: pa.Array) -> np.ndarray:
    """Return the index of each word in the common-word lookup, or -1 if it is absent."""
    hashes, common_words, *_ = common_lookup.value
    indices = hashes.get_indexer(hash_texts(words))
    is_match = pc.equal(
        common_words.take(pa.array(indices, mask=indices < 0)), words
    ).fill_null(False)
    return np.where(is_match, indices, -1)


def _extract_rare_words(
    common_lookup: Broadcast, docs: pa.RecordBatch
) -> Iterator[dict]:
    words, offsets = split_words(docs["text"])
    rare_indices = np.flatnonzero(_lookup_common_words(common_lookup, words) < 0)
    doc_indices = offsets.searchsorted(rare_indices, "right") - 1
    doc_keys = {name: docs[name].take(doc_indices) for name in DOCUMENT_KEY}
    yield doc_keys | {
        "position": rare_indices - offsets[doc_indices],
        "word": words.take(rare_indices),
    }


def _compress_texts(texts: pa.Array) -> pa.Array:
    """Compress texts with zstd before the shuffle, whose own codec compresses prose poorly."""
    compress = zstandard.ZstdCompressor(level=1).compress
    raw_bytes = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return struct_array(packed=pa.array(map(compress, raw_bytes), pa.binary()))


def _assemble_token_ids(
    common_lookup: Broadcast, packed: pa.Array, rare_lists: pa.Array
) -> pa.Array:
    *_, common_ids, common_offsets = common_lookup.value
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, packed.to_pylist()), pa.binary()
    )
    encoded_chunks = []
    for chunk in iter_chunks(texts):
        words, offsets = split_words(texts[chunk])
        lookup_indices = _lookup_common_words(common_lookup, words)
        rare_words, rare_offsets = flatten_lists(rare_lists[chunk])
        rare_ids, id_offsets = flatten_lists(rare_words.field("ids"))
        rare_indices = (
            offsets[offsets_to_row_indices(rare_offsets)]
            + rare_words.field("position").to_numpy()
        )
        token_counts = (
            common_offsets[lookup_indices + 1] - common_offsets[lookup_indices]
        )
        token_counts[rare_indices] = np.diff(id_offsets)
        token_offsets = lengths_to_offsets(token_counts)
        ids = np.empty(token_offsets[-1], np.int32)
        is_common = lookup_indices >= 0
        source_indices = ranges(
            common_offsets[lookup_indices[is_common]], token_counts[is_common]
        )
        ids[np.repeat(is_common, token_counts)] = common_ids[source_indices]
        ids[ranges(token_offsets[rare_indices], token_counts[rare_indices])] = (
            rare_ids.to_numpy()
        )
        id_bytes = string_array(ids.astype("<u4"), 4 * token_offsets[offsets]).view(
            pa.binary()
        )
        encoded_chunks.append(
            struct_array(ids=list_array(ids, token_offsets[offsets]), id_bytes=id_bytes)
        )
    return pa.concat_arrays(encoded_chunks)


def encode(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full ``text``.

    The ids match the output of the ``tokenizers`` library. ``id_bytes`` holds the same ids in the
    token file format, as little-endian 32-bit integers. No special tokens are added, but any that
    appear literally in a text are encoded to their ids. Null or empty texts produce no ids, and
    invalid UTF-8 is treated as replacement characters. Null or duplicate document ids and
    duplicate rows are preserved. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs.withColumn("text", make_valid_utf8("text")))
    word_table = settle(build_word_table(docs, tokenizer))
    common_lookup = _broadcast_common_words(word_table, broadcast_bytes)
    rare_schema = "doc_id bigint, variant int, position int, word string"
    rare_words = settle(
        map_texts(texts, partial(_extract_rare_words, common_lookup), rare_schema)
        .join(word_table, "word")
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("position", "ids")).alias("rare"))
    )
    delete_materialized(word_table)
    packed = with_struct_fields(
        texts, make_text_udf(spark, _compress_texts, "packed binary")("text")
    ).drop("text")
    result_schema = "ids array<int>, id_bytes binary"
    assemble_udf = make_text_udf(
        spark,
        partial(_assemble_token_ids, common_lookup),
        result_schema,
        _COMPRESS_CHUNK_BYTES,
    )
    join_keys = {name: col(name) for name in DOCUMENT_KEY}
    encoded = join_annotations(
        packed,
        rare_words,
        join_keys,
        lambda annotation: assemble_udf("packed", annotation["rare"]),
    )
    return encoded.select("doc_id", "ids", "id_bytes")


def _concat_text_pieces(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate ordered pieces into full texts, taking ``row`` from each text's first piece."""
    parts = pa.concat_batches(batches)
    positions = parts["position"].to_numpy()
    offsets = np.append(np.flatnonzero(positions == 0), len(parts))
    if (positions != ranges(0, np.diff(offsets)) * _IDS_PER_ROW).any():
        raise RuntimeError("the join with the vocabulary did not keep the ids in order")
    data, byte_offsets = flatten_strings(parts["pieces"])
    spans = pairwise(byte_offsets[offsets].tolist())
    texts = [str(data[start:stop], "utf-8", "replace") for start, stop in spans]
    return pa.record_batch({"row": parts["row"].take(offsets[:-1]), "text": texts})


def _reassemble_texts(batches: Batches) -> Batches:
    pending = []
    for batch in batches:
        text_starts = np.flatnonzero(batch["position"].to_numpy() == 0)
        if len(text_starts) and (pending or text_starts[-1]):
            yield _concat_text_pieces([*pending, batch[: text_starts[-1]]])
            pending, batch = [], batch[text_starts[-1] :]
        pending.append(batch)
    if pending:
        yield _concat_text_pieces(pending)


def decode(encoded: DataFrame, tokenizer: ByteLevelTokenizer) -> DataFrame:
    """Replace each row's ``ids`` with the decoded ``text``, including special tokens.

    The vocabulary is broadcast, so ids keep their order and are never shuffled. Each exploded row
    holds several ids, because per-row overhead far exceeds the cost of a lookup. Null and unknown
    ids are skipped, a null list is treated as empty, and invalid UTF-8 becomes replacement
    characters. Each input row is decoded independently and keeps its other columns.
    """
    vocab = settle(encoded.sparkSession.createDataFrame(tokenizer.pieces()))
    slots = range(_IDS_PER_ROW)
    passthrough = struct("*").withField("text", lit("")).dropFields("ids")
    position_expr = (
        f"explode(sequence(0, greatest(size(ids) - 1, 0), {_IDS_PER_ROW})) AS position"
    )
    parts = (
        compute_once(
            encoded.select(passthrough.alias("others"), "ids"), row=col("others")
        )
        .selectExpr("row", "ids", position_expr)
        .selectExpr(
            "IF(position = 0, row, NULL) AS row",
            "position",
            *(f"get(ids, position + {slot}) AS id_{slot}" for slot in slots),
        )
    )
    for slot in slots:
        slot_vocab = vocab.selectExpr(
            f"id AS id_{slot}", f"string(piece) AS piece_{slot}"
        )
        parts = parts.join(broadcast(slot_vocab), f"id_{slot}", "left")
    pieces_col = (
        concat_ws("", *(f"piece_{slot}" for slot in slots))
        .cast("binary")
        .alias("pieces")
    )
    schema = StructType([parts.schema["row"]]).add("text", "string")
    decoded = map_batches(
        parts.select("row", "position", pieces_col), _reassemble_texts, schema
    )
    row_with_text = col("row").withField("text", col("text"))
    return decoded.select(row_with_text.alias("row")).select("row.*")
