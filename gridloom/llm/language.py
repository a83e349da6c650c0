"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts, with each task processing one language at a time.
The log-probability matrix is broadcast, and texts are scored in batches by a sparse matrix product.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8

from gridloom.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    iter_chunks,
    row_sums,
    run_offsets,
    struct_array,
)
from gridloom.llm.frames import (
    limit_arrow_batch_size,
    make_text_udf,
    with_struct_fields,
)
from gridloom.llm.words import WordRule, TokenizedTexts
from gridloom.workers import Batches, map_batches

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
HASH_BITS = 18
SMOOTHING = 0.1

# The matrix is broadcast, so training raises an error if it would exceed this many cells.
MAX_MATRIX_CELLS = 1 << 26

# A text's n-grams are highly correlated, so scoring caps their effective count at this value.
INDEPENDENT_NGRAMS = 6

# Ignore ASCII digits and punctuation, which reflect the page type more than the language.
_WORD_RULE = WordRule(
    bytes(code for code in range(128) if not chr(code).isalpha()), lower=False
)
_BLOCK_CHARACTERS = 1 << 17
_HASH_MULTIPLIER = 0x9E3779B1


class LanguageModel(NamedTuple):
    """Log priors and n-gram bucket log-probabilities, with one row per language.

    The last column is all zeros and is used for n-grams that extend past the end of their text.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _iter_ngram_blocks(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sparse text-by-bucket matrices, as (indices, offsets), that sum to the n-gram counts."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(TokenizedTexts(texts, _WORD_RULE).spaced()), " ", ""
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    characters = flatten_strings(padded)[0].tobytes().decode() + " " * MAX_NGRAM_LENGTH
    code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
    for start in range(0, offsets[-1], _BLOCK_CHARACTERS):
        size = min(_BLOCK_CHARACTERS, offsets[-1] - start)
        hashes = np.ones(size, np.uint32)
        for char_offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes + code_points[start + char_offset :][:size]
            ) * _HASH_MULTIPLIER
            buckets = (hashes >> 33 - n_buckets.bit_length()).astype(np.intp)
            overrun_indices = np.subtract.outer(
                offsets[1:] - start, np.arange(1, char_offset + 1)
            )
            buckets[
                overrun_indices[(overrun_indices >= 0) & (overrun_indices < size)]
            ] = n_buckets
            yield buckets, np.clip(offsets - start, 0, size)


def _iter_language_runs(batches: Batches) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        boundaries = run_offsets(batch["lang"].dictionary_encode().indices.to_numpy())
        for start, stop in pairwise(boundaries.tolist()):
            texts = batch["text"][start:stop]
            yield from (
                (batch["lang"][start].as_py(), texts[rows])
                for rows in iter_chunks(texts)
            )


def _count_ngrams(languages: list[str], n_buckets: int, batches: Batches) -> Batches:
    for language, runs in groupby(_iter_language_runs(batches), itemgetter(0)):
        counts = np.zeros(n_buckets + 1, np.int64)
        for _, texts in runs:
            for buckets, _ in _iter_ngram_blocks(texts, n_buckets):
                np.add.at(counts, buckets, 1)
        nonzero_buckets = np.flatnonzero(counts[:-1])
        cells = (languages.index(language) * len(counts) + nonzero_buckets).astype(
            np.int32
        )
        yield pa.record_batch({"cell": cells, "n": counts[nonzero_buckets]})


def train_language_model(
    labelled: DataFrame, hash_bits: int = HASH_BITS
) -> LanguageModel:
    """Train a model on the full ``text`` and ``lang`` of every row where both are non-null.

    Each language gets ``2 ** hash_bits`` buckets, regardless of the number of languages. Duplicate
    rows are each counted. If there are no valid rows, the model has no languages.
    """
    examples = labelled.select(make_valid_utf8("text").alias("text"), "lang").dropna()
    n_buckets = 1 << hash_bits
    max_languages = MAX_MATRIX_CELLS >> hash_bits
    text_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer than {hash_bits} hash_bits"
        )
    languages = list(text_counts)
    limit_arrow_batch_size(labelled.sparkSession)
    count_fn = partial(_count_ngrams, languages, n_buckets)
    totals = (
        map_batches(
            examples.sortWithinPartitions("lang"), count_fn, "cell int, n bigint"
        )
        .groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    matrix = np.zeros((len(languages), n_buckets + 1), np.float32)
    matrix.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    # N-grams never seen in training keep a zero weight, so they do not favor any language.
    seen_buckets = np.flatnonzero(matrix.any(axis=0))
    for row in matrix:
        smoothed = row[seen_buckets].astype(np.float64) + SMOOTHING
        row[seen_buckets] = np.log(smoothed / smoothed.sum())
    priors = np.array(list(text_counts.values())) / max(sum(text_counts.values()), 1)
    return LanguageModel(languages, np.log(priors), matrix)


def _predict(model: Broadcast, texts: pa.Array) -> pa.Array:
    languages, log_priors, log_probabilities = model.value
    scores = np.repeat(log_priors[:, None], len(texts), axis=1)
    ngram_counts = np.zeros(len(texts))
    for buckets, offsets in _iter_ngram_blocks(texts, log_probabilities.shape[1] - 1):
        ngram_counts += np.diff(offsets)
        for language_scores, weights in zip(scores, log_probabilities):
            language_scores += row_sums(weights.take(buckets), offsets)
    ngram_counts -= sum(range(MAX_NGRAM_LENGTH))
    temperature = np.maximum(ngram_counts / INDEPENDENT_NGRAMS, 1)
    posterior = 1 / np.exp((scores - scores.max(axis=0)) / temperature).sum(axis=0)
    predictions = pa.array(languages).take(scores.argmax(axis=0))
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return struct_array(
        lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
        score=pc.if_else(has_letter, posterior, 0.0),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text, ``lang_pred``, and its posterior ``score``.

    The score is temperature-scaled by text length, so it measures how clearly the text is in one
    language: a long mixed-language text scores lower than a short monolingual one.

    Each prediction depends only on the row's text. Null texts and texts without letters get ``und``
    and 0, as do all texts if the model has no languages. Ties go to the language that sorts first.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    predict_udf = make_text_udf(
        spark, partial(_predict, broadcast_model), "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf(make_valid_utf8("text")))
