"""A toxicity classifier trained to be invariant to the identity groups a text mentions.

A sentence's score is the sum of its word and stem weights, and a passage's score is the sum of its
sentence scores. A text takes the score of its most toxic passage, so surrounding benign text does
not dilute it. Labels apply to whole texts, so training alternates between selecting each labelled
text's most toxic passage on the executors and fitting a logistic regression to those passages.

Identity terms in the selected sentences are swapped for other terms from the same group, and the
change in sentence score is penalised. This is counterfactual logit pairing, from Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness" (AIES 2019). It keeps mentions
of a frequently targeted group from becoming a toxicity signal.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, struct, xxhash64

from gridloom.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    struct_array,
)
from gridloom.llm.frames import map_texts, settle, make_text_udf, with_struct_fields
from gridloom.llm.words import NORMALISED, TokenizedTexts, hash_bytes
from gridloom.workspace import delete_materialized

# Neutral English identity terms. Terms within a tuple are interchangeable.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "cisgender", "nonbinary", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys", "gays", "lesbians"),
    (
        "muslim",
        "christian",
        "jewish",
        "jew",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "mexican",
        "american",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "turkish",
        "russian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

MAX_EXAMPLES = 30_000
HASH_BITS = 24
SIGNIFICANCE = 1e-3
PAIRING_PENALTY = 10.0
# L1 penalty at the significance threshold. It decays with the square of a feature's test statistic.
L1_PENALTY = 1.0
THRESHOLD = 0.5

# Maximum sentence length. Longer runs of words without a terminator are split.
SENTENCE_WORDS = 50
# A passage is a sentence plus all later sentences that begin within this many words of its start.
PASSAGE_WORDS = 200

_ENDS_SENTENCE = bytes(code in b".!?\n" for code in range(256))
_STEM_LENGTHS = range(4, 8)
_TRAINING_ROUNDS = 2
_GRADIENT_STEPS = 600
# Weights are quantised to multiples of this so that sums are exact regardless of batching.
_WEIGHT_UNIT = 2.0**-20

IdentitySwaps = dict[str, Sequence[str]]


class ToxicityModel(NamedTuple):
    """A logistic regression model: hashed word and stem features, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    hash_bits: int = HASH_BITS


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return TokenizedTexts(normalised, NORMALISED)


def _hash_features(
    words: TokenizedTexts, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and the word index for each hash."""
    lengths = words.stops - words.starts
    hashes = [~words.hashes()]
    word_indices = [np.arange(len(words))]
    for stem_length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths >= stem_length))
        starts = words.starts[word_indices[-1]]
        hashes.append(hash_bytes(words.data, starts, np.full(len(starts), stem_length)))
    return (np.concatenate(hashes) >> 64 - hash_bits).view(np.int64), np.concatenate(
        word_indices
    )


def _find_feature_occurrences(
    words: TokenizedTexts, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature index of each occurrence of a model feature."""
    hashes, word_indices = _hash_features(words, model.hash_bits)
    feature_indices = pd.Index(model.features).get_indexer(hashes)
    return word_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]


def _get_sentence_offsets(words: TokenizedTexts) -> np.ndarray:
    """Return the word offsets of the sentence boundaries."""
    terminators = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(_ENDS_SENTENCE), bool)
    )
    bounds = np.union1d(words.starts.searchsorted(terminators), words.offsets)
    return np.append(
        np.flatnonzero(ranges(0, np.diff(bounds)) % SENTENCE_WORDS == 0), len(words)
    )


class _MostToxicPassages:
    """The most toxic passage of each text, as ``scores`` and a sentence range ``[first, stop)``.

    Ties go to the earliest passage, and a text with no words gets an empty one. Texts shorter than
    a passage have fewer words to score, so their weights are scaled up by ``emphasis`` (up to 41%).
    """

    def __init__(self, texts: pa.Array, model: ToxicityModel):
        self.words = _tokenize(texts)
        self.bounds = _get_sentence_offsets(self.words)
        word_indices, feature_indices = _find_feature_occurrences(self.words, model)
        next_sentence = self.bounds.searchsorted(word_indices, "right")
        prefix_sums = np.bincount(
            next_sentence, model.weights[feature_indices], len(self.bounds)
        ).cumsum()
        text_indices = self.words.offsets.searchsorted(self.bounds[:-1], "right") - 1
        word_limits = np.minimum(
            self.bounds[:-1] + PASSAGE_WORDS, self.words.offsets[text_indices + 1]
        )
        stops = self.bounds.searchsorted(word_limits)
        scores = prefix_sums[stops] - prefix_sums[:-1]
        most_toxic = np.lexsort([-scores, text_indices])[run_offsets(text_indices)[:-1]]
        self.scores, (self.first, self.stop) = np.zeros(len(texts)), np.zeros(
            (2, len(texts)), int
        )
        self.emphasis = np.clip(self.words.counts / PASSAGE_WORDS, 0.5, 1) ** -0.5
        self.scores[text_indices[most_toxic]] = (
            scores[most_toxic] * self.emphasis[text_indices[most_toxic]]
        )
        self.first[text_indices[most_toxic]], self.stop[text_indices[most_toxic]] = (
            most_toxic,
            stops[most_toxic],
        )

    def sentences(self) -> tuple[pa.Array, np.ndarray]:
        """Return the passages' sentences as space-separated words, with per-text offsets."""
        all_sentences = pc.binary_join(
            list_array(self.words.strings(), self.bounds), " "
        )
        counts = self.stop - self.first
        return all_sentences.take(ranges(self.first, counts)), lengths_to_offsets(
            counts
        )


def _count_by_label(hash_bits: int, examples: pa.RecordBatch) -> Iterator[dict]:
    words = _tokenize(examples["text"])
    hashes, word_indices = _hash_features(words, hash_bits)
    codes, unique_hashes = pd.factorize(hashes)
    feature_text_pairs = pd.unique(
        codes * len(examples) + offsets_to_row_indices(words.offsets)[word_indices]
    )
    codes, text_indices = np.divmod(feature_text_pairs, len(examples))
    n_toxic = np.bincount(codes, examples["toxic"].to_numpy()[text_indices])
    yield {
        "feature": unique_hashes,
        "n": np.bincount(codes),
        "n_toxic": n_toxic.astype(np.int64),
    }


def _select_significant_features(
    examples: DataFrame, toxic_rate: float, hash_bits: int, significance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select statistically significant features that are at least twice as likely in toxic texts.

    Significance is tested with the Chernoff bound. Returns the features and their test statistics
    (the negative log of the bound).
    """
    statistic_sql = f"""n_toxic * ln(n_toxic / n / {toxic_rate}D)
                   + coalesce((n - n_toxic) * ln((1 - n_toxic / n) / {1 - toxic_rate}D), 0)"""
    schema = "feature bigint, n bigint, n_toxic bigint"
    selected = (
        map_texts(examples, partial(_count_by_label, hash_bits), schema)
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where(col("n_toxic") * (1 + toxic_rate) >= col("n") * 2 * toxic_rate)
        .selectExpr("feature", f"{statistic_sql} AS surprise")
        .where(col("surprise") >= -math.log(significance))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["surprise"].to_numpy()


def _swap_identity_terms(sentence: str, swaps: IdentitySwaps) -> str:
    """Replace the identity terms in a sentence, choosing replacements by the sentence's hash."""
    sentence_hash = zlib.crc32(sentence.encode())
    words = sentence.split(" ")
    return " ".join(
        swaps[w][sentence_hash % len(swaps[w])] if w in swaps else w for w in words
    )


def _build_sparse_rows(
    n_rows: int,
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
) -> dict:
    entry_keys, codes = np.unique(
        row_indices << 32 | feature_indices, return_inverse=True
    )
    offsets = entry_keys.searchsorted(np.arange(n_rows + 1) << 32)
    return {
        "slots": list_array(entry_keys & 0xFFFFFFFF, offsets),
        "values": list_array(np.bincount(codes, values), offsets),
    }


def _get_matrix_entries(
    texts: pa.Array, model: ToxicityModel, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, feature index and per-text value of each feature occurrence."""
    words = TokenizedTexts(texts, NORMALISED)
    word_indices, feature_indices = _find_feature_occurrences(words, model)
    text_indices = offsets_to_row_indices(words.offsets)[word_indices]
    return text_indices, feature_indices, values[text_indices]


def _build_design_rows(
    model: ToxicityModel, swaps: IdentitySwaps, examples: pa.RecordBatch
) -> Iterator[dict]:
    """Yield a labelled row per most toxic passage and an unlabelled row per counterfactual pair."""
    passages = _MostToxicPassages(examples["text"], model)
    sentences, offsets = passages.sentences()
    entries = _get_matrix_entries(
        pc.binary_join(list_array(sentences, offsets), " "), model, passages.emphasis
    )
    yield {"toxic": examples["toxic"]} | _build_sparse_rows(len(examples), *entries)
    words = TokenizedTexts(sentences, NORMALISED)
    is_identity_term = pc.is_in(words.strings(), pa.array(list(swaps), pa.string()))
    originals = sentences.take(
        np.unique(offsets_to_row_indices(words.offsets)[np.asarray(is_identity_term)])
    )
    swapped = pa.array(
        (_swap_identity_terms(sentence, swaps) for sentence in originals.to_pylist()),
        pa.string(),
    )
    ones = np.ones(len(originals))
    diff_entries = map(
        np.concatenate,
        zip(
            _get_matrix_entries(swapped, model, ones),
            _get_matrix_entries(originals, model, -ones),
        ),
    )
    yield {"toxic": pa.nulls(len(originals))} | _build_sparse_rows(
        len(originals), *diff_entries
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit(
    design: pa.Table,
    initial_model: ToxicityModel,
    pairing: float,
    l1_penalties: np.ndarray,
) -> ToxicityModel:
    """Minimise log loss, pairing penalty and L1 norm by accelerated projected gradient descent.

    Weights are constrained to be non-negative so that benign words cannot offset toxic ones.
    """
    flat_indices, offsets = flatten_lists(design["slots"].combine_chunks())
    feature_indices = flat_indices.to_numpy()
    row_indices = offsets_to_row_indices(offsets)
    values = design["values"].combine_chunks().flatten().to_numpy()
    labels = design["toxic"].fill_null(0).to_numpy()
    is_labelled = design["toxic"].is_valid().to_numpy()
    pair_weight = pairing * is_labelled.sum() / max((~is_labelled).sum(), 1)

    def matvec(entries: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_indices, entries * vector[feature_indices], len(labels))
            + is_labelled * vector[-1]
        )

    def transpose_matvec(entries: np.ndarray, vector: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            feature_indices, entries * vector[row_indices], len(initial_model.features)
        )
        return np.append(sums, vector[is_labelled].sum())

    params = lookahead = np.append(
        np.zeros(len(initial_model.features)), initial_model.bias
    )
    curvature = np.where(is_labelled, 0.25, pair_weight) * matvec(
        abs(values), np.ones_like(params)
    )
    step_sizes = 1 / np.maximum(transpose_matvec(abs(values), curvature), 0.25)
    for step in range(_GRADIENT_STEPS):
        logits = matvec(values, lookahead)
        errors = np.where(is_labelled, _sigmoid(logits) - labels, pair_weight * logits)
        next_params = lookahead - step_sizes * transpose_matvec(values, errors)
        next_params[:-1] = np.maximum(
            next_params[:-1] - step_sizes[:-1] * l1_penalties, 0
        )
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    weights = np.round(params[:-1] / _WEIGHT_UNIT) * _WEIGHT_UNIT
    return initial_model._replace(weights=weights, bias=float(params[-1]))


def _sample_examples(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    sampled_labels = (
        labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(make_valid_utf8(F.min("text")).alias("text"))
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = PAIRING_PENALTY,
    max_examples: int = MAX_EXAMPLES,
    significance: float = SIGNIFICANCE,
    hash_bits: int = HASH_BITS,
) -> ToxicityModel:
    """Train the classifier on the full texts of a deterministic sample of ``max_examples`` labels.

    ``labels`` has columns ``doc_id`` and ``toxic``. ``identity_terms`` holds groups of single words,
    and ``pairing`` weights the mean squared change in sentence score under swaps relative to the
    mean log loss. Every feature that indicates toxicity at the ``significance`` level is used.
    Memory is still bounded: features are hashed to ``hash_bits`` bits, and the fit holds only one
    passage per example, regardless of text length.

    Label rows containing a null are ignored. Duplicate ids are deduplicated, keeping the minimum
    text, and count as toxic if any of their labels is. Unless both classes are present, all texts
    get the same score, which is below 0.5 except when there are only toxic examples.
    """
    swaps = {
        term.lower(): [other.lower() for other in (*group[index + 1 :], *group[:index])]
        for group in identity_terms
        for index, term in enumerate(group)
        if len(group) > 1
    }
    examples = settle(_sample_examples(docs, labels, max_examples))
    n_examples, n_toxic = examples.selectExpr("count(*)", "count_if(toxic = 1)").first()
    prior_logit = float(np.log((n_toxic + 0.5) / (n_examples - n_toxic + 1)))
    model = ToxicityModel(np.empty(0, np.int64), np.empty(0), prior_logit, hash_bits)
    if 0 < n_toxic < n_examples:
        features, statistics = _select_significant_features(
            examples, n_toxic / n_examples, hash_bits, significance
        )
        model = model._replace(features=features, weights=np.round(statistics))
        l1_penalties = L1_PENALTY * (math.log(significance) / statistics) ** 2
        schema = "toxic int, slots array<int>, values array<float>"
        for _ in range(_TRAINING_ROUNDS):
            design = map_texts(
                examples, partial(_build_design_rows, model, swaps), schema
            ).toArrow()
            model = _fit(design, model, pairing, l1_penalties)
    delete_materialized(examples)
    is_active = model.weights > 0
    return model._replace(
        features=model.features[is_active], weights=model.weights[is_active]
    )


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    return struct_array(
        score=_sigmoid(_MostToxicPassages(texts, model).scores + model.bias)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that the full ``text`` is toxic.

    The score depends only on the row's text, so duplicate rows score the same. Once a text is at
    least one passage long, adding sentences never lowers its score. Null or empty text gets the
    model's minimum score.
    """
    score_udf = make_text_udf(docs.sparkSession, partial(_score, model), "score double")
    return with_struct_fields(docs, score_udf(make_valid_utf8("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score strictly below ``threshold``, preserving the input columns."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(col("score") < threshold).select("row.*")
