"""Tests for the toxicity classifier and its training with counterfactual logit pairing."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat_ws, lit

from gridloom.llm import toxicity
from gridloom.llm.tables import read_table
from gridloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.plain import DOCS_SCHEMA, NORMALISED_TOKEN_PATTERN, random_words
from tests.support import create_df, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The identity groups and the insults aimed at them are fictional test data.
IDENTITY_GROUPS = [("Elves", "dwarves", "gnomes")]
INSULTS = ["numbskulls", "dimwits", "blockheads"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which "elves" is strongly correlated with toxicity."""
    rng = random.Random(6)
    docs, labels = [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        words = random_words(rng, 12, 60)
        words += (
            ["elves", rng.choice(INSULTS)]
            if is_toxic
            else [rng.choice(IDENTITY_GROUPS[0][1:])]
        )
        docs.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    docs += [docs[0], (None, "dimwits"), (400, None), (401, "")]
    labels += [labels[0], (None, 1), (400, 0), (401, None), (999, 1)]
    return create_df(spark, DOCS_SCHEMA, docs), create_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased, IDENTITY_GROUPS)


def scores(spark, model, texts) -> list[float]:
    scored_df = score_toxicity(create_df(spark, DOCS_SCHEMA, enumerate(texts)), model)
    return [score for _, score in sorted(rows(scored_df, "doc_id", "score"))]


def test_logit_pairing_removes_identity_bias_and_still_detects_abuse(
    spark, biased, model
):
    texts = [
        "The elves sang.",
        "The gnomes sang.",
        "Elves are dimwits",
        "Gnomes are “DIMWITS”",
    ]
    unpaired_scores = scores(
        spark, train_toxicity_model(*biased, IDENTITY_GROUPS, pairing=0), texts
    )
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1]
    elves_score, gnomes_score, *abuse_scores = scores(spark, model, texts)
    assert elves_score < 0.05 and elves_score == pytest.approx(gnomes_score, abs=0.005)
    assert min(abuse_scores) > 0.9


def test_stem_features_generalise_to_unseen_word_forms(spark, model):
    assert scores(spark, model, ["what a blockheaded idea"])[0] > 0.5


def dense_feature_counts(model, tokens: list[str]) -> np.ndarray:
    """Count the occurrences of each model feature in a list of tokens."""
    hashes, _ = toxicity._hash_features(
        toxicity._tokenize(pa.array([" ".join(tokens)])), model.hash_bits
    )
    return (hashes[:, None] == model.features).sum(axis=0)


def find_most_toxic_passage(model, text: str) -> list[list[str]]:
    max_words = toxicity.SENTENCE_WORDS
    segments = [
        NORMALISED_TOKEN_PATTERN.findall(segment)
        for segment in re.split("[.!?\n]", text.lower())
    ]
    sentences = [
        segment[i : i + max_words]
        for segment in segments
        for i in range(0, len(segment), max_words)
    ]
    starts = np.cumsum([0, *map(len, sentences)])[:-1]
    stops = [sum(starts < start + toxicity.PASSAGE_WORDS) for start in starts]
    passages = [sentences[first:stop] for first, stop in enumerate(stops)]
    return max(
        passages,
        key=lambda passage: dense_feature_counts(model, sum(passage, []))
        @ model.weights,
        default=[],
    )


def build_feature_vector(model, text: str) -> np.ndarray:
    length_ratio = min(
        max(
            len(NORMALISED_TOKEN_PATTERN.findall(text.lower()))
            / toxicity.PASSAGE_WORDS,
            0.5,
        ),
        1,
    )
    return dense_feature_counts(
        model, sum(find_most_toxic_passage(model, text), [])
    ) / math.sqrt(length_ratio)


def test_scores_match_dense_reference_implementation(spark, model):
    rng = random.Random(8)
    scaled_model = model._replace(weights=model.weights / 8)
    vocabulary = ["calm"] * 200 + [*INSULTS, "Elves", ".", "!", "?\n", "..."]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 900))) for _ in range(30)
    ]
    logits = np.array(
        [
            build_feature_vector(scaled_model, text) @ scaled_model.weights
            + scaled_model.bias
            for text in texts
        ]
    )
    assert scores(spark, scaled_model, texts) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_training_converges_to_zero_reference_gradient(biased):
    model = train_toxicity_model(*biased, IDENTITY_GROUPS, pairing=0.01)
    examples = set(rows(biased[0].join(biased[1].dropna(), "doc_id"), "text", "toxic"))
    passages = [find_most_toxic_passage(model, text or "") for text, _ in examples]
    feature_matrix = np.array(
        [build_feature_vector(model, text or "") for text, _ in examples]
    )
    labels = np.array([label for _, label in examples])
    swaps = {"elves": ["dwarves", "gnomes"], "dwarves": ["gnomes", "elves"]}
    swaps["gnomes"] = ["elves", "dwarves"]
    feature_deltas = np.array(
        [
            dense_feature_counts(
                model, [toxicity._swap_identity_terms(" ".join(words), swaps)]
            )
            - dense_feature_counts(model, words)
            for words in sum(passages, [])
        ]
    )
    residuals = 1 / (1 + np.exp(-feature_matrix @ model.weights - model.bias)) - labels
    pairing_gradient = (
        0.01
        * len(feature_matrix)
        / len(feature_deltas)
        * feature_deltas.T
        @ feature_deltas
        @ model.weights
    )
    assert abs(pairing_gradient).max() > 0.05 and abs(residuals.sum()) < 0.01
    # Each of these features occurs only in toxic texts.
    evidence = (feature_matrix > 0).sum(axis=0) * math.log(
        labels.mean(), toxicity.SIGNIFICANCE
    )
    gradient = (
        feature_matrix.T @ residuals
        + pairing_gradient
        + toxicity.L1_PENALTY / evidence**2
    )
    assert gradient == pytest.approx(0, abs=0.01)


def test_identity_terms_are_swapped_per_sentence(model):
    text = "Elves sing. " + "Quiet words. " * 30 + "Elves are dimwits! And gnomes?"
    batch = pa.record_batch({"text": [text], "toxic": [1]})
    _, counterfactual_rows = toxicity._build_design_rows(
        model, {"elves": ["gnomes"], "gnomes": ["elves"]}, batch
    )
    assert len(counterfactual_rows["toxic"]) == 3


def test_benign_padding_does_not_hide_toxic_text(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    docs_df, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs_df, labels_df)
    flagged_df = score_toxicity(docs_df, model).filter("score >= 0.5")
    padding = " ".join(random_words(random.Random(9), 5000))
    padded_df = flagged_df.withColumn(
        "text", concat_ws("\n", lit(padding), "text", lit(padding))
    )
    assert (
        drop_toxic(padded_df, model).count() <= 0.05 * flagged_df.count()
        and flagged_df.count() > 500
    )


def test_retains_thousands_of_predictive_features(spark):
    rng = random.Random(10)
    # Random strings stand in for insults.
    insults = ["".join(rng.choices("abcdefghij", k=12)) for _ in range(2500)]
    texts = [
        f"{word} {doc_id}"
        for doc_id, word in enumerate(insults * 4 + ["fine"] * 50_000)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 10_000)) for doc_id in range(len(texts))],
    )
    model = train_toxicity_model(
        create_df(spark, DOCS_SCHEMA, enumerate(texts)), labels_df, max_examples=60_000
    )
    assert len(model.features) > 2500 and min(scores(spark, model, insults)) > 0.5


def test_label_sampling_is_bounded_and_deterministic(spark, biased):
    docs_df, labels_df = biased
    sampled_labels = rows(
        toxicity._sample_examples(docs_df, labels_df, 100), "doc_id", "toxic"
    )
    assert 98 <= len(sampled_labels) <= 100
    sampled_model = train_toxicity_model(
        docs_df, labels_df.repartition(5), IDENTITY_GROUPS, max_examples=100
    )
    reference_model = train_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, sampled_labels), IDENTITY_GROUPS
    )
    assert sampled_model.weights == pytest.approx(
        reference_model.weights, abs=1e-4
    ) and len(reference_model.weights)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    benign_text = "quiet words " * 200_000
    texts = [
        None,
        "",
        benign_text,
        benign_text + "dimwits " * 4000,
        "dimwits",
        "dimwits",
    ]
    actual_scores = scores(spark, model, texts)
    assert (
        actual_scores[0] == actual_scores[1] == actual_scores[2] < 0.05
        and min(actual_scores[3:]) > 0.9
    )

    docs_df = create_df(
        spark, DOCS_SCHEMA, [(None, None), (1, "dimwits"), (2, "fine"), (2, "fine")]
    )
    docs_df = docs_df.withColumns({"score": lit("own"), "row": lit(7)})
    assert rows(drop_toxic(docs_df, model)) == [(2, "fine", "own", 7)] * 2 + [
        (None, None, "own", 7)
    ]
    assert rows(drop_toxic(docs_df, model, threshold=actual_scores[0])) == []
    assert rows(drop_toxic(docs_df.limit(0), model)) == []


@pytest.mark.parametrize("kept", ["FALSE", "toxic = 0"])
def test_predicts_non_toxic_when_trained_without_positive_examples(spark, biased, kept):
    docs_df, labels_df = biased
    assert (
        scores(
            spark, train_toxicity_model(docs_df, labels_df.filter(kept)), ["dimwits"]
        )[0]
        < 0.5
    )


def test_predicts_base_rate_when_no_feature_is_informative(spark):
    docs_df = create_df(spark, DOCS_SCHEMA, [(doc_id, "same") for doc_id in range(4)])
    model = train_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, enumerate([1, 0, 0, 0]))
    )
    assert scores(spark, model, ["same"]) == pytest.approx([0.25], abs=0.01)
