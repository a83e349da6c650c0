"""Tests for language identification."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from gridloom.llm.language import (
    INDEPENDENT_NGRAMS,
    SMOOTHING,
    identify_language,
    train_language_model,
)
from tests.support import create_df, rows

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("The weather is nice and the children are playing outside", "en"),
    ("Where is the nearest station?", "en"),
    ("Where is the nearest station?", "en"),
    ("Das Wetter ist schön und die Kinder spielen draußen", "de"),
    ("Погода хорошая, и дети играют на улице", "ru"),
    ("天气很好，孩子们在外面玩", "zh"),
    ("Nobody knows what this is", None),
    (None, "xx"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df(spark, LABELLED_SCHEMA, EXAMPLES).repartition(3)
    )


def char_ngrams(text: str) -> list[str]:
    words = re.findall(r"[^\x00-\x60\x7B-\x7F]+", text.lower())
    padded = f" {' '.join(words)} "
    return [
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - size + 1)
    ]


def reference_naive_bayes(text: str) -> tuple[str, float]:
    examples = [row for row in EXAMPLES if None not in row]
    vocabulary = {ngram for example, _ in examples for ngram in char_ngrams(example)}
    joint_probs = {}
    for lang, n_texts in Counter(lang for _, lang in examples).items():
        counts = Counter(
            ngram for row in examples if row[1] == lang for ngram in char_ngrams(row[0])
        )
        total = counts.total() + SMOOTHING * len(vocabulary)
        known_ngrams = [ngram for ngram in char_ngrams(text) if ngram in vocabulary]
        joint_probs[lang] = n_texts * math.prod(
            (counts[ngram] + SMOOTHING) / total for ngram in known_ngrams
        )
    best_lang = max(joint_probs, key=joint_probs.get)
    exponent = min(INDEPENDENT_NGRAMS / len(char_ngrams(text)), 1)
    return best_lang, joint_probs[best_lang] ** exponent / sum(
        prob**exponent for prob in joint_probs.values()
    )


def test_scores_match_naive_bayes_without_feature_hashing(spark, model):
    texts = ["ist", "is", "in", "SCHÖN", "ДЕТИ", "孩子", "e", "ωμέγα"]
    predictions = rows(
        identify_language(create_df(spark, "text string", zip(texts)), model)
    )
    assert len(predictions) == len(texts)
    for text, lang, score in predictions:
        assert reference_naive_bayes(text) == (lang, pytest.approx(score, rel=1e-3))


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    mostly_german = "the children " * 30_000 + "die Kinder spielen " * 90_000
    texts = [None, "", " 12 + 3 ?", mostly_german, "the station", "the station"]
    docs_df = create_df(spark, "doc_id int, text string", enumerate(texts))
    result_df = identify_language(
        docs_df.withColumns({"score": lit("x"), "fields": lit(1)}), model
    )
    station_score = pytest.approx(reference_naive_bayes("the station")[1], rel=1e-3)
    expected = (
        [("und", 0.0)] * 3
        + [("de", pytest.approx(0.95, abs=0.05))]
        + [("en", station_score)] * 2
    )
    actual = rows(result_df, "doc_id", "fields", "lang_pred", "score")
    assert actual == [(doc_id, 1, *row) for doc_id, row in enumerate(expected)]


def test_long_bilingual_text_scores_lower_than_short_monolingual_text(spark, model):
    texts = [
        "the children are playing die Kinder spielen draußen " * 500,
        "die Kinder spielen",
    ]
    docs_df = create_df(spark, "doc_id int, text string", enumerate(texts))
    (_, bilingual_score), (_, monolingual_score) = rows(
        identify_language(docs_df, model), "doc_id", "score"
    )
    assert bilingual_score < 0.9 and monolingual_score > 0.99


def test_hash_width_is_independent_of_language_count(spark, model):
    multilingual_df = create_df(
        spark, LABELLED_SCHEMA, [(chr(0x4E00 + n) * 3, f"l{n}") for n in range(200)]
    )
    default_model = train_language_model(multilingual_df)
    assert default_model.log_probabilities.shape == (
        200,
        model.log_probabilities.shape[1],
    )
    small_model = train_language_model(multilingual_df, hash_bits=12)
    assert (
        identify_language(multilingual_df, small_model)
        .filter("lang <> lang_pred")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="hash_bits"):
        train_language_model(multilingual_df, hash_bits=20)


def test_ties_resolve_to_alphabetically_first_language(spark):
    same_text_df = create_df(spark, LABELLED_SCHEMA, [("same", "b"), ("same", "a")])
    result_df = identify_language(same_text_df, train_language_model(same_text_df))
    assert rows(result_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_empty_inputs(spark, model):
    docs_df = create_df(spark, LABELLED_SCHEMA, EXAMPLES[:1])
    empty_model = train_language_model(docs_df.limit(0))
    assert rows(identify_language(docs_df, empty_model), "lang_pred", "score") == [
        ("und", 0.0)
    ]
    assert rows(identify_language(docs_df.limit(0), model)) == []
