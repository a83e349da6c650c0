"""Tests for substring deduplication, which removes spans that occur in an earlier document."""

import random

import pytest
from pyspark.sql.functions import lit

from gridloom.llm import substrings
from gridloom.llm.frames import select_keyed_texts
from gridloom.llm.substrings import remove_repeats, find_repeated_spans
from tests.llm.plain import (
    DOCS_SCHEMA,
    WHITESPACE_TOKEN_PATTERN,
    random_words,
    reference_remove_repeated_spans,
)
from tests.support import create_df, rows


def outcome(cleaned_df) -> list[tuple]:
    records = rows(cleaned_df, "doc_id", "n_words", "n_removed", "text")
    return sorted(
        (
            (*row, " ".join(WHITESPACE_TOKEN_PATTERN.findall(text or "")))
            for *row, text in records
        ),
        key=repr,
    )


@pytest.mark.usefixtures("as_if_large")
def test_removal_matches_reference_on_highly_branching_graph(spark, monkeypatch):
    monkeypatch.setattr(substrings, "HOT_MINIMIZERS", 2)
    monkeypatch.setattr(substrings, "HOT_FROM_STRETCHES", 2)
    rng = random.Random(4)
    texts = [" ".join(random_words(rng, rng.randint(0, 40), 3)) for _ in range(70)]
    texts += [None, "", "a " * 30, "a " * 9, "a " * 6, texts[0].upper()]
    texts += [
        texts[1].replace(" ", "\r\n\t"),
        texts[1].replace(" ", "\N{NO-BREAK SPACE}"),
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs += [*docs[:20], (None, texts[2]), (999, texts[3]), (999, texts[4])]
    cleaned_df = remove_repeats(
        create_df(spark, DOCS_SCHEMA, docs).repartition(3), window=7
    )
    assert outcome(cleaned_df) == sorted(
        reference_remove_repeated_spans(docs, 7), key=repr
    )


def test_long_repeat_is_reported_as_single_span_with_source(spark):
    rng = random.Random(5)
    source_words = random_words(rng, 300_000)
    texts = [
        source_words,
        ["see", *source_words[1000:290_000]],
        source_words[-50:],
        source_words[-49:],
    ]
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)],
    )
    assert rows(find_repeated_spans(docs_df)) == [
        (1, 1, 289_000, 0, 1000),
        (2, 0, 50, 0, 299_950),
    ]


def test_verification_rejects_path_that_differs_from_source(spark):
    texts_df = select_keyed_texts(
        create_df(spark, DOCS_SCHEMA, [(1, "a b c d"), (2, "b  c x")])
    )
    variants = dict(rows(texts_df, "doc_id", "variant"))
    key_schema = "doc_id bigint, variant int, source_id bigint, source_variant int"
    paths = [(2, variants[2], 1, variants[1], 0, 1, n_words) for n_words in (2, 3)]
    candidates_df = create_df(
        spark, f"{key_schema}, start int, source_start int, n_words int", paths
    )
    assert rows(substrings._verify_paths(candidates_df, texts_df), "n_words") == [(2,)]


def test_preserves_remaining_text_and_other_columns(spark):
    extra_columns = {
        name: lit(name) for name in ("note", "variant", "spans", "n_words")
    }
    docs_df = create_df(
        spark, DOCS_SCHEMA, [(2, "One\n\ntwo a  b c\tthree "), (1, "a b c"), (3, None)]
    )
    cleaned_df = remove_repeats(docs_df.withColumns(extra_columns), window=3)
    assert rows(cleaned_df) == [
        (1, "a b c", "note", "variant", "spans", 3, 0),
        (2, "One\n\ntwo \tthree ", "note", "variant", "spans", 6, 3),
        (3, None, "note", "variant", "spans", 0, 0),
    ]


def test_empty_input(spark):
    assert rows(remove_repeats(create_df(spark, DOCS_SCHEMA, []))) == []
