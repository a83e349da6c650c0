"""Tests for batch tokenization and n-gram hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import words as rules
from gridloom.llm.words import SequenceHasher, TokenizedTexts
from tests.llm.plain import (
    NORMALISED_TOKEN_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    lower,
    windows,
)

BATCH_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé_7 \n\0\N{NO-BREAK SPACE}", max_size=40), min_size=1
)


def make_sliced_array(texts: list[str | None]) -> pa.Array:
    return pa.array(["before", *texts, "after"])[1:-1]


@settings(deadline=None, database=None)
@given(BATCH_STRATEGY)
def test_tokenization_matches_regex_reference(texts):
    case_sensitive = (
        TokenizedTexts(make_sliced_array(texts), rules.CASE_SENSITIVE)
        .spaced()
        .to_pylist()
    )
    assert case_sensitive == [
        " ".join(WHITESPACE_TOKEN_PATTERN.findall(text or "")) for text in texts
    ]
    normalised = (
        TokenizedTexts(make_sliced_array(texts), rules.NORMALISED).spaced().to_pylist()
    )
    assert normalised == [
        " ".join(NORMALISED_TOKEN_PATTERN.findall(lower(text))) for text in texts
    ]


@settings(deadline=None, database=None)
@given(BATCH_STRATEGY, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    tokens = TokenizedTexts(make_sliced_array(texts * 2), rules.CASE_SENSITIVE)
    hashes = SequenceHasher(tokens)(tokens.windows(ngram_size)[0], ngram_size).tolist()
    ngrams = [
        ngram
        for text in texts * 2
        for ngram in windows(WHITESPACE_TOKEN_PATTERN.findall(text or ""), ngram_size)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )
