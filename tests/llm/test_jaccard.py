"""Tests for the Jaccard similarity self-join."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridloom.llm import jaccard, parcels
from gridloom.llm.arrays import lengths_to_offsets
from gridloom.llm.jaccard import drop_near_duplicates, jaccard_join
from gridloom.llm.set_relations import SetIndex
from tests.llm.plain import DOCS_SCHEMA, reference_jaccard_components, random_words
from tests.support import assert_rows_equal, create_df, rows


def build_set_index(
    sets: list[set[int]], unique_counts: list[int], threshold: Fraction
) -> SetIndex:
    lengths = np.array([len(tokens) for tokens in sets])
    tokens = np.concatenate([sorted(tokens) for tokens in sets])
    return SetIndex(
        tokens, lengths_to_offsets(lengths), lengths + unique_counts, threshold
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 11), min_size=1), st.integers(0, 2)),
        min_size=1,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_skipping_does_not_miss_similar_sets(records, threshold):
    sets, unique_counts = zip(*records)
    matches = dict(
        build_set_index(sets, list(unique_counts), threshold).answers(
            np.ones(len(sets), bool)
        )
    )
    for set_id, (tokens, n_unique) in enumerate(records):
        expected = [
            len(tokens & s) >= threshold * (len(tokens | s) + n_unique + n)
            for s, n in records
        ]
        assert matches[set_id].tolist() == expected


def test_similar_sets_share_one_index_probe(monkeypatch):
    index = build_set_index(
        [set(range(40)) - {missing} for missing in range(30)], [0] * 30, Fraction(4, 5)
    )
    probed_ids = []
    original_candidates = index.candidates
    monkeypatch.setattr(
        index,
        "candidates",
        lambda set_id: probed_ids.append(set_id) or original_candidates(set_id),
    )
    assert all(is_similar.all() for _, is_similar in index.answers(np.ones(30, bool)))
    assert probed_ids == [0]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("fan_out", "n_listed"), [(parcels.FAN_OUT, 1000), (5, 1)])
def test_components_and_links_match_brute_force(spark, monkeypatch, fan_out, n_listed):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    monkeypatch.setattr(jaccard, "MOST_COPIED_SETS", n_listed)
    monkeypatch.setattr(jaccard, "SETS_PER_CHUNK", 25)
    monkeypatch.setattr(jaccard, "HOT_FROM_SETS", 40)
    rng = random.Random(2)
    footer, texts = random_words(rng, 12), []
    for n_copies in [90, 12, 5, 3, 2, 2, 1, 1]:
        near_duplicates = [random_words(rng, rng.randint(30, 120)) + footer]
        while len(near_duplicates) < n_copies:
            words = list(rng.choice(near_duplicates))
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = random_words(
                rng, rng.randint(0, 2), 3
            )
            near_duplicates.append(words)
        texts += map(" ".join, near_duplicates)
    texts += [" ".join(random_words(rng, rng.randint(1, 9), 2)) for _ in range(40)]
    texts += [None, None, "", " \n", "Á b", "á B", "Á\tB", texts[0].upper()]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs += [docs[0], docs[-1], (None, texts[0])]
    expected = reference_jaccard_components(docs)
    assert len({n_links for *_, n_links in expected}) > 10
    assert_rows_equal(
        jaccard_join(create_df(spark, DOCS_SCHEMA, docs).repartition(3)), expected
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    words = random_words(rng, 14)
    long_words = random_words(rng, 200_000)
    texts = [
        words,
        words[:12],
        words[3:],
        long_words,
        long_words[:170_000],
        long_words[:150_000] + words * 2000,
    ]
    texts.append(long_words[:100_000] + random_words(rng, 100_000))
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)],
    )
    extra_columns = {
        name: lit(name) for name in ("later", "variant", "component_id", "size")
    }
    edge_cases_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(None, "a"), (None, "a"), (8, None), (9, None), (7, "a"), (7, "a")],
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.union(edge_cases_df).withColumns(extra_columns)
    )
    assert rows(deduplicated_df.drop("text")) == [
        (i, *extra_columns) for i in (0, 2, 3, 6, 7, 7, 8, 9, None, None)
    ]


def test_distinct_texts_with_same_id_are_shingled_separately(spark):
    rng = random.Random(5)
    words_a = random_words(rng, 60)
    words_b = random_words(rng, 90)
    docs = [
        (1, words_a),
        (1, words_b),
        (2, words_a[:-1]),
        (3, words_a[1:]),
        (2**62, words_b[:-1]),
    ]
    result_df = jaccard_join(
        create_df(
            spark, DOCS_SCHEMA, [(doc_id, " ".join(text)) for doc_id, text in docs]
        )
    )
    expected = [(1, 56, 2), (1, 86, 1), (2, 55, 2), (3, 55, 2), (2**62, 85, 1)]
    assert_rows_equal(result_df.drop("component_id"), expected)


def test_empty_input(spark):
    assert rows(jaccard_join(create_df(spark, DOCS_SCHEMA, []))) == []
