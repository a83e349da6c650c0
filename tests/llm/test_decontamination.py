"""Tests for detecting and removing benchmark contamination."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gridloom.llm import decontamination
from gridloom.llm.decontamination import decontaminate, find_contamination
from gridloom.llm.words import SequenceHasher
from tests.llm.plain import DOCS_SCHEMA, reference_contamination, random_words
from tests.support import assert_rows_equal, create_df, rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "What is the boiling point of water at sea level, in degrees?"
BENCHMARK = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Ñandú 7"),
    (3, None),
    (4, "?!"),
]
RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "items")


def test_matching_ignores_case_and_punctuation_but_not_accents(spark):
    docs = [
        (1, "So: WHAT is the_boiling-point of water at sea\nlevel"),
        (2, "is the boiling point of water at sea level"),
        (3, "ÑANDú, 7; ñandú 7"),
    ]
    result_df = find_contamination(
        create_df(spark, DOCS_SCHEMA, docs),
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK),
    )
    assert rows(result_df, *RESULT_COLUMNS, "clean_text") == [
        (1, 11, list(range(1, 11)), ["10", "9"], "So: "),
        (2, 9, [], [], docs[1][1]),
        (3, 4, [0, 1], ["2"], "; ñandú 7"),
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400], ids=["whole", "sharded"])
def test_contamination_matches_reference_on_edge_cases(spark, shard_bytes):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(random_words(rng, rng.randint(2, 14), 4)))
        for item_id in range(30)
    ]
    items += [*BENCHMARK, (None, "nobody asked this")]
    docs = [
        (doc_id, " ".join(random_words(rng, rng.randint(0, 40), 6)))
        for doc_id in range(40)
    ]
    docs += [
        (None, QUESTION),
        (41, None),
        (42, ""),
        docs[3],
        (43, "Nobody asked this!"),
    ]
    docs += [(44, " ".join(random_words(rng, 250_000)) + " " + QUESTION)]
    result_df = find_contamination(
        create_df(spark, DOCS_SCHEMA, docs),
        create_df(spark, BENCHMARK_SCHEMA, items),
        shard_bytes=shard_bytes,
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), reference_contamination(docs, items)
    )


@pytest.mark.parametrize(
    ("per_screen", "written"), [(3, [1, 1, 1]), (2, [52, 1, 1, 1])]
)
def test_only_contaminated_documents_are_scanned_against_every_shard(
    spark, monkeypatch, written_rows, per_screen, written
):
    monkeypatch.setattr(decontamination, "SHARDS_PER_SCREEN", per_screen)
    items = [(item_id, f"a{item_id} b{item_id} c{item_id}x") for item_id in range(9)]
    docs = [(doc_id, f"clean text {doc_id}") for doc_id in range(50)]
    docs += [(50, None), (51, " and ".join(text for _, text in items))]
    result_df = find_contamination(
        create_df(spark, DOCS_SCHEMA, docs),
        create_df(spark, BENCHMARK_SCHEMA, items),
        shard_bytes=30,
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), reference_contamination(docs, items)
    )
    assert rows(result_df.filter("NOT clean_text <=> text"), "doc_id") == [(51,)]
    assert list(written_rows.values()) == written


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        SequenceHasher, "__call__", lambda _, starts, size: np.zeros_like(starts)
    )
    index = decontamination._build_index(
        pa.table({"item_id": ["x", "y"], "text": ["a b", "c d"]}), 10
    )
    no_prior_hits = pa.nulls(1, pa.list_(pa.int32()))
    result = decontamination._scan(
        SimpleNamespace(value=index), pa.array(["b a c d"]), no_prior_hits
    )
    assert (result[0]["hit_words"].as_py(), result[0]["items"].as_py()) == (
        [2, 3],
        ["y"],
    )


def test_removes_documents_or_spans_and_preserves_other_columns(spark):
    docs = [(1, f"Quiz. {QUESTION} End"), (2, "clean"), (3, None)]
    extra_columns = {
        name: lit(name) for name in ("row", "found", "hit_words", "fields")
    }
    docs_df = create_df(spark, DOCS_SCHEMA, docs).withColumns(extra_columns)
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
    assert rows(decontaminate(docs_df, benchmark_df)) == [
        (*row, *extra_columns) for row in docs[1:]
    ]
    assert rows(decontaminate(docs_df, benchmark_df, "spans"))[0] == (
        1,
        "Quiz. ? End",
        *extra_columns,
    )
    assert rows(find_contamination(docs_df, benchmark_df), "found", "hit_words")[
        -1
    ] == ("found", [])


def test_empty_inputs(spark):
    docs_df = create_df(spark, DOCS_SCHEMA, [(1, QUESTION)])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
    assert rows(decontaminate(docs_df, benchmark_df.limit(0))) == [(1, QUESTION)]
    assert rows(decontaminate(docs_df.limit(0), benchmark_df)) == []
