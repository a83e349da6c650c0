"""Tests for byte-level BPE, using the tokenizers library as the reference implementation."""

import os
import random
import re
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from gridloom.llm import bpe
from gridloom.llm.byte_level import DEFAULT_FILE, ByteLevelTokenizer, split_words
from tests.llm.plain import DOCS_SCHEMA, random_words
from tests.support import assert_rows_equal, create_df, rows

WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(sys.maxunicode) if chr(code_point).isspace()
]
TEXT_FRAGMENTS = [
    "a",
    "The",
    " ",
    " ",
    "\n",
    ".",
    ",",
    "'s",
    "'",
    "7",
    "é",
    "À",
    "天",
    "😀",
    "\0",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "\N{ZERO WIDTH SPACE}", "。", "，", "の", "한", "…"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS)
    | st.sampled_from(WHITESPACE_CHARS)
    | st.text(max_size=2)
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer()


def reference_token_ids(library, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(TEXT_STRATEGY.map("".join))
def test_tokens_do_not_cross_word_boundaries(library, text):
    words = split_words(pa.array([text]))[0].to_pylist()
    assert "".join(words) == text
    assert [
        token_id for word in words for token_id in reference_token_ids(library, word)
    ] == reference_token_ids(library, text)


def test_text_without_spaces_splits_on_punctuation():
    words = split_words(pa.array(["天气很好，孩子们在玩。OK！好.", "。の"]))[
        0
    ].to_pylist()
    assert words == ["天气很好", "，孩子们在玩", "。OK", "！好", ".", "。の"]


def test_rare_words_are_not_broadcast_even_within_size_limit(spark, tokenizer):
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(1, "once" + " often" * bpe.MIN_COMMON_COUNT + " twice" * 2)],
    )
    _, broadcast_words, *_ = bpe._broadcast_common_words(
        bpe.build_word_table(docs_df, tokenizer), bpe.BROADCAST_BYTES
    ).value
    assert broadcast_words.to_pylist() == [" often"]


@pytest.mark.usefixtures("as_if_large")
def test_decode_uses_broadcast_join_without_shuffle_or_sort(spark, tokenizer, capsys):
    bpe.decode(create_df(spark, "ids array<int>", [([1, 2],)]), tokenizer).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(r"Sort|\bExchange", plan)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 3000, 1 << 20], ids=["joined", "both", "broadcast"]
)
def test_encode_matches_reference_and_round_trips(
    spark, library, tokenizer, broadcast_bytes
):
    rng = random.Random(12)
    texts = [
        "".join(
            rng.choices(TEXT_FRAGMENTS + WHITESPACE_CHARS[:14], k=rng.randint(1, 30))
        )
        for _ in range(60)
    ]
    texts += [None, "", " ".join(random_words(rng, 120_000, 300)), "x" * 5000]
    docs = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    extra_cols = {name: lit(name) for name in ("ids", "variant", "packed", "note")}
    docs_df = create_df(spark, DOCS_SCHEMA, docs).withColumns(extra_cols).repartition(2)
    encoded_df = bpe.encode(docs_df, tokenizer, broadcast_bytes).withColumn(
        "kept", col("ids")
    )
    expected = [
        (doc_id, reference_token_ids(library, text), text or "")
        for doc_id, text in docs
    ]
    assert_rows_equal(
        bpe.decode(encoded_df, tokenizer),
        [
            (doc_id, struct.pack(f"<{len(ids)}I", *ids), ids, text)
            for doc_id, ids, text in expected
        ],
    )


def test_each_distinct_word_is_encoded_once(spark, tokenizer):
    docs_df = create_df(spark, DOCS_SCHEMA, [(1, "to be, to be"), (2, " be")])
    assert rows(bpe.build_word_table(docs_df, tokenizer)) == [
        (" be", 3, [307]),
        (" to", 1, [284]),
        (",", 1, [11]),
        ("to", 1, [1462]),
    ]


def test_decode_matches_reference_for_arbitrary_ids(spark, library, tokenizer):
    rng = random.Random(13)
    id_lists = [[rng.randrange(300) for _ in range(12)] for _ in range(40)] + [
        [50256, 99999, 64],
        [],
    ]
    expected = [(1, library.decode(ids, skip_special_tokens=False)) for ids in id_lists]
    input_rows = [*((1, ids, "old") for ids in id_lists), (None, None), (2, [None, 64])]
    decoded_df = bpe.decode(
        create_df(spark, "row int, ids array<int>, text string", input_rows), tokenizer
    )
    assert_rows_equal(decoded_df, [*expected, (None, ""), (2, "a")])


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        rows(
            bpe.decode(
                bpe.encode(create_df(spark, DOCS_SCHEMA, []), tokenizer), tokenizer
            )
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
