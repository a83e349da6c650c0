"""Tests for counting tokens in flat binary files."""

import numpy as np
import pytest

from gridloom.llm.token_counts import count_tokens
from tests.support import assert_rows_equal, rows

END_TOKEN_ID = 258


def reference_token_counts(file_name: str, tokens: list[int]) -> list[tuple]:
    records, start = [], 0
    for position, token in enumerate(tokens):
        if token == END_TOKEN_ID:
            records.append((file_name, len(records), start, position - start, True))
            start = position + 1
    if start < len(tokens):
        records.append((file_name, len(records), start, len(tokens) - start, False))
    return records


@pytest.mark.parametrize(
    ("dtype", "block_bytes"), [("<u2", 15), (">u4", 64), ("<u2", 1 << 20)]
)
def test_counts_match_reference_regardless_of_block_boundaries(
    spark, tmp_path, dtype, block_bytes
):
    files = {
        "mixed.bin": np.random.default_rng(11)
        .choice([END_TOKEN_ID, 1, 2, 512, 513], 500)
        .tolist(),
        "deep/long one.bin": [END_TOKEN_ID, *[7] * 3000, END_TOKEN_ID, END_TOKEN_ID, 7],
        "open.bin": [5] * 14,
        "ends.bin": [END_TOKEN_ID] * 21,
        "empty.bin": [],
    }
    (tmp_path / "deep").mkdir()
    for file_name, tokens in files.items():
        trailing_byte = b"\x02" if file_name == "open.bin" else b""
        (tmp_path / file_name).write_bytes(
            np.array(tokens, dtype).tobytes() + trailing_byte
        )
    expected = [
        row
        for file_name, tokens in files.items()
        for row in reference_token_counts(file_name, tokens)
    ]
    assert_rows_equal(
        count_tokens(spark, str(tmp_path), END_TOKEN_ID, dtype, block_bytes), expected
    )


def test_empty_directory_and_out_of_range_separator(spark, tmp_path):
    assert rows(count_tokens(spark, str(tmp_path), END_TOKEN_ID)) == []
    with pytest.raises(ValueError, match="70000"):
        count_tokens(spark, str(tmp_path), 70_000)
