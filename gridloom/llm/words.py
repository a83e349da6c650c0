"""Vectorised tokenization and hashing of text batches, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.arrays import (
    remove_byte_ranges,
    flatten_strings,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    string_array,
)


class WordRule(NamedTuple):
    """Tokenization settings: the ASCII word separators and whether to lower-case A-Z first."""

    separators: bytes
    lower: bool


WHITE_SPACE = b" \t\n\v\f\r"
CASE_SENSITIVE = WordRule(WHITE_SPACE, lower=False)
LOWER_CASED = WordRule(WHITE_SPACE, lower=True)
NORMALISED = WordRule(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)

# Any odd number works as the base of the polynomial hash, since it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    first_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunks + lengths.astype(np.uint64) * _HASH_BASE)
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, n_extra_chunks)
    chunk_offsets = 8 * ranges(1, n_extra_chunks)
    extra_chunks = (
        uint64_view[starts[range_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        range_indices,
        mix64(mix64(extra_chunks) + chunk_offsets.astype(np.uint64) * _HASH_BASE),
    )
    return hashes


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each full text."""
    data, offsets = flatten_strings(texts)
    return hash_bytes(data, offsets[:-1], np.diff(offsets))


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across it. A null text has no words.

    Word ``i`` is ``data[starts[i]:stops[i]]``, and ``offsets`` delimits the words of each text.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        data, byte_offsets = flatten_strings(texts)
        text_bytes = data.tobytes().lower() if rule.lower else data.tobytes()
        word_byte_table = bytes(code not in rule.separators for code in range(256))
        is_word_byte = np.frombuffer(text_bytes.translate(word_byte_table), bool)
        continues_word = np.zeros(len(text_bytes) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[byte_offsets] = False
        self.texts = texts
        self.data = np.frombuffer(text_bytes, np.uint8)
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.stops - self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        byte_offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.stops]).ravel()]
        )
        return string_array(self.data, byte_offsets).take(
            np.arange(1, 2 * len(self), 2)
        )

    def spaced(self) -> pa.Array:
        """Return each text as its words joined by single spaces."""
        return pc.binary_join(list_array(self.strings(), self.offsets), " ")

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``size``-word n-gram in each text, and per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the original texts with each run of masked words removed and the rest unchanged."""
        runs = run_offsets(remove_mask, offsets_to_row_indices(self.offsets))
        is_removed = remove_mask[runs[:-1]]
        return remove_byte_ranges(
            self.texts,
            self.starts[runs[:-1][is_removed]],
            self.stops[runs[1:][is_removed] - 1],
        )


class SequenceHasher:
    """Hashes any run of consecutive words in constant time, using polynomial hash prefix sums."""

    def __init__(self, words: TokenizedTexts):
        powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
        self._sums = np.pad(np.cumsum(words.hashes() * powers), (1, 0))
        self._inverse_powers = np.cumprod(
            np.full(len(words), _INVERSE_HASH_BASE, np.uint64)
        )

    def __call__(self, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Return signed 64-bit hashes of the ``size`` words starting at each index in ``first``."""
        window_sums = self._sums[first + size] - self._sums[first]
        return mix64(window_sums * self._inverse_powers[first]).view(np.int64)
