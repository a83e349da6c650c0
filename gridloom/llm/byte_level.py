"""Load byte-level BPE tokenizer files and split texts at guaranteed token boundaries."""

import json
import os
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa

from gridloom.llm.arrays import flatten_strings, string_array

DEFAULT_FILE = "byte_bpe_50k.json"

# These options make matching an added token depend on the surrounding text.
_CONTEXT_OPTIONS = ("single_word", "lstrip", "rstrip")

# Bytes that map to their own code point in the vocabulary; the rest map to code points from 256 up.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

# Non-ASCII characters classed as whitespace in any Unicode version.
_MULTIBYTE_SPACES = (
    "\u0085\u00a0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u200b\u2028\u2029\u202f\u205f\u3000"
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES
]

# A word starts where a byte's start flags share a bit with the previous byte's end flags.
_SPACE, _STOP = 1, 2
_WORD_START_FLAGS = bytes(
    _SPACE * (code in b" \t\n\r") + _STOP * (code in b".,;:!?") for code in range(256)
)
_WORD_END_FLAGS = bytes(
    _SPACE * (code > 0x20) + _STOP * bytes([code]).isalnum() for code in range(256)
)

# Scripts without spaces: inclusive code point ranges of the long-established kana, ideographs and
# Hangul syllables, and the punctuation they use.
_CJK_LETTER_RANGES = (
    (0x3041, 0x3094),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
_CJK_PUNCTUATION = [ord(char) for char in "、。，！？；："]


def _find_cjk_boundaries(
    data: np.ndarray, start_flags: np.ndarray, end_flags: np.ndarray
) -> np.ndarray:
    """Return the offsets where punctuation follows a letter or digit and either one is CJK."""
    lead_offsets = np.flatnonzero(data[:-2] >> 4 == 0xE)
    first, second, third = (
        data[lead_offsets + i].astype(np.int32) & 0x3F for i in range(3)
    )
    code_points = (first & 0xF) << 12 | second << 6 | third
    is_letter = np.any(
        [
            (code_points >= low) & (code_points <= high)
            for low, high in _CJK_LETTER_RANGES
        ],
        axis=0,
    )
    letter_ends = lead_offsets[is_letter & (lead_offsets + 3 < len(data))] + 3
    punct_offsets = lead_offsets[
        np.isin(code_points, _CJK_PUNCTUATION) & (lead_offsets > 0)
    ]
    follows_letter = np.isin(punct_offsets, letter_ends) | (
        end_flags[punct_offsets - 1] & _STOP > 0
    )
    return np.append(
        punct_offsets[follows_letter], letter_ends[start_flags[letter_ends] & _STOP > 0]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token can span, returning the words and per-text offsets.

    A word starts at whitespace that follows non-whitespace, or at punctuation that follows an
    ASCII or CJK letter or a digit. The tokenizer splits at these positions regardless of its
    Unicode version, so a text's tokens are the concatenation of its words' tokens.
    """
    data, text_offsets = flatten_strings(texts)
    start_flags, end_flags = (
        np.frombuffer(data.tobytes().translate(table), np.uint8)
        for table in (_WORD_START_FLAGS, _WORD_END_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = end_flags[:-1] & start_flags[1:]
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_boundary[_find_cjk_boundaries(data, start_flags, end_flags)] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return string_array(data, boundaries), boundaries.searchsorted(text_offsets)


class ByteLevelTokenizer:
    """A ``tokenizers`` library config file, loaded from ``$TOKENIZER_DIR`` by default."""

    def __init__(self, path: str | None = None):
        config_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        self._settings = json.loads(config_path.read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        if not self._works_word_by_word():
            raise ValueError(f"{config_path} is not a plain byte-level BPE tokenizer")

    def to_json(self) -> str:
        """Serialise the tokenizer config to JSON, with truncation and padding disabled."""
        return json.dumps(self._settings)

    def pieces(self) -> pa.Table:
        """Return a table mapping each token ``id`` to its decoded bytes (``piece``)."""
        extra_code_points = count(256)
        char_to_byte = {
            chr(code if code in _PRINTABLE else next(extra_code_points)): code
            for code in range(256)
        }
        id_to_token = {
            token_id: token
            for token, token_id in self._settings["model"]["vocab"].items()
        }
        id_to_token |= {
            added["id"]: added["content"] for added in self._settings["added_tokens"]
        }
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in id_to_token.values()
        ]
        return pa.table({"id": pa.array(id_to_token, pa.int32()), "piece": pieces})

    def _works_word_by_word(self) -> bool:
        pre_tokenizer = self._settings["pre_tokenizer"] or {}
        model = self._settings["model"]
        added_tokens = self._settings["added_tokens"]
        added_words, _ = split_words(
            pa.array([token["content"] for token in added_tokens], pa.string())
        )
        return (
            pre_tokenizer.get("type")
            == (self._settings["decoder"] or {}).get("type")
            == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or self._settings["normalizer"])
            and model.get("type", "BPE") == "BPE"
            and not model.get("dropout")
            and len(added_words) == len(added_tokens)
            and not any(
                token[key] for token in added_tokens for key in _CONTEXT_OPTIONS
            )
        )
