"""Brute-force reference implementations of the operators, and helpers for small test corpora."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations

DOCS_SCHEMA = "doc_id bigint, text string"
WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
NORMALISED_TOKEN_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

Docs = Sequence[tuple[int | None, str | None]]


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words that contain no digits."""
    digit_to_letter = str.maketrans("0123456789", "aeioukñrst")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digit_to_letter)
        for _ in range(n_words)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def word_ngrams(words: list[str], size: int) -> set[tuple[str, ...]]:
    """Return the distinct word n-grams, treating a text shorter than ``size`` as one n-gram."""
    return set(windows(words, min(size, len(words)))) if words else set()


def reference_contamination(
    docs: Docs, benchmark: Docs, ngram_size: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, matched word positions and matched benchmark IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in word_ngrams(
            NORMALISED_TOKEN_PATTERN.findall(lower(text)), ngram_size
        ):
            items_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, items_by_ngram))
    result = []
    for doc_id, text in docs:
        words = NORMALISED_TOKEN_PATTERN.findall(lower(text))
        matched_positions = set()
        matched_items = set()
        for length in ngram_lengths:
            for start, window in enumerate(windows(words, length)):
                if window in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_items |= items_by_ngram[window]
        result.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_items - {None})),
            )
        )
    return result


def classes(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's connected component and degree by testing every pair of row indices."""
    components, degrees = list(ids), Counter()
    for a, b in combinations(
        [index for index, row_id in enumerate(ids) if row_id is not None], 2
    ):
        if has_edge(a, b):
            degrees.update([a, b])
            low, high = sorted([components[a], components[b]])
            if low != high:
                components = [low if label == high else label for label in components]
    return [(label, degrees[index]) for index, label in enumerate(components)]


def reference_jaccard_components(
    docs: Docs, shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Return each document's ID, shingle count, connected component and degree."""
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [
        (
            set()
            if doc_id is None
            else word_ngrams(
                WHITESPACE_TOKEN_PATTERN.findall(lower(text)), shingle_size
            )
        )
        for doc_id, text in docs
    ]

    def is_similar(a: int, b: int) -> bool:
        n_common = len(shingle_sets[a] & shingle_sets[b])
        return n_common > 0 and 100 * n_common >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        )

    return [
        (i, len(shingles), *rest)
        for i, shingles, rest in zip(ids, shingle_sets, classes(ids, is_similar))
    ]


def reference_cosine_components(
    vectors: Sequence[tuple], threshold: float = 0.9
) -> list[tuple]:
    """Return each vector's ID, degree, connected component and whether deduplication keeps it."""
    ids = [vec_id for vec_id, _ in vectors]
    unit_vectors = [
        (
            [value / math.hypot(*vector) for value in vector]
            if vector and None not in vector and 0 < math.hypot(*vector) < math.inf
            else []
        )
        for _, vector in vectors
    ]

    def is_similar(a: int, b: int) -> bool:
        same_dimension = 0 < len(unit_vectors[a]) == len(unit_vectors[b])
        return (
            same_dimension
            and sum(x * y for x, y in zip(unit_vectors[a], unit_vectors[b]))
            >= threshold
        )

    return [
        (i, degree, component, i == component)
        for i, (component, degree) in zip(ids, classes(ids, is_similar))
    ]


def reference_remove_repeated_spans(docs: Docs, span_length: int = 50) -> list[tuple]:
    """Return each document's ID, word count, removed word count and deduplicated text."""
    min_doc_id_by_span = {}
    for doc_id, text in docs:
        for span in (
            windows(WHITESPACE_TOKEN_PATTERN.findall(text or ""), span_length)
            if doc_id is not None
            else ()
        ):
            min_doc_id_by_span[span] = min(doc_id, min_doc_id_by_span.get(span, doc_id))
    result = []
    for doc_id, text in docs:
        words, removed_positions = WHITESPACE_TOKEN_PATTERN.findall(text or ""), set()
        for position, span in enumerate(windows(words, span_length)):
            if doc_id is not None and min_doc_id_by_span[span] < doc_id:
                removed_positions.update(range(position, position + span_length))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result
