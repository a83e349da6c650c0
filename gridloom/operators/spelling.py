"""Fuzzy matching of mistyped codes to known codes, without a cross join.

Two strings within two edits of each other become equal when at most two characters are deleted from
each (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Codes are
joined on these deletion variants, and the edit distance is computed only for pairs that share one.

A very long code would have too many variants. It is split into a few segments instead, of which
two edits can change at most two.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, struct, translate, trim

from gridloom.operators.joins import join_lookup
from gridloom.operators.relational import spread

MAX_EDITS = 2

_MAX_SHORT_CODE_LENGTH = 64
_N_SEGMENTS = 8
_CANDIDATE_LENGTHS = f"explode(sequence(size - {MAX_EDITS}, size + {MAX_EDITS}))"


def find_nearest_spelling(
    unknown: DataFrame, known: DataFrame, group_col: str
) -> DataFrame:
    """Match each unknown ``code`` to the closest known code in its group within two edits, if any.

    Leading and trailing spaces and ASCII case are ignored. Ties go to the smallest ``suggestion``.
    """
    queries = _normalize_codes(unknown, group_col)
    references = _normalize_codes(known, group_col)
    is_long = col("size") > _MAX_SHORT_CODE_LENGTH
    pairs = _find_pairs_by_deletion(
        queries, references.filter(~is_long), group_col
    ).unionByName(
        _find_pairs_by_segment(queries, references.filter(is_long), group_col)
    )
    return (
        pairs.withColumn(
            "distance", expr(f"levenshtein(text, other.text, {MAX_EDITS})")
        )
        .filter("distance >= 0")
        .groupBy(group_col, "code")
        .agg(expr("min(struct(distance, other.code AS suggestion)) AS best"))
        .select(group_col, "code", "best.suggestion", "best.distance")
    )


def _normalize_codes(codes: DataFrame, group_col: str) -> DataFrame:
    text = translate(trim("code"), ascii_lowercase, ascii_uppercase)
    return codes.select(
        group_col, "code", text.alias("text"), length(text).alias("size")
    )


def _find_pairs_by_deletion(
    queries: DataFrame, references: DataFrame, group_col: str
) -> DataFrame:
    """Pair each query code with the reference codes (``other``) that share a deletion variant.

    Reference codes that yield the same variant from the same deletion positions align with a query
    in the same way, so only the smallest of them can be the best match. Keeping just that one
    bounds the candidates per variant by the code length, however many similar codes there are.
    """
    probes = _generate_character_deletions(
        _filter_by_length(queries, references, group_col), group_col
    )
    candidates = (
        _generate_character_deletions(
            _filter_by_length(references, queries, group_col), group_col
        )
        .join(probes.select(group_col, "rest"), [group_col, "rest"], "left_semi")
        .groupBy(group_col, "rest", "first", "second")
        .agg(F.min(struct("code", "text")).alias("other"))
    )
    return probes.join(candidates, [group_col, "rest"]).select(
        group_col, "code", "text", "other"
    )


def _filter_by_length(
    codes: DataFrame, other_codes: DataFrame, group_col: str
) -> DataFrame:
    candidate_lengths = other_codes.selectExpr(
        group_col, f"{_CANDIDATE_LENGTHS} AS size"
    ).distinct()
    return join_lookup(
        codes, candidate_lengths, [group_col, "size"], ["code"], "left_semi"
    )


def _generate_character_deletions(codes: DataFrame, group_col: str) -> DataFrame:
    """Generate each text's variants with the characters at ``first`` and ``second`` deleted.

    Position 0 means no deletion.
    """

    def delete_char_sql(text: str, position: str) -> str:
        return f"left({text}, {position} - 1) || substring({text}, {position} + 1)"

    with_positions = codes.selectExpr("*", "explode(sequence(0, size)) AS second")
    return (
        spread(with_positions, group_col, "code", "second")
        .selectExpr("*", f"{delete_char_sql('text', 'second')} AS shorter")
        .selectExpr("*", "explode(sequence(0, greatest(second - 1, 0))) AS first")
        .selectExpr(
            group_col,
            "code",
            "text",
            "first",
            "second",
            f"{delete_char_sql('shorter', 'first')} rest",
        )
    )


def _find_pairs_by_segment(
    queries: DataFrame, references: DataFrame, group_col: str
) -> DataFrame:
    """Pair each query code with the long codes (``other``) that match in all but two segments."""
    probes = (
        queries.selectExpr(group_col, "code", "text", f"{_CANDIDATE_LENGTHS} AS size")
        .filter(f"size > {_MAX_SHORT_CODE_LENGTH}")
        .selectExpr("*", f"explode(sequence(-{MAX_EDITS}, {MAX_EDITS})) AS shift")
    )
    candidates = _hash_segment_deletions(references.withColumn("shift", lit(0)))
    return (
        _hash_segment_deletions(probes)
        .join(
            candidates.selectExpr(group_col, "rest", "struct(code, text) AS other"),
            [group_col, "rest"],
        )
        .select(group_col, "code", "text", "other")
    )


def _hash_segment_deletions(codes: DataFrame) -> DataFrame:
    """Hash each text with every pair of segments deleted, using the boundaries for length ``size``.

    The substring between the two is offset by ``shift``, as edits in the first segment may move it.
    """

    def segment_start_sql(segment: str) -> str:
        return f"int(({segment}) * size DIV {_N_SEGMENTS})"

    first_end = segment_start_sql("first + 1")
    head = f"left(text, {segment_start_sql('first')})"
    middle = f"substring(text, {first_end} + shift + 1, {segment_start_sql('second')} - {first_end})"
    tail = f"right(text, size - {segment_start_sql('second + 1')})"
    return (
        codes.selectExpr("*", f"explode(sequence(1, {_N_SEGMENTS - 1})) AS second")
        .selectExpr("*", "explode(sequence(0, second - 1)) AS first")
        .withColumn(
            "rest", expr(f"xxhash64(size, first, second, {head}, {middle}, {tail})")
        )
    )
