"""Boilerplate line removal using log-parser-style template mining.

The parse tree has a fixed depth, as in He, Zhu, Zheng and Lyu, "Drain: An Online Log Parsing
Approach with Fixed Depth Tree" (ICWS 2017): a line's token count and leading tokens determine its
*leaf*. Variable fields are replaced with wildcards in two steps. First, tokens that look like
numbers, dates, addresses or paths are masked, giving the line's *shape*. Then, within each leaf,
tokens that occur at their position in too few documents are masked, giving the *template*.

Every step is a count aggregation, so no task holds a whole leaf and line order does not matter. The
counts also identify hot keys, such as that of a site-wide footer, which are salted in every join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    size,
    when,
    xxhash64,
)

from gridloom.llm.arrays import (
    flatten_lists,
    list_array,
    mix64,
    offsets_to_row_indices,
    ranges,
    row_sums,
    struct_array,
)
from gridloom.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    select_keyed_texts,
    map_texts,
    settle,
    make_text_udf,
    join_annotations,
)
from gridloom.llm.words import CASE_SENSITIVE, TokenizedTexts, hash_texts
from gridloom.operators.joins import Lookup, salted_join
from gridloom.workspace import delete_materialized

WILDCARD = "<*>"

FamilyFinder = Callable[[DataFrame], DataFrame]

_IS_VARIABLE = bytes(code in b"0123456789@/" for code in range(256))
_BITMAP_WORDS = 1 << 22
_LINE_KEY = ["doc_id", "line_no"]
_SHAPE_KEY = ["leaf", "shape_id"]
_TEMPLATE_KEY = ["leaf", "template_id"]


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate.

    A template is recurring if it appears in at least ``min_documents`` distinct texts. The first
    ``leading_tokens`` tokens must match after masking. ``similarity`` is the minimum fraction of a
    template's tokens that are constant. Infrequent tokens are replaced with wildcards only if at
    least ``min_constants`` constant tokens remain.
    """

    min_documents: int = 5
    leading_tokens: int = 3
    similarity: float = 0.5
    min_constants: int = 5


DEFAULT_RULES = TemplateRules()


def _mask_lines(rules: TemplateRules, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Mask variable tokens and return the ``shape`` and ``leaf`` of each non-blank line."""
    lines, offsets = flatten_lists(pc.split_pattern(docs["text"], "\n"))
    words = TokenizedTexts(lines, CASE_SENSITIVE)
    variable_positions = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(_IS_VARIABLE), bool)
    )
    is_variable = np.zeros(len(words), bool)
    is_variable[words.starts.searchsorted(variable_positions, "right") - 1] = True
    n_constant = words.counts - row_sums(is_variable.astype(np.int32), words.offsets)
    is_variable &= np.repeat(
        n_constant >= rules.similarity * words.counts, words.counts
    )
    tokens = list_array(
        pc.if_else(is_variable, WILDCARD, words.strings()), words.offsets
    )
    prefix_hashes = hash_texts(
        pc.binary_join(pc.list_slice(tokens, 0, rules.leading_tokens), " ")
    )
    columns = {
        name: docs[name].take(offsets_to_row_indices(offsets)) for name in DOCUMENT_KEY
    } | {
        "line_no": ranges(0, np.diff(offsets)),
        "leaf": mix64(prefix_hashes + words.counts.astype(np.uint64)).view(np.int64),
        "shape": pc.binary_join(tokens, " "),
    }
    return pa.record_batch(columns).filter(words.counts > 0)


def _extract_leaves(rules: TemplateRules, docs: pa.RecordBatch) -> Iterator[dict]:
    lines = _mask_lines(rules, docs)
    yield {"leaf": lines["leaf"], "variant": lines["variant"]}


def _filter_lines_by_bitmap(
    rules: TemplateRules, bits: Broadcast, docs: pa.RecordBatch
) -> Iterator[dict]:
    lines = _mask_lines(rules, docs)
    leaves = lines["leaf"].to_numpy()
    lines = lines.filter(
        bits.value[(leaves >> 6) % len(bits.value)] >> (leaves & 63) & 1 == 1
    )
    yield dict(zip(lines.column_names, lines.columns))


def _broadcast_leaf_bitmap(leaves: DataFrame) -> Broadcast:
    """Broadcast a bounded-size bitmap of the leaves. Collisions can cause false positives."""
    bits = np.zeros(min(leaves.count() + 1, _BITMAP_WORDS), np.int64)
    nonzero_words = (
        leaves.groupBy(expr(f"pmod(leaf >> 6, {len(bits)}) AS slot"))
        .agg(expr("bit_or(1L << int(leaf & 63)) AS word"))
        .toArrow()
    )
    bits[nonzero_words["slot"].to_numpy()] = nonzero_words["word"].to_numpy()
    return leaves.sparkSession.sparkContext.broadcast(bits)


def _count_distinct_texts(lines: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct texts (``n``) and lines (``n_rows``) for each key."""
    return lines.groupBy(*keys).agg(
        expr("count(DISTINCT variant) n"), expr("count(*) n_rows")
    )


def _get_frequent_leaf_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the lines whose leaf occurs in enough distinct texts to have a recurring template."""
    texts = select_keyed_texts(docs, wide=True)
    line_leaves = map_texts(
        texts, partial(_extract_leaves, rules), "leaf bigint, variant bigint"
    )
    leaf_counts = settle(
        _count_distinct_texts(line_leaves, "leaf").filter(
            col("n_rows") >= rules.min_documents
        )
    )
    frequent_leaves = leaf_counts.filter(col("n") >= rules.min_documents).select("leaf")
    schema = "doc_id bigint, variant bigint, line_no int, leaf bigint, shape string"
    candidate_lines = map_texts(
        texts,
        partial(
            _filter_lines_by_bitmap, rules, _broadcast_leaf_bitmap(frequent_leaves)
        ),
        schema,
    )
    matched_lines = salted_join(
        candidate_lines, frequent_leaves, ["leaf"], _LINE_KEY, leaf_counts, "left_semi"
    )
    lines = settle(matched_lines.withColumn("shape_id", xxhash64("shape")))
    delete_materialized(leaf_counts)
    return lines


def _derive_templates(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    tokens = shapes.selectExpr(
        *_SHAPE_KEY, "n", "posexplode(split(shape, ' ')) AS (position, token)"
    )
    token_key = ["leaf", "position", "token"]
    is_constant = (F.sum("n") >= rules.min_documents).alias("is_constant")
    support = tokens.groupBy(*token_key).agg(is_constant, count("*").alias("n_rows"))
    constants = settle(support.filter("is_constant"))
    n_constant = size(array_remove("fields.general", WILDCARD))
    can_generalize = n_constant >= greatest(
        lit(rules.min_constants), size("fields") * rules.similarity
    )
    template_tokens = when(can_generalize, col("fields.general")).otherwise(
        col("fields.token")
    )
    templates = settle(
        salted_join(tokens, constants, token_key, ["shape_id"], constants, "left")
        .withColumn(
            "general", when(col("is_constant"), col("token")).otherwise(WILDCARD)
        )
        .repartition(*_SHAPE_KEY)
        .groupBy(*_SHAPE_KEY)
        .agg(
            expr("sort_array(collect_list(struct(position, token, general))) AS fields")
        )
        .select(*_SHAPE_KEY, array_join(template_tokens, " ").alias("template"))
        .withColumn("template_id", xxhash64("template"))
    )
    delete_materialized(constants)
    return templates


def _parse_templates(
    docs: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate boilerplate lines with their template ids, and the templates.

    Texts are counted by ``family`` (near-duplicate cluster). Initially, each distinct text is its
    own family.
    """
    lines = _get_frequent_leaf_lines(docs, rules)
    shapes = settle(_count_distinct_texts(lines, *_SHAPE_KEY, "shape"))
    templates = _derive_templates(shapes, rules)
    columns = [*DOCUMENT_KEY, "line_no", *_TEMPLATE_KEY, col("variant").alias("family")]
    parsed_lines = settle(
        salted_join(lines, templates, _SHAPE_KEY, _LINE_KEY, shapes).select(*columns)
    )
    delete_materialized(lines, shapes)
    return parsed_lines, templates


def _count_templates(parsed_lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return counts for templates with enough lines; ``recurs`` flags those in enough families."""
    family_counts = parsed_lines.groupBy(*_TEMPLATE_KEY, "family").agg(
        count("*").alias("n_lines"), F.min("doc_id").alias("doc_id")
    )
    template_counts = family_counts.groupBy(*_TEMPLATE_KEY).agg(
        count("*").alias("n_documents"),
        F.sum("n_lines").alias("n_lines"),
        expr("min(struct(isnull(doc_id), doc_id, family)).family AS first_family"),
    )
    frequent_templates = template_counts.filter(col("n_lines") >= rules.min_documents)
    return settle(
        frequent_templates.withColumn(
            "recurs", col("n_documents") >= rules.min_documents
        )
    )


def _filter_recurring_lines(parsed_lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lines with a recurring template, along with that template's ``first_family``."""
    recurring = counts.filter("recurs").select(*_TEMPLATE_KEY, "first_family")
    key_counts = counts.withColumnRenamed("n_lines", "n_rows")
    return salted_join(parsed_lines, recurring, _TEMPLATE_KEY, _LINE_KEY, key_counts)


def _assign_families(
    docs: DataFrame,
    parsed_lines: DataFrame,
    rules: TemplateRules,
    find_families: FamilyFinder,
) -> DataFrame:
    """Return the recurring lines, with near-duplicate texts assigned to the same ``family``."""
    counts = _count_templates(parsed_lines, rules)
    lines = settle(_filter_recurring_lines(parsed_lines, counts).drop("first_family"))
    representatives = (
        lines.groupBy("variant").agg(F.min("doc_id").alias("doc_id")).alias("chosen")
    )
    join_conditions = [
        col(f"own.{name}").eqNullSafe(col(f"chosen.{name}")) for name in DOCUMENT_KEY
    ]
    texts = (
        select_keyed_texts(docs, wide=True)
        .alias("own")
        .join(representatives.hint("merge"), join_conditions, "semi")
    )
    affected_texts = settle(texts.selectExpr("variant AS doc_id", "text"))
    near_duplicates = find_families(affected_texts).filter("doc_id <> component_id")
    families = Lookup(
        near_duplicates.selectExpr("doc_id AS variant", "component_id").distinct()
    )
    clustered_lines = settle(
        families.attach_to(lines, ["variant"], _LINE_KEY, "left")
        .withColumn("family", coalesce("component_id", "family"))
        .drop("component_id")
    )
    delete_materialized(parsed_lines, counts, lines, affected_texts, families.rows)
    return clustered_lines


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = DEFAULT_RULES
) -> DataFrame:
    """Return each recurring ``template`` with its ``n_documents`` and ``n_lines``."""
    parsed_lines, templates = _parse_templates(docs, rules)
    counts = _count_templates(parsed_lines, rules).filter("recurs")
    recurring = templates.drop("shape_id").distinct().join(counts, _TEMPLATE_KEY)
    delete_materialized(parsed_lines)
    return recurring.select("template", "n_documents", "n_lines")


def _drop_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    drop_indices, drop_offsets = flatten_lists(line_numbers)
    keep_mask = np.ones(len(lines), bool)
    keep_mask[
        offsets[offsets_to_row_indices(drop_offsets)] + drop_indices.to_numpy()
    ] = False
    cleaned_texts = pc.binary_join(
        list_array(lines.filter(keep_mask), offsets - drop_offsets), "\n"
    )
    return struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
        n_lines=np.diff(offsets),
        n_dropped=np.diff(drop_offsets),
    )


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = DEFAULT_RULES,
    keep_first: bool = False,
    find_families: FamilyFinder | None = None,
) -> DataFrame:
    """Remove lines that match a recurring template from each ``text``.

    Lines are split on line feeds, and tokens on ASCII whitespace. With ``keep_first``, the text
    with the smallest ``doc_id`` for each template keeps its matching lines, so no template is
    removed from the corpus entirely. All rows are preserved, with the added columns ``n_lines``
    (before removal) and ``n_dropped``.

    Near-duplicates share almost all their lines and would lose most of their content. To prevent
    this, pass a ``find_families`` function such as ``jaccard_join``. It assigns a ``component_id``
    to the texts that would lose a line, and each component then counts as one text.

    Identical texts count as one document and get the same result, even with null or duplicate ids.
    The ``min_documents`` threshold is inclusive. Blank lines are always kept, and long lines are
    parsed without truncation. A null text stays null and has zero lines; an empty text has one.
    """
    parsed_lines, templates = _parse_templates(docs, rules)
    if find_families:
        parsed_lines = _assign_families(docs, parsed_lines, rules, find_families)
    counts = _count_templates(parsed_lines, rules)
    boilerplate = _filter_recurring_lines(parsed_lines, counts)
    if keep_first:
        boilerplate = boilerplate.filter("family <> first_family")
    annotations = settle(
        boilerplate.groupBy(*DOCUMENT_KEY).agg(collect_set("line_no").alias("lines"))
    )
    delete_materialized(parsed_lines, templates, counts)
    schema = "text string, n_lines bigint, n_dropped bigint"
    drop_lines_udf = make_text_udf(docs.sparkSession, _drop_lines, schema)
    join_key = document_key(wide=True)
    return join_annotations(
        docs,
        annotations,
        join_key,
        lambda annotation: drop_lines_udf("text", annotation["lines"]),
    )
