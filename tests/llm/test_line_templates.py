"""Tests for dropping boilerplate lines that match recurring templates."""

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridloom.llm import line_templates
from gridloom.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.plain import DOCS_SCHEMA, WHITESPACE_TOKEN_PATTERN, random_words
from tests.support import assert_rows_equal, create_df, rows

RULES = TemplateRules(min_documents=3)

# The names and email addresses are synthetic.
PAGES = [
    (
        doc_id,
        f"Page {doc_id} of 12\nThis comment was posted by {name} from {name}@example.org\n"
        f"{doc_id} {doc_id * 7}\n\nNews from {name}",
    )
    for doc_id, name in enumerate(["ada", "bo", "cyd"], 1)
]


def test_masked_and_varying_tokens_become_wildcards(spark):
    assert rows(
        find_recurring_templates(
            create_df(spark, DOCS_SCHEMA, PAGES + PAGES[:1]), RULES
        )
    ) == [
        ("Page <*> of <*>", 3, 4),
        ("This comment was posted by <*> from <*>", 3, 4),
    ]


def test_keep_first_preserves_first_text_and_other_columns(spark):
    extra_columns = {
        name: lit(name) for name in ("note", "variant", "lines", "n_lines")
    }
    docs_df = create_df(spark, DOCS_SCHEMA, [*PAGES, (9, PAGES[0][1])]).withColumns(
        extra_columns
    )
    assert rows(drop_template_lines(docs_df, RULES, keep_first=True)) == [
        (doc_id, text, "note", "variant", "lines", 5, n_dropped)
        for doc_id, text, n_dropped in [
            (1, PAGES[0][1], 0),
            (2, "2 14\n\nNews from bo", 2),
            (3, "3 21\n\nNews from cyd", 2),
            (9, PAGES[0][1], 0),
        ]
    ]


def test_texts_with_32_bit_hash_collision_are_counted_separately(spark):
    texts_df = spark.range(300_000).selectExpr(
        "'Share this page\\n' || md5(string(id)) AS text"
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        enumerate(hash_groups_df.filter("a <> b").select("a", "b").first()),
    )
    cleaned_df = drop_template_lines(
        docs_df, TemplateRules(min_documents=2), keep_first=True
    )
    assert rows(cleaned_df, "doc_id", "n_dropped") == [(0, 0), (1, 1)]


def reference_parse(docs, rules: TemplateRules) -> list[tuple]:
    def mask_line(line: str) -> tuple[str, ...]:
        tokens = WHITESPACE_TOKEN_PATTERN.findall(line)
        masked = ["<*>" if re.search("[0-9@/]", token) else token for token in tokens]
        has_enough_constants = len(masked) - masked.count(
            "<*>"
        ) >= rules.similarity * len(masked)
        return tuple(masked if has_enough_constants else tokens)

    def get_leaf_key(pattern: tuple[str, ...]) -> tuple:
        return len(pattern), pattern[: rules.leading_tokens]

    def get_template(pattern: tuple[str, ...]) -> tuple:
        template = tuple(
            (
                token
                if support[get_leaf_key(pattern), position, token]
                >= rules.min_documents
                else "<*>"
            )
            for position, token in enumerate(pattern)
        )
        required_constants = max(rules.min_constants, rules.similarity * len(pattern))
        return get_leaf_key(pattern), (
            template
            if len(pattern) - template.count("<*>") >= required_constants
            else pattern
        )

    text_patterns = {
        (text, mask_line(line)) for _, text in docs if text for line in text.split("\n")
    }
    support = Counter(
        (get_leaf_key(pattern), *field)
        for _, pattern in text_patterns
        for field in enumerate(pattern)
    )
    texts_by_template = defaultdict(set)
    for text, pattern in text_patterns:
        if pattern:
            texts_by_template[get_template(pattern)].add(text)
    result = []
    for doc_id, text in docs:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            x
            for x in lines
            if len(texts_by_template[get_template(mask_line(x))]) < rules.min_documents
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.usefixtures("as_if_large")
def test_dropped_lines_match_reference_on_edge_cases(spark):
    rng = random.Random(7)
    rules = TemplateRules(
        min_documents=3, leading_tokens=1, similarity=0.6, min_constants=3
    )

    def generate_line() -> str:
        choices = [
            "a",
            "a",
            "a",
            "b",
            "b",
            str(rng.randrange(99)),
            *random_words(rng, 1),
        ]
        return rng.choice([" ", "\t "]).join(rng.choices(choices, k=rng.randint(0, 6)))

    long_line = " ".join(random_words(rng, 20_000))
    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(90)
    ]
    texts += [None, "", "\n\n", *["only copies have this"] * 4]
    texts += [f"{long_line} {suffix}\r\nend" for suffix in "xyz"]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, None),
    ]
    cleaned_df = drop_template_lines(
        create_df(spark, DOCS_SCHEMA, docs).repartition(3), rules
    )
    assert_rows_equal(cleaned_df, reference_parse(docs, rules))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "ending", ["'us'", "translate(string(id), '0123456789', 'abcdefghij')"]
)
def test_site_wide_footer_does_not_cause_partition_skew(
    spark, configure, monkeypatch, ending
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    max_file_fractions = []
    original_settle = line_templates.settle

    def spy_settle(df):
        materialized_df = original_settle(df)
        row_counts = [
            pq.read_metadata(file).num_rows for file in materialized_df.inputFiles()
        ]
        if sum(row_counts) >= 6000:
            max_file_fractions.append(max(row_counts) / sum(row_counts))
        return materialized_df

    monkeypatch.setattr(line_templates, "settle", spy_settle)
    text_expr = f"'n' || id || '\\nAll rights are reserved by ' || {ending} AS text"
    cleaned_df = drop_template_lines(
        spark.range(6000).selectExpr("id AS doc_id", text_expr)
    )
    assert_rows_equal(
        cleaned_df, [(doc_id, f"n{doc_id}", 2, 1) for doc_id in range(6000)]
    )
    assert len(max_file_fractions) >= 3 and max(max_file_fractions) < 0.5


def test_empty_input(spark):
    assert rows(drop_template_lines(create_df(spark, DOCS_SCHEMA, []))) == []
