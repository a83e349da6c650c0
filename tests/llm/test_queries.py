"""End-to-end tests for the corpus queries, checked against SQL or by accuracy on held-out rows."""

import html
import re

import duckdb
import pytest
from pyspark.sql.functions import regexp_replace

from gridloom.llm import queries, sql
from gridloom.llm.line_templates import DEFAULT_RULES
from gridloom.llm.tables import read_table
from gridloom.llm.wrappers import extract_main_text
from tests.llm.plain import sha256
from tests.llm.test_line_templates import reference_parse
from tests.support import assert_rows_equal, rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.embedding_clusters, sql.EMBEDDING_CLUSTERS),
        (queries.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, sql.NEAR_DUPLICATE_EMBEDDINGS),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    dataset_dir = data_dir / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{dataset_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement)
        result_df = query(spark, str(dataset_dir))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    held_out_df = queries.document_languages(spark, dataset_dir).filter("held_out")
    docs_df = read_table(spark, dataset_dir, "documents")
    pairs = rows(held_out_df.join(docs_df, "doc_id"), "lang", "lang_pred")
    assert (
        sum(lang == predicted for lang, predicted in pairs) >= 0.98 * len(pairs) > 250
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    pairs = rows(
        held_out_df.join(read_table(spark, dataset_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert pairs.count((1, 1)) >= 9 * max(pairs.count((1, 0)), pairs.count((0, 1)), 1)


def test_boilerplate_lines_match_reference(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    docs = rows(read_table(spark, dataset_dir, "documents"), "doc_id", "text")
    expected = reference_parse(docs, DEFAULT_RULES)
    assert any(n_dropped for *_, n_dropped in expected)
    result_df = queries.boilerplate_lines(spark, dataset_dir)
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )


def test_bpe_round_trip_is_lossless(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    docs = rows(read_table(spark, dataset_dir, "documents"), "doc_id", "text")
    digests_df = queries.bpe_round_trip(spark, dataset_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows_equal(digests_df, [(doc_id, sha256(text)) for doc_id, text in docs])


def test_extracts_article_text_with_and_without_semantic_tags(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    pages_df = read_table(spark, dataset_dir, "pages")
    expected = []
    for page_id, url, markup in rows(pages_df, "page_id", "url", "html"):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", markup)[0]
        )
        blocks = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_main_texts(spark, dataset_dir), expected)

    non_semantic_html = regexp_replace(
        "html", "<(/?)(article|nav|footer|div)[^>]*>", "<$1div>"
    )
    assert_rows_equal(
        extract_main_text(pages_df.withColumn("html", non_semantic_html)), expected
    )
