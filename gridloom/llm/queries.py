"""Queries that run each corpus operator on a full table from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from gridloom.llm import bpe, toxicity
from gridloom.llm.byte_level import ByteLevelTokenizer
from gridloom.llm.clustering import cluster_vectors
from gridloom.llm.decontamination import find_contamination
from gridloom.llm.embeddings import link_embeddings
from gridloom.llm.jaccard import jaccard_join
from gridloom.llm.language import identify_language, train_language_model
from gridloom.llm.line_templates import drop_template_lines
from gridloom.llm.substrings import remove_repeats
from gridloom.llm.tables import read_table
from gridloom.llm.wrappers import extract_main_text


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate connected component and link count."""
    return jaccard_join(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", _in_fold(1, 3))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    normalized = trim(regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " "))
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    cleaned = drop_template_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate connected component and link count."""
    return link_embeddings(read_table(spark, sf_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    model = toxicity.train_toxicity_model(docs, labels.filter(~_in_fold(0, 5)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded text."""
    tokenizer = ByteLevelTokenizer()
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), tokenizer).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "ids",
    )
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's cluster, distance, cluster and total inertia, and centroid hash."""
    assignments, clusters = cluster_vectors(
        read_table(spark, sf_dir, "embeddings"), seed=3
    )
    (total,) = clusters.selectExpr(
        "IF(count(inertia) = count(*), try_sum(inertia), NULL)"
    ).first()
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(total).cast("bigint").alias("inertia"),
        expr(
            "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256"
        ),
    )
    return assignments.join(broadcast(cluster_stats), "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, using wrappers induced from all pages."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
