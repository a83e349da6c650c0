"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Its output is written to Parquet before the next stage reads it.

No stage truncates long texts, and empty input produces empty output. All stages except the last
pass extra columns through unchanged, regardless of their names.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from gridloom.filesystem import FileSystem
from gridloom.llm import bpe
from gridloom.llm.byte_level import ByteLevelTokenizer
from gridloom.llm.decontamination import decontaminate
from gridloom.llm.frames import eager_shuffle_cleanup, preserve_settings
from gridloom.llm.jaccard import drop_near_duplicates, jaccard_join
from gridloom.llm.line_templates import drop_template_lines
from gridloom.llm.tables import read_table
from gridloom.llm.toxicity import drop_toxic, train_toxicity_model
from gridloom.session import build_session
from gridloom.sinks.resumable import input_fingerprint
from gridloom.sinks.revisions import Revisions
from gridloom.workspace import new_scratch_path, scratch_scope


def filter_toxicity(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, and nothing is dropped if there are no labels. Duplicate rows and
    rows with a null id are scored like any other. A score of exactly 0.5 counts as toxic.
    """
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return drop_toxic(docs_df, train_toxicity_model(*training_dfs))


def deduplicate_lines(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines from all but the first document containing them; update ``n_chars``.

    Exact and near duplicates, including duplicate rows, count as one document, so they reach the
    next stage intact instead of being reduced to the lines that differ. Documents made up entirely
    of repeated lines are dropped. Already null or blank texts and rows with null ids are kept.
    """
    packed_df = docs_df.select(struct("*").alias("row"), "doc_id", "text")
    cleaned_df = drop_template_lines(
        packed_df, keep_first=True, find_families=jaccard_join
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs_df.columns:
        n_chars = length("text").cast(docs_df.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    return (
        cleaned_df.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
        .select(
            when(col("n_dropped") > 0, updated_row).otherwise(col("row")).alias("row")
        )
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null texts, texts with no words, rows with a null id and duplicates of a retained row are kept.
    The similarity threshold is inclusive.
    """
    return drop_near_duplicates(docs_df)


def remove_benchmark_leaks(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Rows are checked independently, even if their ids are null or duplicated. Null texts and texts
    with no words are kept.
    """
    return decontaminate(docs_df, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and decoded ``text``.

    A null text becomes an empty string with no tokens. Null ids and duplicate rows are preserved,
    and extra columns are dropped.
    """
    tokenizer = ByteLevelTokenizer()
    encoded_df = bpe.encode(docs_df, tokenizer).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids AS token_ids", "ids"
    )
    return bpe.decode(encoded_df, tokenizer)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def _write_stage(
    stage: Callable[..., DataFrame], df: DataFrame, sf_dir: str, path: str
) -> None:
    """Write a stage's output, then clean up intermediate tables and restore session settings."""
    spark = df.sparkSession
    with scratch_scope(spark), preserve_settings(spark), eager_shuffle_cleanup(spark):
        stage(spark, df, sf_dir).write.parquet(path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, keeping only the final output."""
    docs_df = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        _write_stage(stage, docs_df, sf_dir, path)
        if previous_path:
            FileSystem(spark, previous_path).remove(previous_path)
        docs_df = spark.read.parquet(path)
        previous_path = path
    return docs_df


def run_resumably(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, str]:
    """Like :func:`run`, but checkpoint each stage under ``output_dir`` and return paths by stage.

    A stage's output is committed only once it is complete. A rerun with the same inputs resumes
    after the last completed stage; changed inputs use a separate directory.
    """
    input_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    settings = ([name for name, _ in STAGES], ByteLevelTokenizer().to_json())
    fingerprint = input_fingerprint(
        input_paths, read_table(spark, sf_dir, "benchmark"), settings
    )
    revisions = Revisions(spark, f"{output_dir}/corpus-{fingerprint}")
    stage_paths = {revision.label: revision.path for revision in revisions.completed()}
    docs_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in stage_paths:
            with revisions.drafting(name) as staging_path:
                _write_stage(stage, docs_df, sf_dir, staging_path)
            stage_paths[name] = revisions.completed()[-1].path
        docs_df = spark.read.parquet(stage_paths[name])
    return stage_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many documents each stage kept and where."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus", required=True, help="folder with the Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder that receives each stage's table"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in run_resumably(spark, args.corpus, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
