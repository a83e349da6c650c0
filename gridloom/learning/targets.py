"""Predict a crosswalk class and target for unmapped national technologies.

Technology codes differ by country but share a few stems, and similar technologies have similar
parameter values. A naive Bayes classifier learns both signals from the existing crosswalk entries.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    json_tuple,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    upper,
)

from gridloom.sinks.csv_folders import write_report
from gridloom.sinks.revisions import Revisions
from gridloom.translation.crosswalk import technology_labels
from gridloom.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

TECHNOLOGY_KEY = ["country", "technology"]
LABEL_COLUMNS = ["tech_class", "target_code"]

_STEM_LENGTHS = (3, 4)


def build_technology_features(national: DataFrame) -> DataFrame:
    """Return each national technology with its ``first_line`` and feature tokens (``traits``).

    The tokens are the letter n-grams of its code, its parameter names, and the order of
    magnitude of each parameter.
    """
    parameters = (
        national.filter("technology IS NOT NULL")
        .groupBy(*TECHNOLOGY_KEY, "param")
        .agg(
            F.min("line_id").alias("first_line"),
            expr("floor(log2(max(val))) AS magnitude"),
        )
    )
    technologies = parameters.groupBy(*TECHNOLOGY_KEY).agg(
        F.min("first_line").alias("first_line"),
        expr(
            "flatten(collect_list(array(param, concat_ws(':', param, magnitude)))) AS figures"
        ),
    )
    letters = upper(regexp_replace("technology", r"\P{L}", ""))
    ngrams = [
        regexp_extract_all(letters, lit(f"(?=(.{{{size}}}))")) for size in _STEM_LENGTHS
    ]
    return technologies.select(
        *TECHNOLOGY_KEY, "first_line", concat("figures", *ngrams).alias("traits")
    )


def train_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit the classifier on rows of ``traits``, ``tech_class`` and ``target_code``."""
    stages = [
        StringIndexer(inputCol="pair", outputCol="label"),
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=1 << 13, binary=True
        ),
        NaiveBayes(smoothing=0.02, probabilityCol=""),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("pair", to_json(struct(*LABEL_COLUMNS)))
    )


def predict(model: PipelineModel, technologies: DataFrame) -> DataFrame:
    """Add the predicted ``tech_class`` and ``target_code`` to rows with a ``traits`` column."""
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="pair", labels=model.stages[0].labels
    )
    predictions = PipelineModel([*model.stages[1:], label_decoder]).transform(
        technologies
    )
    return predictions.select(
        *technologies.columns, json_tuple("pair", *LABEL_COLUMNS).alias(*LABEL_COLUMNS)
    )


def suggest_targets(
    national: DataFrame, crosswalk: DataFrame, model_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict a class and target for all unmapped technologies and the ``held_out`` mapped ones.

    A mapped technology is held out of training if its first line id is a multiple of
    ``hold_out_every``. The model and its holdout accuracy are saved as a new revision of
    ``model_dir``. If there is no training data, the predictions are null.
    """
    spark = national.sparkSession
    labels = technology_labels(crosswalk)
    mapped_keys = labels.select(
        *TECHNOLOGY_KEY, lit(True).alias("is_mapped")
    ).distinct()
    features_df = materialize(
        build_technology_features(national)
        .join(mapped_keys, TECHNOLOGY_KEY, "left")
        .fillna(False, ["is_mapped"])
        .withColumn(
            "held_out", expr(f"is_mapped AND first_line % {hold_out_every} = 0")
        )
    )
    train_df = features_df.filter("is_mapped AND NOT held_out")
    inference_df = features_df.filter("held_out OR NOT is_mapped")
    if train_df.isEmpty():
        log.warning("the crosswalk maps no technology to learn from")
        return inference_df.selectExpr(
            *TECHNOLOGY_KEY,
            "held_out",
            *(f"string(NULL) AS {name}" for name in LABEL_COLUMNS),
        )

    model = train_classifier(materialize(train_df.join(labels, TECHNOLOGY_KEY)))
    predictions = predict(model, inference_df).select(
        *TECHNOLOGY_KEY, "held_out", *LABEL_COLUMNS
    )
    metrics = (
        predictions.filter("held_out")
        .join(labels.withColumn("hit", lit(1)), TECHNOLOGY_KEY + LABEL_COLUMNS, "left")
        .selectExpr(
            "count(*) AS n_held_out", "try_divide(count(hit), count(*)) AS accuracy"
        )
    )
    with Revisions(spark, model_dir).drafting() as staging_dir:
        run_concurrently(
            spark,
            lambda: model.save(f"{staging_dir}/model"),
            lambda: write_report(metrics, staging_dir, "accuracy"),
        )
    return predictions
