"""Impute the crop yields missing from cluster files.

A yield is modelled as the mean yield of its crop combination (``level``) times a factor for the
cluster's water availability. The factor is a quadratic regression with separate coefficients for
rain-fed and irrigated farming, because precipitation matters only to rain-fed crops.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.joins import Lookup
from gridloom.sinks.csv_folders import write_report
from gridloom.sinks.revisions import Revisions, current_folder
from gridloom.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

CELL_KEY = ["country", "cluster_id", "combo"]

_WATER_FEATURES = {
    "precip": "precip",
    "evap": "evap",
    "deficit": "deficit",
    "sufficiency": "try_divide(evap, evap + deficit)",
}
_MAX_Z_SCORE = 3


def _finite_or_null(expr: str) -> str:
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"


def _with_features(
    measures: DataFrame, levels: Lookup, stats_df: DataFrame
) -> DataFrame:
    """Add ``level`` and ``features``. Unseen combinations fall back to the global mean yield.

    Water features are standardised and clipped; missing values are imputed with the mean.
    """
    stats = stats_df.first()
    scaled_exprs = []
    for name, expr in _WATER_FEATURES.items():
        mean, stddev = (f"double('{value or 0}')" for value in stats[name])
        z_score = _finite_or_null(f"try_divide({expr} - {mean}, {stddev})")
        clipped = (
            f"least(greatest(coalesce({z_score}, 0), -{_MAX_Z_SCORE}), {_MAX_Z_SCORE})"
        )
        scaled_exprs.append(f"{clipped} AS scaled_{name}")
    terms = [
        "1D",
        *(
            f"pow(scaled_{name}, {power})"
            for name in _WATER_FEATURES
            for power in (1, 2)
        ),
    ]
    feature_exprs = [
        f"IF(water_kind {op} 'R', {term}, 0)" for op in ("=", "<>") for term in terms
    ]
    return (
        levels.attach_to(measures, ["combo"], ["country", "cluster_id"], "left")
        .fillna(stats["level"], ["level"])
        .selectExpr("*", *scaled_exprs)
        .withColumn(
            "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
        )
    )


@dataclass(frozen=True)
class YieldModel:
    """Mean yields per combination, one row of training statistics, and the water regression."""

    levels: Lookup
    ranges: DataFrame
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "YieldModel":
        """Fit the model on aligned cluster measures, all of which must have a finite yield."""
        level_expr = f"greatest({_finite_or_null('avg(crop_yield)')}, 0) AS level"
        stat_exprs = [
            f"struct(avg({_finite_or_null(expr)}) mean, stddev_pop({_finite_or_null(expr)}) spread) AS {name}"
            for name, expr in _WATER_FEATURES.items()
        ]
        levels, stats_df = run_concurrently(
            train_df.sparkSession,
            lambda: Lookup(train_df.groupBy("combo").agg(F.expr(level_expr))),
            lambda: materialize(train_df.selectExpr(level_expr, *stat_exprs)),
        )
        labelled_df = _with_features(train_df, levels, stats_df).selectExpr(
            "features",
            "coalesce(try_divide(crop_yield, level), 1) AS label",
            "level + 1e-12 AS weight",
        )
        estimator = LinearRegression(weightCol="weight", regParam=1e-4, solver="normal")
        return cls(levels, stats_df, estimator.fit(labelled_df))

    def predict(self, measures: DataFrame) -> DataFrame:
        """Add a non-negative ``predicted`` yield column."""
        scored = self.regression.transform(
            _with_features(measures, self.levels, self.ranges)
        )
        prediction_expr = f"round(greatest({_finite_or_null('level * prediction')}, 0), 6) AS predicted"
        return scored.selectExpr(*measures.columns, prediction_expr)

    def save(self, path: str) -> None:
        run_concurrently(
            self.ranges.sparkSession,
            lambda: self.levels.rows.write.parquet(f"{path}/levels"),
            lambda: self.ranges.write.parquet(f"{path}/ranges"),
            lambda: self.regression.save(f"{path}/regression"),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "YieldModel":
        """Load the latest model saved by :func:`impute_yields`."""
        revision_dir = current_folder(spark, model_dir)
        return cls(
            Lookup(spark.read.parquet(f"{revision_dir}/levels")),
            spark.read.parquet(f"{revision_dir}/ranges"),
            LinearRegressionModel.load(f"{revision_dir}/regression"),
        )


def impute_yields(measures: DataFrame, model_dir: str) -> DataFrame:
    """Return a ``predicted`` yield for all cells with a missing yield and the ``held_out`` cells.

    Clusters whose id ends in 0 or 5 are held out of training. The model and its holdout error are
    saved as a new revision of ``model_dir``. If there is no training data, predictions are null.
    """
    spark = measures.sparkSession
    is_held_out = F.expr(
        "crop_yield IS NOT NULL AND right(cluster_id, 1) IN ('0', '5')"
    )
    cells = materialize(measures.withColumn("held_out", is_held_out))
    train_df = cells.filter(
        f"NOT held_out AND {_finite_or_null('crop_yield')} IS NOT NULL"
    )
    inference_df = cells.filter("held_out OR crop_yield IS NULL")
    if train_df.isEmpty():
        log.warning("the cluster files have no yield to learn from")
        return inference_df.selectExpr(
            *CELL_KEY, "held_out", "crop_yield", "double(NULL) AS predicted"
        )

    model = YieldModel.fit(train_df)
    predictions = model.predict(inference_df).select(
        *CELL_KEY, "held_out", "crop_yield", "predicted"
    )
    metrics = predictions.filter("held_out").selectExpr(
        "count(*) AS n_held_out",
        "avg(abs(predicted - crop_yield)) AS mean_absolute_error",
    )
    with Revisions(spark, model_dir).drafting() as staging_dir:
        run_concurrently(
            spark,
            lambda: model.save(staging_dir),
            lambda: write_report(metrics, staging_dir, "error"),
        )
    return predictions
