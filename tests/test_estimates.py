"""Test approximate aggregates against exact results, and ML models against holdout data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from gridloom.catalog import NATIONAL_KEY
from gridloom.land.queries import load_cluster_files
from gridloom.learning import regimes, targets, yields
from gridloom.reports.queries import approx_model_size, approx_value_quantiles
from gridloom.sinks.revisions import current_folder
from gridloom.sources.sql import NATIONAL_LINES
from gridloom.sources.tables import Tables
from gridloom.translation.crosswalk import technology_labels
from gridloom.workspace import materialize
from tests.support import create_df, rows, run_duckdb_sql


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def measures(tables):
    return materialize(load_cluster_files(tables).measures())


@pytest.fixture(params=["given", "untidy"])
def folder(request, tables, odd_dir):
    return tables.folder if request.param == "given" else odd_dir


def read_report(spark, folder, name):
    path = f"{current_folder(spark, str(folder))}/reports/{name}"
    return spark.read.csv(path, header=True, inferSchema=True).collect()


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    query = f"""SELECT param, model_year, list(val ORDER BY val) AS ordered
                    FROM ({NATIONAL_LINES}) WHERE val IS NOT NULL GROUP BY ALL"""
    groups = run_duckdb_sql(folder, query).to_pylist()
    exact = {
        (group["param"], group["model_year"]): group["ordered"] for group in groups
    }
    actual = rows(approx_value_quantiles(spark, folder))
    assert len(actual) == len(exact)
    for param, year, count, min_value, max_value, *quantiles in actual:
        values = exact[param, year]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = count / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    query = f"""
        SELECT country, param, count(*), count(DISTINCT country || '/' || technology),
               count(DISTINCT ({", ".join(NATIONAL_KEY)}))
        FROM national_params GROUP BY CUBE (country, param)"""
    count_rows = [
        tuple(row.values()) for row in run_duckdb_sql(folder, query).to_pylist()
    ]
    exact = {row[:2]: row[2:] for row in count_rows}
    actual = rows(approx_model_size(spark, folder))
    assert len(actual) == len(exact)
    for country, param, row_count, *estimates in actual:
        assert row_count == exact[country, param][0]
        assert estimates == pytest.approx(exact[country, param][1:], rel=0.05, abs=2)


def test_suggested_targets_are_accurate_and_reproducible_from_saved_model(
    spark, tables, tmp_path
):
    suggestions_df = targets.suggest_targets(
        tables.national(), tables["crosswalk"], str(tmp_path)
    )
    columns = [*targets.TECHNOLOGY_KEY, *targets.LABEL_COLUMNS]
    labels = set(rows(technology_labels(tables["crosswalk"]), *columns))
    holdout = rows(suggestions_df.where("held_out"), *columns)
    accuracy = sum(row in labels for row in holdout) / len(holdout)
    assert len(holdout) >= 50 and accuracy > 0.8
    assert read_report(spark, tmp_path, "accuracy") == [(len(holdout), accuracy)]

    saved_model = PipelineModel.load(f"{current_folder(spark, str(tmp_path))}/model")
    predictions_df = targets.predict(
        saved_model, targets.build_technology_features(tables.national())
    )
    assert set(rows(suggestions_df, *columns)) <= set(rows(predictions_df, *columns))


def test_water_regimes_are_compact_and_independent_of_partitioning(
    spark, measures, tmp_path
):
    actual = rows(regimes.cluster_water_regimes(measures, str(tmp_path)))
    points, labels = np.array([row[2:5] for row in actual]), np.array(
        [row[5] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.3 * (points**2).sum()
    assert sum(
        row.n_clusters for row in read_report(spark, tmp_path, "regime_means")
    ) == len(actual)

    repartitioned = rows(
        regimes.cluster_water_regimes(measures.repartition(5), str(tmp_path))
    )
    assert [row[5] for row in repartitioned] == list(labels)


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_clustering_handles_fewer_distinct_points_than_regimes(spark, tmp_path, kinds):
    schema = (
        "country string, cluster_id string, precip double, evap double, deficit double"
    )
    clusters = [("AAA", str(n), *[1.0 + (n % kinds) ** 2] * 3) for n in range(12)]
    regimes_df = regimes.cluster_water_regimes(
        create_df(spark, schema, clusters), str(tmp_path)
    )
    assert (
        len(set(rows(regimes_df, "regime")))
        == len(set(rows(regimes_df, "regime", "precip")))
        == kinds
    )


def test_imputed_yields_outperform_per_combo_mean_baseline(spark, measures, tmp_path):
    imputed_df = yields.impute_yields(measures, str(tmp_path))
    result = imputed_df.toPandas()
    cells = measures.toPandas()
    training = cells[~cells.cluster_id.str[-1].isin(["0", "5"])]
    holdout = result[result.held_out]
    combo_means = holdout.combo.map(training.groupby("combo").crop_yield.mean())
    baseline_mae = (
        (combo_means.fillna(training.crop_yield.mean()) - holdout.crop_yield)
        .abs()
        .mean()
    )
    mae = (holdout.predicted - holdout.crop_yield).abs().mean()

    assert len(holdout) >= 200 and mae <= 0.75 * baseline_mae
    assert (~result.held_out).sum() == cells.crop_yield.isna().sum()
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()
    assert read_report(spark, tmp_path, "error")[
        0
    ].mean_absolute_error == pytest.approx(mae)

    predictions_df = yields.YieldModel.load(spark, str(tmp_path)).predict(measures)
    columns = [*yields.CELL_KEY, "predicted"]
    assert set(rows(imputed_df, *columns)) <= set(rows(predictions_df, *columns))


def test_training_handles_dirty_data(spark, odd_dir, tmp_path):
    dirty_tables = Tables(spark, odd_dir)
    output_dir = str(tmp_path)
    cells_df = materialize(load_cluster_files(dirty_tables).measures())
    assert all(
        value >= 0
        for (value,) in rows(yields.impute_yields(cells_df, output_dir), "predicted")
    )
    assert set(
        rows(regimes.cluster_water_regimes(cells_df, output_dir), "regime")
    ) <= set(zip(range(6)))
    suggestions_df = targets.suggest_targets(
        dirty_tables.national(), dirty_tables["crosswalk"], output_dir
    )
    assert set(rows(suggestions_df, *targets.LABEL_COLUMNS)) <= set(
        rows(dirty_tables["crosswalk"], *targets.LABEL_COLUMNS)
    )


def test_predictions_are_null_without_training_data(tables, measures, tmp_path):
    output_dir = str(tmp_path)
    empty_crosswalk_df = tables["crosswalk"].where("false")
    suggestions_df = targets.suggest_targets(
        tables.national(), empty_crosswalk_df, output_dir
    )
    assert set(rows(suggestions_df, "held_out", *targets.LABEL_COLUMNS)) == {
        (False, None, None)
    }
    single_cluster_df = measures.where("country = 'QZA' AND cluster_id = '10'")
    assert set(
        rows(yields.impute_yields(single_cluster_df, output_dir), "predicted")
    ) == {(None,)}
    assert regimes.cluster_water_regimes(measures.where("false"), output_dir).isEmpty()
