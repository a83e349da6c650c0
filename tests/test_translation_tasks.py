"""Tests that translation scales its partition count with the input size."""

import pytest

from gridloom.operators import relational
from gridloom.sources.tables import Tables
from gridloom.translation.figures import translate_parameters
from tests.support import assert_rows_equal, rows


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_results_are_independent_of_partition_count(
    spark, odd_dir, monkeypatch, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    tables = Tables(spark, odd_dir)
    inputs = (tables.national(), tables["crosswalk"], tables.base_params())
    expected = rows(translate_parameters(*inputs))
    monkeypatch.setattr(
        relational, "ROWS_PER_PARTITION", tables.national().count() // 8
    )
    translated_df = translate_parameters(*inputs)
    assert translated_df.rdd.getNumPartitions() >= 8
    assert_rows_equal(translated_df, expected)


def test_per_table_plans_match_combined_plan_results(spark, odd_dir, monkeypatch):
    tables = Tables(spark, odd_dir)
    inputs = (tables.national(), tables["crosswalk"], tables.base_params())
    combined_df = translate_parameters(*inputs)
    monkeypatch.setattr(
        relational, "ROWS_PER_PARTITION", tables.national().count() // 8
    )
    per_table_df = translate_parameters(*inputs, by_table=True)
    assert per_table_df.dtypes == combined_df.dtypes
    assert_rows_equal(per_table_df, rows(combined_df))
