"""Tests for the query plans the scenario store uses to write pages."""

import pytest
from pyspark.sql import DataFrameWriter

from gridloom.sources.tables import Tables
from gridloom.store import queries
from gridloom.store.scenarios import ScenarioStore


@pytest.fixture
def page_plans(monkeypatch, capsys) -> list[str]:
    """Capture each page write's output ordering (first line), followed by its physical plan."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        if path.endswith("/pages"):
            ordering = (
                writer._df._jdf.queryExecution()
                .sparkPlan()
                .outputOrdering()
                .mkString(", ")
            )
            writer._df.explain()
            plans.append(f"{ordering}\n{capsys.readouterr().out}")
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_bundles_are_not_sorted_after_year_expansion(spark, odd_dir, page_plans):
    queries.publish_scenario(spark, odd_dir)
    (plan,) = (plan for plan in page_plans if "flatten(" in plan)
    assert plan.startswith("folder#")
    assert "Sort [" not in plan.partition("flatten(")[0]


def test_concurrent_writers_reuse_materialized_members_and_ratios(
    spark, odd_dir, monkeypatch, capsys
):
    publish_calls = []
    monkeypatch.setattr(
        ScenarioStore, "publish", lambda *args: publish_calls.append(args)
    )
    queries.publish_scenarios_together(spark, odd_dir)
    assert len(publish_calls) == 3
    for *_, members_df, _, ratios_df in publish_calls:
        members_df.explain()
        ratios_df.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_entries_are_converted_only_on_schema_mismatch(
    spark, odd_dir, tmp_path, page_plans
):
    documents_df = Tables(spark, odd_dir)["store_docs"]
    ScenarioStore(spark, f"{tmp_path}/same").load(documents_df)
    assert "transform(" not in "".join(page_plans)

    swapped_fields_expr = "array(named_struct('v', 2, 'c', array('R', 'T'))) AS entries"
    single_doc_df = documents_df.filter("scenario IS NOT NULL").limit(1).drop("entries")
    store = ScenarioStore(spark, f"{tmp_path}/other")
    store.load(single_doc_df.selectExpr("*", swapped_fields_expr))
    assert store.entries().select("technology", "val").collect() == [("T", 2.0)]
