"""Test physical plan properties that results on small datasets cannot verify."""

import re
from types import SimpleNamespace

import pytest

from gridloom.land.queries import crop_water_balance
from gridloom.reports.queries import technology_data_sheet
from gridloom.structure.queries import energy_network_edges
from gridloom.translation.queries import translate_capital_cost, uniform_demand_profile
from gridloom.workspace import get_checkpoint_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        uniform_demand_profile,
        energy_network_edges,
        crop_water_balance,
        technology_data_sheet,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, odd_dir, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas", plan_of(query(spark, odd_dir))
    )


def test_translation_pushes_down_filters_and_prunes_columns(spark, odd_dir, plan_of):
    plan = plan_of(translate_capital_cost(spark, odd_dir))
    (scan,) = re.findall(r"national_params.parquet\]\n(.*\n.*)", plan)
    assert (
        "EqualTo(param,CapitalCost)" in scan
        and "LessThanOrEqual(model_year,2050)" in scan
    )
    assert not re.search("timeslice|fuel|sent_at|line_id", scan)
    assert not re.search("Window|SortAggregate", plan)


def test_all_translated_parameters_share_one_scan(spark, odd_dir, plan_of):
    plan = plan_of(technology_data_sheet(spark, odd_dir))
    assert (
        plan.count("national_params.parquet") == plan.count("base_params.parquet") == 1
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
