"""Test a scenario store in which many small groups share data files."""

import pytest

from gridloom.store.scenarios import ScenarioStore
from tests.support import create_df, rows


def create_documents_df(spark, doc_ids, value):
    entries = [{"c": ["R", "T", "F", "1", "2022"], "v": value}]
    documents = [
        (doc_id, f"m{doc_id}", "dry", "Ratio", None, entries) for doc_id in doc_ids
    ]
    return create_df(spark, "store_docs", documents)


@pytest.fixture
def store(spark, tmp_path):
    sets_df = create_df(
        spark, "store_docs", [(-1, "m0", None, "YEAR", [{"code": "2022"}], None)]
    )
    scenario_store = ScenarioStore(spark, str(tmp_path))
    scenario_store.load(create_documents_df(spark, range(100), 1.0).union(sets_df))
    return scenario_store


def test_groups_sharing_a_file_are_replaced_and_restored_independently(spark, store):
    assert len(store.pages().inputFiles()) <= 5
    assert rows(store.set_members("m0"), "code") == [("2022",)]
    original_entries = rows(store.entries())
    store.load(create_documents_df(spark, range(70), 2.0))
    store.load(create_documents_df(spark, [0], 3.0))
    values = [3.0] + [2.0] * 69 + [1.0] * 30
    expected = sorted((f"m{doc_id}", value) for doc_id, value in enumerate(values))
    assert sorted(rows(store.entries(), "model_name", "val")) == expected
    assert [pages_df.count() for pages_df in store.changed_pages(1)] == [70, 70]
    assert rows(store.changed_scenarios(2), "doc_name") == [("Ratio",), ("YEAR",)]
    store.restore(1)
    assert rows(store.entries()) == original_entries
