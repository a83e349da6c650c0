"""Tests for bundles and the scenario store."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from gridloom.catalog import INPUT_RATIO
from gridloom.cli import main
from gridloom.dataset import explode_years
from gridloom.filesystem import FileSystem
from gridloom.settings import Settings
from gridloom.sinks.revisions import Revisions
from gridloom.store.comparison import compare_versions
from gridloom.store.scenarios import (
    ConflictError,
    ScenarioStore,
    UnknownModelError,
    UnknownRevisionError,
)
from gridloom.structure.chains import edges_to_ratio_rows
from gridloom.workspace import run_concurrently
from tests.support import (
    SPARK_EXCEPTIONS,
    fail_once,
    read_all_files,
    create_df,
    rows,
    write_files,
)

EDGES_SCHEMA = "side string, technology string, fuel string, op_mode int, val double"
MEMBERS_SCHEMA = (
    "set_name string, code string, position int, descr string, color string"
)


@pytest.fixture
def ratios(spark):
    """Return input ratios for four edges over five years (20 rows once exploded)."""
    edges = [("in", name, "GAS", mode, 1.5) for name in "BA" for mode in (10, 2)]
    return edges_to_ratio_rows(
        create_df(spark, EDGES_SCHEMA, edges),
        Settings(years=[2030, 2022, 2023, 2024, 2025]),
    )


@pytest.fixture
def store(spark, tmp_path):
    entries = [{"c": ["R", "T", "F", "1", "2022"], "v": 2.0}]
    documents = [
        (1, "demo", "baseline", INPUT_RATIO, None, entries),
        (2, "demo", "policy", "OutputActivityRatio", None, entries),
        (3, "other", None, "COMMODITY", [{"code": "OLD"}], None),
    ]
    scenario_store = ScenarioStore(spark, str(tmp_path), bundle_size=3)
    scenario_store.load(create_df(spark, "store_docs", documents))
    return scenario_store


def test_publish_is_atomic_and_idempotent(spark, store, ratios, monkeypatch):
    members_df = create_df(
        spark, MEMBERS_SCHEMA, [("FUEL", f"F{i}", -i) for i in range(7)]
    )
    summary_before = rows(store.summary())
    files_before = set(store.pages("NOT scenario <=> 'policy'").inputFiles())

    def publish(model="demo"):
        return store.publish(model, "policy", members_df, ["FUEL", "YEAR"], ratios)

    with pytest.raises(UnknownModelError):
        publish("absent")
    fail_once(monkeypatch, Revisions, "publish", after=False)
    with pytest.raises(InterruptedError):
        publish()
    assert rows(store.summary()) == summary_before

    assert publish() == {"COMMODITY": "inserted", "YEAR": "skipped"}
    assert publish() == {"COMMODITY": "replaced", "YEAR": "skipped"}
    assert rows(store.summary()) == [
        ("demo", "baseline", INPUT_RATIO, 1, 1, 2.0),
        ("demo", "policy", INPUT_RATIO, 7, 20, 30.0),
        ("demo", None, "COMMODITY", 1, 7, None),
        ("other", None, "COMMODITY", 1, 1, None),
    ]
    assert files_before <= set(store.pages().inputFiles())
    stored_df = store.set_members().filter(col("model_name") == "demo")
    assert rows(stored_df, "member_no", "code") == [
        (i, f"F{7 - i}") for i in range(1, 8)
    ]


def test_replace_does_not_read_or_rewrite_other_groups(spark, store, ratios):
    other_groups = f"NOT (scenario <=> 'policy' AND doc_name = '{INPUT_RATIO}')"
    files_before = sorted(store.pages().inputFiles())
    for doc_id in range(38):
        store.load(
            create_df(
                spark, "store_docs", [(doc_id, "demo", "policy", INPUT_RATIO, None, [])]
            )
        )
    param_df = explode_years(ratios).withColumn("position", col("model_year"))
    store.replace_parameter("demo", "policy", INPUT_RATIO, param_df)
    assert store.entries(f"NOT {other_groups}").count() == 20
    store.replace_parameter("demo", "policy", INPUT_RATIO, param_df.limit(0))
    assert store.entries(f"NOT {other_groups}").isEmpty()

    assert sorted(store.pages(other_groups).inputFiles()) == files_before
    baseline_df = store.entries("scenario = 'baseline'")
    assert len(baseline_df.inputFiles()) == 1
    assert rows(baseline_df) == [
        ("demo", "baseline", INPUT_RATIO, "R", "T", "F", "1", "2022", 2.0)
    ]


def test_metadata_lookups_and_publish_do_not_read_existing_pages(spark, store, ratios):
    initial_revision = store.revision
    # Corrupt every stored page so that any attempt to read one fails.
    for uri in store.pages().inputFiles():
        Path(uri.removeprefix("file:")).write_bytes(b"torn")
    assert store.has_model("other") and not store.has_model("absent")
    assert store.set_outcomes("other", ["FUEL"]) == {"COMMODITY": "replaced"}

    members_df = create_df(spark, MEMBERS_SCHEMA, [("FUEL", "GAS", 1)])
    outcomes = store.publish("demo", "policy", members_df, ["FUEL", "YEAR"], ratios)
    assert outcomes == {"COMMODITY": "inserted", "YEAR": "skipped"}
    assert rows(store.set_members("demo"), "code") == [("GAS",)]
    assert rows(store.changes(since=initial_revision)) == [
        ("demo", "baseline", INPUT_RATIO, "kept", 1, 1),
        ("demo", "policy", INPUT_RATIO, "inserted", None, 20),
        ("demo", "policy", "OutputActivityRatio", "emptied", 1, None),
        ("demo", None, "COMMODITY", "inserted", None, 1),
        ("other", None, "COMMODITY", "kept", 1, 1),
    ]
    with pytest.raises(SPARK_EXCEPTIONS):
        store.set_members("other").collect()


def test_upserting_empty_set_keeps_set_and_previous_revision(spark, store):
    initial_revision = store.revision
    store.upsert_sets("other", create_df(spark, MEMBERS_SCHEMA, []), ["FUEL"])
    assert store.set_members().isEmpty()
    assert store.set_outcomes("demo", ["FUEL"]) == {"COMMODITY": "inserted"}
    changed_df = store.changes(since=initial_revision).filter("outcome <> 'kept'")
    assert rows(changed_df) == [("other", None, "COMMODITY", "replaced", 1, 0)]
    assert rows(store.pages("scenario IS NULL", initial_revision), "members.code") == [
        (["OLD"],)
    ]


def test_emptying_last_parameter_removes_model(spark, tmp_path, ratios):
    store = ScenarioStore(spark, str(tmp_path))
    assert store.revision == 0 and not store.has_model("demo")
    param_df = explode_years(ratios).withColumn("position", col("model_year"))
    store.replace_parameter("demo", "dry", INPUT_RATIO, param_df)
    assert store.has_model("demo")
    store.replace_parameter("demo", "dry", INPUT_RATIO, param_df.limit(0))
    assert not store.has_model("demo")


def test_restore_reuses_existing_pages_and_is_reversible(
    spark, store, ratios, tmp_path
):
    initial_revision = store.revision
    entries_before = rows(store.entries())
    files_before = store.entries().inputFiles()
    store.publish(
        "demo",
        "policy",
        create_df(spark, MEMBERS_SCHEMA, [("FUEL", "GAS", 1)]),
        ["FUEL"],
        ratios,
    )
    published_revision = store.revision
    published_summary = rows(store.summary())

    restore_args = [
        "restore",
        "--store",
        str(tmp_path),
        "--model",
        "demo",
        "--revision",
    ]
    main([*restore_args, str(initial_revision), "--scenario", "policy"])
    assert rows(store.entries()) == entries_before
    assert sorted(store.entries().inputFiles()) == sorted(files_before)
    assert rows(store.set_members("demo"), "code") == [("GAS",)]

    store.restore(published_revision)
    assert rows(store.summary()) == published_summary
    main([*restore_args, "0"])
    assert store.has_model("other") and not store.has_model("demo")
    with pytest.raises(UnknownRevisionError):
        store.restore(store.revision + 1)


def test_compare_and_incremental_export_read_only_changed_data(spark, store, tmp_path):
    initial_revision = store.revision
    assert store.changed_scenarios(initial_revision).isEmpty()
    assert compare_versions(*store.changed_pages(initial_revision)).isEmpty()
    export_args = [
        "export-store",
        "--store",
        str(tmp_path),
        "--output",
        str(tmp_path / "export"),
    ]
    main([*export_args, "--since", str(initial_revision)])

    entries = [{"c": ["R", "T", "F", "1", "2022"], "v": 3.0}]
    store.load(
        create_df(
            spark, "store_docs", [(9, "demo", "baseline", INPUT_RATIO, None, entries)]
        )
    )
    diff_df = compare_versions(*store.changed_pages(initial_revision))
    assert rows(diff_df, "outcome", "old_val", "new_val") == [("changed", 2.0, 3.0)]
    assert len(diff_df.inputFiles()) == 2
    main([*export_args, "--since", str(initial_revision)])
    datasets = tmp_path.glob("export/*/datasets/*/*")
    assert [dataset.name for dataset in datasets] == ["scenario-baseline"]

    store.upsert_sets(
        "demo", create_df(spark, MEMBERS_SCHEMA, [("FUEL", "GAS", 1)]), ["FUEL"]
    )
    affected_scenarios = rows(
        store.changed_scenarios(store.revision - 1), "model_name", "scenario"
    )
    assert set(affected_scenarios) == {
        ("demo", "baseline"),
        ("demo", "policy"),
        ("demo", None),
    }


def count_files_per_group(store: ScenarioStore) -> list[int]:
    counts = sorted(
        Counter(Path(uri).parent for uri in store.pages().inputFiles()).values()
    )
    assert counts == sorted(count for (count,) in rows(store.groups(), "n_files"))
    return counts


@pytest.mark.usefixtures("as_if_large")
def test_publish_writes_one_file_per_group(spark, store, ratios):
    members_df = create_df(
        spark, MEMBERS_SCHEMA, [("FUEL", f"F{i}", i) for i in range(20)]
    )
    store.publish("demo", "policy", members_df, ["FUEL"], ratios)
    assert count_files_per_group(store) == [1] * 4


def set_input_ratio(
    store, scenario: str, value: float, based_on: int | None = None
) -> None:
    """Replace a scenario's input ratios with a single entry."""
    key_schema = "region_code string, technology string, fuel string, op_mode int, model_year int"
    row = ("R", "T", "F", 1, 2022, value, 0)
    param_df = create_df(
        store.groups().sparkSession, f"{key_schema}, val double, position int", [row]
    )
    store.replace_parameter("demo", scenario, INPUT_RATIO, param_df, based_on)


def get_input_ratios(store) -> dict[str, float]:
    return dict(rows(store.entries(col("doc_name") == INPUT_RATIO), "scenario", "val"))


def inject_concurrent_write(monkeypatch, concurrent_write) -> None:
    """Run `concurrent_write` after the next writer builds its manifest but before it publishes."""
    original_publish = Revisions.publish

    def delayed_publish(*args):
        monkeypatch.setattr(Revisions, "publish", original_publish)
        concurrent_write()
        return original_publish(*args)

    monkeypatch.setattr(Revisions, "publish", delayed_publish)


def test_concurrent_writers_all_commit(spark, store, tmp_path):
    ratio_by_scenario = {"wet": 3.0, "dry": 4.0, "warm": 5.0}
    run_concurrently(
        spark,
        *(partial(set_input_ratio, store, *item) for item in ratio_by_scenario.items()),
    )
    assert get_input_ratios(store) == {"baseline": 2.0, **ratio_by_scenario}
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"rev-00000{n}" for n in "1234"
    ]


def test_commit_retry_reuses_pages_and_preserves_concurrent_write(
    store, monkeypatch, written_rows
):
    inject_concurrent_write(monkeypatch, partial(set_input_ratio, store, "dry", 4.0))
    set_input_ratio(store, "baseline", 3.0, based_on=1)
    assert get_input_ratios(store) == {"baseline": 3.0, "dry": 4.0}
    assert sum(path.endswith("/pages") for path in written_rows) == 2

    inject_concurrent_write(monkeypatch, partial(set_input_ratio, store, "dry", 5.0))
    store.restore(1, "scenario = 'baseline'")
    assert get_input_ratios(store) == {"baseline": 2.0, "dry": 5.0}


def test_write_based_on_stale_parameter_raises_conflict(store, monkeypatch, tmp_path):
    inject_concurrent_write(
        monkeypatch, partial(set_input_ratio, store, "baseline", 4.0)
    )
    with pytest.raises(ConflictError, match="replaced after revision 1"):
        set_input_ratio(store, "baseline", 3.0, based_on=1)
    assert (
        get_input_ratios(store) == {"baseline": 4.0}
        and len(list(tmp_path.iterdir())) == 2
    )


def test_claim_fails_if_target_is_created_after_existence_check(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path, {"_ours/file": "ours", "_theirs/file": "theirs"})
    original_exists = FileSystem.exists

    def exists_with_race(fs, path):
        monkeypatch.setattr(FileSystem, "exists", original_exists)
        fs.claim(f"{tmp_path}/_theirs", path)
        return False

    monkeypatch.setattr(FileSystem, "exists", exists_with_race)
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).claim(
            f"{tmp_path}/_ours", f"{tmp_path}/target"
        )
    assert read_all_files(tmp_path) == {"_ours/file": "ours", "target/file": "theirs"}
