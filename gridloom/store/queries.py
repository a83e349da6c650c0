"""Store jobs over a folder of Parquet tables. Each job writes to its own copy of the store."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridloom.catalog import INPUT_RATIO, OUTPUT_RATIO
from gridloom.functions.literals import constant_table
from gridloom.sinks.revisions import Revisions, current_folder
from gridloom.sources.tables import Tables
from gridloom.store import comparison
from gridloom.store.scenarios import ScenarioStore, UnknownModelError
from gridloom.structure.chains import edges_to_ratio_rows
from gridloom.structure.energy import EnergyNetwork
from gridloom.structure.queries import load_spec
from gridloom.structure.sets import FRESH_SET_NAMES, build_fresh_sets
from gridloom.workspace import (
    materialize,
    resolve_output_dir,
    new_scratch_path,
    run_concurrently,
)

log = logging.getLogger(__name__)


def _copy_store(tables: Tables) -> ScenarioStore:
    store = ScenarioStore(tables.spark, new_scratch_path(tables.spark, "store"))
    store.load(tables["store_docs"])
    return store


def _publish_to_store_copy(
    tables: Tables, model: str, *scenarios: str
) -> tuple[ScenarioStore, int]:
    """Publish a fresh model to scenarios in a store copy; return the copy and prior revision."""
    spec = load_spec(tables)
    network, store = run_concurrently(
        tables.spark,
        lambda: EnergyNetwork.generate(tables["country_nodes"], spec).materialized(),
        lambda: _copy_store(tables),
    )
    members, edges, base_revision = (
        build_fresh_sets(network.members(), spec),
        network.edges(),
        store.revision,
    )
    if len(scenarios) > 1:
        materialize_tasks = (partial(materialize, df) for df in (members, edges))
        members, edges = run_concurrently(tables.spark, *materialize_tasks)
    publish_args = (members, FRESH_SET_NAMES, edges_to_ratio_rows(edges))
    writers = (
        partial(store.publish, model, scenario, *publish_args) for scenario in scenarios
    )
    try:
        run_concurrently(tables.spark, *writers)
    except UnknownModelError as error:
        log.warning("nothing was published: %s", error)
    return store, base_revision


def publish_scenario(
    spark: SparkSession, sf_dir: str, model: str = "atlas", scenario: str = "policy"
) -> DataFrame:
    """Publish a fresh model to one scenario and return the resulting store summary."""
    store, _ = _publish_to_store_copy(Tables(spark, sf_dir), model, scenario)
    return store.summary()


def publish_scenarios_together(
    spark: SparkSession,
    sf_dir: str,
    model: str = "atlas",
    scenarios: Sequence[str] = ("policy", "drought", "trial"),
) -> DataFrame:
    """Publish to several scenarios concurrently, one writer each, and return the store summary."""
    store, _ = _publish_to_store_copy(Tables(spark, sf_dir), model, *scenarios)
    return store.summary()


def publication_changes(
    spark: SparkSession, sf_dir: str, model: str = "atlas", scenario: str = "policy"
) -> DataFrame:
    """Publish a fresh model and return the change outcome of each stored set and parameter."""
    store, base_revision = _publish_to_store_copy(
        Tables(spark, sf_dir), model, scenario
    )
    return store.changes(since=base_revision)


def withdraw_publication(
    spark: SparkSession, sf_dir: str, model: str = "atlas", scenario: str = "policy"
) -> DataFrame:
    """Publish a fresh model, roll back everything except its sets, and return the store summary."""
    store, base_revision = _publish_to_store_copy(
        Tables(spark, sf_dir), model, scenario
    )
    store.restore(
        base_revision, (col("model_name") == model) & (col("scenario") == scenario)
    )
    return store.summary()


def _replace_in_store_copy(tables: Tables, model: str) -> tuple[ScenarioStore, int]:
    """Replace two model parameters in a store copy; return the copy and prior revision."""
    store = _copy_store(tables)
    input_ratios = tables.base_params().filter(col("param") == INPUT_RATIO)
    base_revision = store.revision
    store.replace_parameter(model, "policy", INPUT_RATIO, input_ratios)
    store.replace_parameter(
        model, "drought", OUTPUT_RATIO, input_ratios.filter("FALSE")
    )
    return store, base_revision


def replace_scenario_parameter(
    spark: SparkSession, sf_dir: str, model: str = "atlas"
) -> DataFrame:
    """Replace two scenario parameters and return all stored entries.

    Resets the policy input ratios to the base rows and clears the drought output ratios.
    """
    store, _ = _replace_in_store_copy(Tables(spark, sf_dir), model)
    return store.entries()


def replacement_differences(
    spark: SparkSession, sf_dir: str, model: str = "atlas"
) -> DataFrame:
    """Return the entries that :func:`replace_scenario_parameter` adds, removes or changes."""
    store, base_revision = _replace_in_store_copy(Tables(spark, sf_dir), model)
    return comparison.compare_versions(*store.changed_pages(since=base_revision))


def upsert_set_documents(
    spark: SparkSession, sf_dir: str, model: str = "atlas"
) -> DataFrame:
    """Upsert a fresh model's sets and return all stored members with their document's outcome."""
    tables = Tables(spark, sf_dir)
    spec = load_spec(tables)
    members = build_fresh_sets(
        EnergyNetwork.generate(tables["country_nodes"], spec).members(), spec
    )
    store = _copy_store(tables)
    outcomes = constant_table(
        spark,
        [
            (model, *item)
            for item in store.upsert_sets(model, members, FRESH_SET_NAMES).items()
        ],
        "model_name string, doc_name string, outcome string",
    )
    stored_members = store.set_members().join(
        outcomes, ["model_name", "doc_name"], "left"
    )
    return stored_members.fillna("kept", ["outcome"])


def compare_scenarios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the parameter entries of each stored scenario against its model's baseline."""
    return comparison.compare_scenarios(Tables(spark, sf_dir)["store_docs"])
