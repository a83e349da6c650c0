"""Run a job from the command line; it prints the folder that it wrote."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from gridloom.ingestion.collection import write_country_folders
from gridloom.ingestion.deliveries import Deliveries, ingest_folders
from gridloom.plans import jobs
from gridloom.plans.collapsing import write_collapsed
from gridloom.plans.pools import split_by_pool
from gridloom.plans.pruning import write_pruned
from gridloom.session import build_session
from gridloom.sinks.revisions import current_folder
from gridloom.sinks.sync import plan_sync, sync_folder
from gridloom.sources import config
from gridloom.sources.csv_folders import read_dataset, read_whole_folder
from gridloom.store.export import export_scenarios
from gridloom.store.scenarios import ScenarioStore
from gridloom.workspace import scratch_scope

_OPTIONS = {
    "structure": "YAML file with the countries, sectors, fuels, plants and land uses",
    "crosswalk": "YAML file with the national codes of each node",
    "base": "folder with the base dataset",
    "dataset": "folder with a finished dataset, or the output folder of another command",
    "solver": "folder that the solver reads",
    "archive": "folder that keeps what is taken out of the solver's",
    "national": "folder with a subfolder of tables per country, or the output folder of collect",
    "clusters": "folder with the land cluster files",
    "inbox": "folder with files delivered as <delivery>/<country>/<Name>.csv",
    "output": "folder that receives the result as its next revision",
    "store": "folder of the scenario store",
    "model": "name of a model in the store",
    "scenario": "name of the scenario to publish into",
}
_COMMANDS = {
    "assemble": ("append, then translate", "structure crosswalk base national output"),
    "append": ("add generated structure to a base dataset", "structure base output"),
    "translate": (
        "merge national models into a base dataset",
        "crosswalk base national output",
    ),
    "translate-resumably": (
        "translate, resuming a stopped run",
        "crosswalk base national output",
    ),
    "fresh": ("build a model that has no base", "structure output"),
    "publish": (
        "build a fresh model into a stored scenario",
        "structure store model scenario",
    ),
    "land": ("build energy, land and water structure", "structure clusters output"),
    "split": ("cut a dataset into one per power pool", "structure base output"),
    "prune": ("drop technologies that cannot run or serve no demand", "dataset output"),
    "collapse": (
        "merge the nodes of each country into one",
        "structure dataset output",
    ),
    "sync": ("make the solver's folder equal to a dataset", "dataset solver archive"),
    "export-store": ("write every stored scenario as a dataset", "store output"),
    "restore": (
        "put a stored model back as it was at an earlier revision",
        "store model",
    ),
    "ingest": ("parse delivered files and quarantine bad ones", "inbox output"),
    "collect": (
        "write each country's newest delivered tables as a clean folder",
        "inbox output",
    ),
}
_MODEL_BUILD_COMMANDS = ("assemble", "append", "translate", "fresh", "land")
_TABLE_WRITE_COMMANDS = (*_MODEL_BUILD_COMMANDS, "prune", "collapse", "collect")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (summary, required_options) in _COMMANDS.items():
        command = subparsers.add_parser(name, help=summary)
        command.set_defaults(calendar=None, gzip=False)
        for option in required_options.split():
            command.add_argument(f"--{option}", required=True, help=_OPTIONS[option])
        if name == "land":
            command.add_argument(
                "--base", help=f"{_OPTIONS['base']}, if the model has one"
            )
        if name == "translate-resumably":
            command.add_argument(
                "--archive", help="folder that takes the output's older revisions"
            )
        if name == "sync":
            command.add_argument(
                "--dry-run", action="store_true", help="only count what differs"
            )
        if name == "export-store":
            command.add_argument(
                "--since", type=int, help="only what changed after this revision"
            )
        if name == "restore":
            command.add_argument(
                "--revision", type=int, required=True, help="number to go back to"
            )
            command.add_argument(
                "--scenario", help="restore only the parameters of this scenario"
            )
        if name not in ("ingest", "export-store", "restore", "prune", "sync"):
            command.add_argument(
                "--calendar", help="YAML file with years, seasons and dayparts"
            )
        if name in _TABLE_WRITE_COMMANDS:
            format_group = command.add_mutually_exclusive_group()
            format_group.add_argument(
                "--single-file",
                action="store_true",
                help="write each table as one plain file",
            )
            if name in _MODEL_BUILD_COMMANDS:
                format_group.add_argument(
                    "--gzip", action="store_true", help="compress the parameters"
                )
    return parser


def _sync(spark: SparkSession, args: argparse.Namespace) -> str:
    sync_args = (spark, args.dataset, args.solver)
    files_df = (
        plan_sync(*sync_args) if args.dry_run else sync_folder(*sync_args, args.archive)
    )
    counts = sorted(files_df.groupBy("outcome").count().collect())
    return f"{args.solver}: " + ", ".join(
        f"{count} {outcome}" for outcome, count in counts
    )


def _export_store(store: ScenarioStore, args: argparse.Namespace) -> str:
    pages = store.pages() if args.since is None else store.changed_scenarios(args.since)
    return export_scenarios(pages, args.output)


def _restore(store: ScenarioStore, args: argparse.Namespace) -> str:
    scenario_filter = args.scenario is None or col("scenario") == args.scenario
    store.restore(args.revision, (col("model_name") == args.model) & scenario_filter)
    return args.store


def _run(spark: SparkSession, args: argparse.Namespace) -> str:
    calendar_config = config.read_yaml(args.calendar) if args.calendar else {}
    settings = config.parse_calendar_settings(calendar_config)
    if "structure" in args:
        structure_config = config.read_yaml(args.structure)
        model = config.parse_model_definition(spark, structure_config, settings)
    if "crosswalk" in args:
        crosswalk_df = config.parse_crosswalk(spark, config.read_yaml(args.crosswalk))
        inputs = (crosswalk_df, args.base, current_folder(spark, args.national))
    if "single_file" in args:
        output = jobs.CsvOutput(args.output, args.single_file, args.gzip)

    match args.command:
        case "assemble":
            return jobs.assemble_regional_model(model, *inputs, output)
        case "append":
            return jobs.append_structure_to_base(model, args.base, output)
        case "translate":
            scope = config.parse_geographic_scope(spark, calendar_config)
            return jobs.translate_national_models(
                *inputs, output, settings, scope=scope
            )
        case "translate-resumably":
            return jobs.translate_resumably(
                *inputs, args.output, settings, args.archive
            )
        case "fresh":
            return jobs.build_fresh_model(model, output)
        case "publish":
            store_output = jobs.StoreOutput(args.store, args.model, args.scenario)
            return jobs.build_fresh_model(model, store_output)
        case "land":
            prefixes = config.parse_cluster_prefixes(structure_config)
            return jobs.build_land_water_model(
                model, args.base, args.clusters, output, prefixes
            )
        case "split":
            return split_by_pool(
                read_dataset(spark, args.base), model.countries, args.output
            )
        case "prune":
            dataset = read_whole_folder(spark, args.dataset)
            return write_pruned(dataset, args.output, args.single_file)
        case "collapse":
            dataset = read_whole_folder(spark, args.dataset)
            return write_collapsed(
                dataset, model.countries, args.output, args.single_file
            )
        case "sync":
            return _sync(spark, args)
        case "export-store":
            return _export_store(ScenarioStore(spark, args.store), args)
        case "restore":
            return _restore(ScenarioStore(spark, args.store), args)
        case "collect":
            deliveries = Deliveries.from_folders(spark, args.inbox)
            return write_country_folders(deliveries, args.output, args.single_file)
        case _:
            return ingest_folders(spark, args.inbox, args.output)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        print(_run(spark, args))
