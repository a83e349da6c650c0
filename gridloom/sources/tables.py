"""Readers for model inputs stored as Parquet tables in a single folder."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridloom.catalog import CORE_LAYOUTS, INDEX_COLUMNS
from gridloom.dataset import (
    Dataset,
    nullify_non_index_columns,
    coerce_integers,
    set_members,
)
from gridloom.functions.numbers import nan_to_null

_CODE_FIELDS = "region_code string, technology string, fuel string, emission string, timeslice string"

SCHEMAS = {
    "national_params": (
        f"line_id bigint, country string, param string, {_CODE_FIELDS}, "
        "op_mode int, model_year int, val double, sent_at timestamp"
    ),
    "national_files": "file_id bigint, file_path string, body string, sent_at timestamp",
    "crosswalk": "node string, tech_class string, target_code string, source_codes array<string>",
    "base_params": (
        f"line_id bigint, param string, {_CODE_FIELDS}, op_mode string, model_year string, val double"
    ),
    "base_sets": "line_id bigint, set_name string, raw_line string",
    "country_nodes": "entry_id bigint, country string, nodes array<string>, grid string",
    "model_spec": (
        "entry_id bigint, list_name string, code string, descr string, color string, "
        "fuels array<string>, kind string, ratio double, evap_share double, "
        "groundwater_share double"
    ),
    "transformations": (
        "entry_id bigint, technology string, in_fuel string, input_ratio double, "
        "out_fuel string, output_ratio double, descr string, op_mode int"
    ),
    "grid_plants": (
        "plant string, descr string, input_ratio double, water_in double, water_out double"
    ),
    "farm_assets": "entry_id bigint, list_name string, code string, amount double",
    "cluster_lines": "line_id bigint, country string, file_kind string, raw_line string",
    "store_docs": (
        "doc_id bigint, model_name string, scenario string, doc_name string, "
        "members array<struct<code string, descr string, color string>>, "
        "entries array<struct<c array<string>, v double>>"
    ),
    "national_timeslices": (
        "entry_id bigint, node string, timeslice string, months array<int>, "
        "start_hour int, end_hour int"
    ),
}


class Tables:
    """Reader for the input tables in a folder, each a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        """Read a raw table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def national(self) -> DataFrame:
        """Read the national parameter rows, converting NaN values to null."""
        return self["national_params"].withColumn("val", nan_to_null("val"))

    def base_params(self) -> DataFrame:
        """Read the base parameter rows in the ``Dataset.params`` schema."""
        params_df = self["base_params"].withColumnRenamed("line_id", "position")
        return nullify_non_index_columns(coerce_integers(params_df))

    def base_sets(self) -> DataFrame:
        """Read the base set members in the ``Dataset.sets`` schema."""
        return set_members(self["base_sets"].withColumnRenamed("line_id", "position"))

    def base(self) -> Dataset:
        """Read the full base dataset without table names; see :func:`register_table_names`."""
        return Dataset(self.base_params(), self.base_sets(), {}, frozenset())

    def cluster_lines(self) -> DataFrame:
        """Read the lines of the land cluster files, with ``position`` as their sort key."""
        return self["cluster_lines"].withColumnRenamed("line_id", "position")


def register_table_names(dataset: Dataset) -> Dataset:
    """Return the dataset with every non-empty table registered, as required for writing.

    Each parameter then runs as a separate Spark job. Non-core parameters use all seven index
    columns.
    """

    def iter_distinct_names(df: DataFrame, column: str) -> Iterator[str]:
        return (name for (name,) in df.select(column).distinct().toLocalIterator())

    param_names = iter_distinct_names(dataset.params, "param")
    layouts = {name: CORE_LAYOUTS.get(name, INDEX_COLUMNS) for name in param_names}
    return replace(
        dataset,
        layouts=layouts,
        set_names=frozenset(iter_distinct_names(dataset.sets, "set_name")),
    )
