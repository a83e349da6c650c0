"""Split a model into one dataset per power pool, so that each pool can be solved independently.

A pool is a group of countries that share a grid. A row is assigned to each pool that contains all
countries referenced by its codes. A row that references no country, such as a world market row, is
therefore replicated to every pool, and a link between two pools is dropped.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, lit, min_by, substr

from gridloom.catalog import VALUE_HEADING
from gridloom.dataset import Dataset
from gridloom.functions.literals import sql_in
from gridloom.functions.text import encode_name
from gridloom.operators.joins import Lookup
from gridloom.operators.relational import explode_values, union_all
from gridloom.sinks.csv_folders import (
    format_csv_rows,
    table_file_name,
    write_report,
    write_tables,
)
from gridloom.sinks.revisions import Revisions, current_folder
from gridloom.sources.csv_folders import read_national
from gridloom.translation.demand import ANNUAL_DEMAND, DEMAND_PROFILE
from gridloom.workspace import materialize, delete_materialized, run_concurrently

POOL_PREFIX = "pool-"

_FIRST_COUNTRY = f"""
    CASE WHEN {sql_in("param", [ANNUAL_DEMAND, DEMAND_PROFILE])}
             THEN substring(fuel, IF(startswith(fuel, 'ELC'), 4, 7), 3)
         WHEN left(technology, 3) IN ('PWR', 'RNW', 'SUP') THEN substring(technology, 7, 3)
         WHEN startswith(technology, 'DEM') THEN substring(technology, 10, 3)
         WHEN startswith(technology, 'TRN') THEN substring(technology, 4, 3)
         WHEN startswith(technology, 'LND') THEN left(right(technology, 5), 3) END"""
_SECOND_COUNTRY = "IF(startswith(technology, 'TRN'), substring(technology, 9, 3), NULL)"


def _with_countries_and_grids(df: DataFrame, grids: Lookup) -> DataFrame:
    """Add the ``first`` and ``second`` country that each row references, and their grids."""
    enriched_df = df.withColumns(
        {"first": expr(_FIRST_COUNTRY), "second": expr(_SECOND_COUNTRY)}
    )
    for country_col in ("first", "second"):
        lookup = grids.derive(
            grids.rows.selectExpr(
                "array(country) AS key", f"grid AS {country_col}_grid"
            )
        )
        # Wrapping the join key in an array makes a null country a regular key, salted if it is skewed.
        keyed_df = enriched_df.withColumn("key", array(country_col))
        enriched_df = lookup.attach_to(keyed_df, ["key"], ["position"], "left").drop(
            "key"
        )
    return enriched_df


def _explode_by_pool(enriched_df: DataFrame, pools: Lookup) -> DataFrame:
    """Return each row once for every pool that it belongs to, with that pool's ``grid``."""
    intra_pool_rows = enriched_df.filter("second IS NULL OR first_grid = second_grid")
    assigned_rows = intra_pool_rows.filter("first_grid IS NOT NULL").withColumn(
        "grid", col("first_grid")
    )
    return assigned_rows.unionByName(
        pools.apply_to_all(enriched_df.filter("first IS NULL"))
    )


def _table_path_column(name: Column | str) -> Column:
    folder = encode_name(concat(lit(POOL_PREFIX), "grid"))
    return concat(folder, lit("/"), table_file_name(name)).alias("table")


def _build_reports(enriched_df: DataFrame, grids: DataFrame) -> dict[str, DataFrame]:
    cut_links = enriched_df.filter(
        "second IS NOT NULL AND (first_grid = second_grid) IS NOT TRUE"
    )
    referenced_countries = enriched_df.selectExpr(
        "stack(2, first, first_grid, second, second_grid) AS (country, grid)"
    )
    unassigned_countries = union_all([grids, referenced_countries]).filter(
        "country IS NOT NULL AND grid IS NULL"
    )
    return {
        "cut_links": cut_links.select(
            "technology", "first_grid", "second_grid"
        ).distinct(),
        "countries_in_no_pool": unassigned_countries.select("country").distinct(),
    }


def split_by_pool(dataset: Dataset, countries: DataFrame, root: str) -> str:
    """Write a complete dataset ``pool-<grid>`` for each pool, as the next revision of ``root``.

    ``countries`` has ``entry_id``, ``country`` and ``grid``; each country's first entry is used.
    A pool's sets exclude the technologies of other pools. Dropped links and countries without a
    pool are written as reports. Returns the revision's folder.
    """
    spark = countries.sparkSession
    grids = Lookup(
        countries.groupBy("country").agg(min_by("grid", "entry_id").alias("grid"))
    )
    pools = grids.derive(grids.rows.select("grid").dropna().distinct())
    enriched_df = materialize(
        _with_countries_and_grids(dataset.params, grids), by="param"
    )

    def write_parameter(name: str, folder: str) -> None:
        rows = _explode_by_pool(enriched_df.filter(col("param") == name), pools)
        index_cols = dataset.layouts[name]
        if name not in dataset.unique:
            rows = rows.orderBy("grid", "position", *index_cols, "val")
        csv_rows = format_csv_rows(
            rows.select("*", _table_path_column(lit(name))), index_cols, "table"
        )
        write_tables(csv_rows, folder, pools.rows.select(_table_path_column(lit(name))))

    def write_sets(folder: str) -> None:
        members = dataset.sets.selectExpr(
            "set_name AS param",
            "IF(set_name = 'TECHNOLOGY', code, NULL) AS technology",
            "string(NULL) AS fuel",
            f"code AS {VALUE_HEADING}",
            "position",
        )
        rows = _explode_by_pool(
            _with_countries_and_grids(members, grids), pools
        ).orderBy("grid", "param", "position")
        expected_tables = explode_values(
            pools.rows, "param", sorted(dataset.set_names)
        ).select(_table_path_column("param"))
        write_tables(
            rows.select(_table_path_column("param"), VALUE_HEADING),
            folder,
            expected_tables,
        )

    reports = _build_reports(enriched_df, grids.rows)
    with Revisions(spark, root).drafting() as staging_folder:
        run_concurrently(
            spark,
            partial(write_sets, staging_folder),
            *(
                partial(write_parameter, name, staging_folder)
                for name in dataset.layouts
            ),
            *(
                partial(write_report, rows, staging_folder, name)
                for name, rows in reports.items()
            ),
        )
    delete_materialized(enriched_df, grids.rows)
    return current_folder(spark, root)


def read_pools(
    spark: SparkSession, folder: str, param_names: Iterable[str]
) -> DataFrame:
    """Read the given parameters of all pools written by :func:`split_by_pool`, adding ``grid``."""
    grid = substr("country", lit(len(POOL_PREFIX) + 1))
    return (
        read_national(spark, folder, param_names)
        .withColumn("grid", grid)
        .drop("country")
    )
