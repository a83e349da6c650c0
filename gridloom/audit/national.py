"""Data quality checks on national input rows. Missing values must be represented as null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, max_by

from gridloom.catalog import NATIONAL_KEY
from gridloom.functions.codes import extract_country
from gridloom.functions.literals import sql_in
from gridloom.operators.joins import join_lookup
from gridloom.operators.ordering import exact_medians
from gridloom.operators.relational import explode_values, filter_by_codes
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.translation.crosswalk import technology_labels
from gridloom.translation.demand import DEMAND_PROFILE
from gridloom.translation.rules import RULES, params_indexed_by
from gridloom.workspace import materialize

COSTS = ("CapitalCost", "FixedCost", "VariableCost")


def missing_tables(
    national_df: DataFrame,
    crosswalk_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report model horizon coverage for each crosswalk country and translated parameter.

    ``verdict`` is ``absent`` if there are no rows, ``partial`` if a year is missing or all values
    are null, and ``complete`` otherwise.
    """
    horizon = settings.horizon
    has_horizon_value = (
        f"val IS NOT NULL AND model_year BETWEEN {horizon[0]} AND {horizon[-1]}"
    )
    coverage_df = (
        filter_by_codes(national_df, "param", RULES)
        .groupBy("country", "param")
        .agg(
            count("*").alias("n_lines"),
            expr("count_if(val IS NULL) AS n_missing"),
            expr(
                f"count(DISTINCT IF({has_horizon_value}, model_year, NULL)) AS n_years"
            ),
        )
    )
    countries_df = crosswalk_df.select(
        extract_country("node").alias("country")
    ).distinct()
    is_yearly = sql_in("param", params_indexed_by(RULES, "model_year"))
    return (
        explode_values(countries_df, "param", RULES)
        .join(coverage_df, ["country", "param"], "left")
        .fillna(0)
        .withColumn(
            "absent_years", expr(f"int(IF({is_yearly}, {len(horizon)} - n_years, 0))")
        )
        .drop("n_years")
        .selectExpr(
            "*",
            """CASE WHEN n_lines = 0 THEN 'absent'
                    WHEN absent_years > 0 OR n_missing = n_lines THEN 'partial'
                    ELSE 'complete' END AS verdict""",
        )
    )


def conflicting_keys(national_df: DataFrame) -> DataFrame:
    """Return duplicate keys within each country, whose values translation would sum or average."""
    return (
        national_df.groupBy(*NATIONAL_KEY)
        .agg(
            count("*").alias("n_lines"),
            count_distinct("val").alias("n_values"),
            F.min("val").alias("low_val"),
            F.max("val").alias("high_val"),
            max_by("val", "line_id").alias("last_val"),
        )
        .filter("n_lines > 1")
    )


def unbalanced_profiles(
    national_df: DataFrame, tolerance: float = 0.00125
) -> DataFrame:
    """Return demand profiles whose timeslice shares do not sum to 1 for a given year."""
    return (
        national_df.filter(f"param = '{DEMAND_PROFILE}'")
        .dropna(subset=["fuel", "model_year"])
        .groupBy("country", "fuel", "model_year")
        .agg(
            expr("coalesce(sum(val), 0) AS total"),
            count("*").alias("n_lines"),
            count_distinct("timeslice").alias("n_timeslices"),
            expr("count_if(val IS NULL) AS n_missing"),
        )
        .filter(f"abs(total - 1) > double({tolerance})")
    )


def cost_outliers(
    national_df: DataFrame,
    crosswalk_df: DataFrame,
    factor: float = 10,
    min_peers: int = 5,
) -> DataFrame:
    """Return costs more than ``factor`` times above or below their peer group's median.

    A peer group is the rows from all countries with the same parameter, year, technology class and
    target code. An outlier usually indicates a wrong unit or sign.
    """
    costs_df = filter_by_codes(national_df, "param", COSTS).dropna(
        subset=["model_year", "val"]
    )
    peer_keys = ["param", "tech_class", "target_code", "model_year"]
    output_cols = [
        "line_id",
        "tech_class",
        "target_code",
        "country",
        "param",
        "technology",
        "model_year",
    ]
    labels_df = technology_labels(crosswalk_df)
    labelled_df = join_lookup(
        costs_df, labels_df, ["country", "technology"], ["line_id"]
    )
    peer_costs_df = materialize(labelled_df.select(*output_cols, "val"))
    medians_df = exact_medians(peer_costs_df, peer_keys, "val", "line_id")
    valid_medians_df = medians_df.filter(f"n_values >= {min_peers} AND median > 0")
    return (
        join_lookup(peer_costs_df, valid_medians_df, peer_keys, ["line_id"])
        .filter(f"val > {factor} * median OR val < median / {factor}")
        .selectExpr(*output_cols, "val", "median AS peer_median", "n_values AS n_peers")
    )
