"""Single-pass profiling of the national data, using mergeable sketches of fixed size per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from gridloom.catalog import NATIONAL_KEY

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def value_quantiles(national_df: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute count, min, max and approximate quantiles per parameter and year across countries."""
    quantiles = percentile_approx(
        "val", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        national_df.filter("val IS NOT NULL")
        .groupBy("param", "model_year")
        .agg(
            count("*").alias("n_values"),
            F.min("val").alias("low_val"),
            F.max("val").alias("high_val"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def model_size(national_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct technologies and keys, cubed by country and parameter.

    HyperLogLog sketches are built once per country and parameter, then merged for the totals.
    """
    # xxhash64 skips null arguments, so hash a null indicator alongside each column.
    key_hash_args = ", ".join(f"{column}, {column} IS NULL" for column in NATIONAL_KEY)
    technology_hash = "IF(technology IS NULL, NULL, xxhash64(country, technology))"
    sketches_df = national_df.groupBy("country", "param").agg(
        count("*").alias("lines"),
        hll_sketch_agg(expr(technology_hash), _SKETCH_BITS).alias("technologies"),
        hll_sketch_agg(expr(f"xxhash64({key_hash_args})"), _SKETCH_BITS).alias("keys"),
    )
    return sketches_df.cube("country", "param").agg(
        F.sum("lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("technologies")).alias("n_technologies"),
        hll_sketch_estimate(hll_union_agg("keys")).alias("n_keys"),
    )
