"""Translate national rows into regional parameter tables.

All countries and parameters share one query plan, which scans the national and base rows once:

    rows -> partial aggregates per regional technology and year -> regional rows -> upsert into base

A partial aggregate stores a sum and counts instead of a mean, so results from different batches
can be merged.

None of these steps reduces the row count by much. Large inputs are therefore repartitioned first,
into enough partitions to keep each task small, with all years of a series in the same partition.
When each large table is read and written separately, it also gets its own plan, with only the
partitions and columns that it needs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from gridloom.catalog import CORE_LAYOUTS
from gridloom.functions.literals import sql_array, sql_in, sql_literal
from gridloom.functions.numbers import nan_to_null
from gridloom.operators.joins import Lookup
from gridloom.operators.relational import (
    estimate_partitions_if_large,
    repartition_if_large,
    union_all,
    upsert,
)
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.translation.crosswalk import build_code_mapping
from gridloom.translation.rules import (
    REGIONAL_EMISSION,
    REGIONAL_MODES,
    RULES,
    Rule,
    Rules,
    params_indexed_by,
    key_columns,
)
from gridloom.workspace import materialize, run_concurrently

AGGREGATION_KEY = ("param", "technology", "model_year")
PARTIAL_AGG_COLUMNS = ("total", "n_values", "n_lines")


def scope_predicate(settings: Settings, rules: Rules) -> str:
    """Build a SQL predicate for rows of the rules' parameters that are within the horizon.

    Parameters that are not indexed by year skip the horizon check.
    """
    yearless_params = [
        name for name in rules if name not in params_indexed_by(rules, "model_year")
    ]
    in_horizon = (
        f"model_year >= {settings.first_year} AND model_year <= {settings.last_year}"
    )
    return f"{sql_in('param', rules)} AND ({sql_in('param', yearless_params)} OR {in_horizon})"


def to_partial_aggregates(df: DataFrame) -> DataFrame:
    """Add the sum and count columns that make each row a partial aggregate."""
    value = nan_to_null("val")
    counts = {
        "n_values": isnotnull(value).cast("bigint"),
        "n_lines": lit(1).cast("bigint"),
    }
    return df.withColumns({"total": value, **counts})


def merge_partial_aggregates(partial_aggs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one row per key."""
    return partial_aggs.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in PARTIAL_AGG_COLUMNS)
    )


def fan_out(
    df: DataFrame,
    mapping: DataFrame | Lookup,
    code_column: str,
    group_columns: Sequence[str],
) -> DataFrame:
    """Return partial aggregates with ``code_column`` replaced by each regional code it maps to.

    Batch input is pre-aggregated per national code, so a skewed code enters the join as one row
    per value of ``group_columns``. A streaming query may aggregate only once, so streaming input
    is joined without pre-aggregation.
    """
    source_keys = ["country", "source_code"]
    partial_aggs = to_partial_aggregates(df).withColumnRenamed(
        code_column, "source_code"
    )
    if not isinstance(mapping, Lookup):
        mapping = Lookup(mapping, is_stored=not df.isStreaming)
    if df.isStreaming:
        mapped = mapping.attach_to(partial_aggs, source_keys, ["line_id"])
    else:
        # Force a sort-merge join for a large mapping. Spark would otherwise broadcast it, based on
        # the compressed size of the arrays it was exploded from.
        mapping_df = mapping.rows if mapping.is_small else mapping.rows.hint("merge")
        # A sort-merge join sorts by its keys, which is fast only if the first has high cardinality.
        keys = source_keys if mapping.is_small else source_keys[::-1]
        mapped = merge_partial_aggregates(
            repartition_if_large(partial_aggs, *keys), [*keys, *group_columns]
        ).join(mapping_df, keys)
    return mapped.withColumnRenamed("regional_code", code_column)


def _code_mapping_for_rules(crosswalk: DataFrame, rules: Rules) -> DataFrame:
    return build_code_mapping(
        crosswalk, sorted({name for rule in rules.values() for name in rule.classes})
    )


def aggregate_national_values(
    national: DataFrame,
    crosswalk: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Rules = RULES,
    mapping: Lookup | None = None,
) -> DataFrame:
    """Return one partial aggregate per parameter, regional technology and year.

    Values are aggregated across source timeslices, modes and emissions. Unmapped technologies are
    dropped, and one that maps to several targets or nodes counts in full for each. ``national``
    may be a streaming DataFrame. Pass ``mapping`` to reuse a code mapping lookup whose size has
    already been measured.
    """
    is_yearly = sql_in("param", params_indexed_by(rules, "model_year"))
    in_scope_rows = national.filter(scope_predicate(settings, rules)).withColumn(
        "model_year", expr(f"IF({is_yearly}, model_year, NULL)")
    )
    class_predicate = " OR ".join(
        f"param = {sql_literal(name)} AND {sql_in('tech_class', rule.classes)}"
        for name, rule in rules.items()
    )
    code_mapping = mapping or _code_mapping_for_rules(crosswalk, rules)
    mapped = fan_out(in_scope_rows, code_mapping, "technology", ["param", "model_year"])
    return merge_partial_aggregates(
        repartition_if_large(mapped.filter(class_predicate), "param", "technology"),
        AGGREGATION_KEY,
    )


def finalize_aggregate(
    rules: Rules = RULES, total_column: str = "total", count_column: str = "n_values"
) -> Column:
    """Compute the final sum or mean. If all values are missing, a sum is 0 and a mean is null."""
    is_summed = sql_in(
        "param", [name for name, rule in rules.items() if rule.aggregate == "sum"]
    )
    return expr(
        f"IF({is_summed}, coalesce({total_column}, 0), try_divide({total_column}, {count_column}))"
    )


def expand_to_regional_rows(
    partial_aggs: DataFrame, settings: Settings = DEFAULT_SETTINGS, rules: Rules = RULES
) -> DataFrame:
    """Finalize partial aggregates and copy each full value to every regional timeslice or mode."""
    keeps_missing = sql_in(
        "param", [name for name, rule in rules.items() if rule.keep_missing]
    )
    rows = partial_aggs.withColumns(
        {"region_code": lit(settings.region), "val": finalize_aggregate(rules)}
    ).filter(f"{keeps_missing} OR val IS NOT NULL")
    dimension_values = {
        "emission": [REGIONAL_EMISSION],
        "timeslice": settings.timeslices,
        "op_mode": REGIONAL_MODES,
    }
    for column, values in dimension_values.items():
        if param_names := params_indexed_by(rules, column):
            array_expr = (
                f"IF({sql_in('param', param_names)}, {sql_array(values)}, NULL)"
            )
            rows = rows.withColumn(column, expr(f"explode_outer({array_expr})"))
    return rows


def translate_parameters(
    national: DataFrame,
    crosswalk: DataFrame,
    base: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Rules = RULES,
    by_table: bool = False,
) -> DataFrame:
    """Upsert national values over the defaults and return the rules' parameters in long format.

    Keys are unique in the result. Base rows with no national value are kept, unless their year is
    outside the horizon. Set ``by_table`` for inputs where each parameter can be read without
    scanning the others.
    """

    def translate_subset(
        rule_subset: Rules, mapping: Lookup | None = None
    ) -> DataFrame:
        keys = key_columns(rule_subset)
        defaults = base.filter(scope_predicate(settings, rule_subset))
        partial_aggs = aggregate_national_values(
            national, crosswalk, settings, rule_subset, mapping
        )
        series_keys = [name for name in keys if name != "model_year"]
        updates = expand_to_regional_rows(partial_aggs, settings, rule_subset)
        if len(rule_subset) > 1:
            return upsert(defaults, updates, keys, series_keys).select(*keys, "val")
        # With a single parameter, omit its name from the key, where it would be the longest field.
        merged = upsert(defaults, updates, keys[1:], series_keys[1:])
        return merged.select(lit(*rule_subset).alias("param"), *keys[1:], "val")

    if not (by_table and any(map(estimate_partitions_if_large, (national, base)))):
        return translate_subset(rules)
    shared_mapping = Lookup(_code_mapping_for_rules(crosswalk, rules), is_stored=True)
    if not shared_mapping.is_small:
        shared_mapping = shared_mapping.derive(materialize(shared_mapping.rows))
    plan_builders = (
        partial(translate_subset, {name: rule}, shared_mapping)
        for name, rule in rules.items()
    )
    tables = run_concurrently(base.sparkSession, *plan_builders)
    return union_all(tables).select(*key_columns(rules), "val")


def translate_parameter(
    param_name: str,
    national: DataFrame,
    crosswalk: DataFrame,
    base: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    rule: Rule | None = None,
) -> DataFrame:
    """Translate one parameter, selecting only its own columns. ``rule`` overrides the default."""
    rows = translate_parameters(
        national, crosswalk, base, settings, {param_name: rule or RULES[param_name]}
    )
    return rows.select(*CORE_LAYOUTS[param_name], "val")
