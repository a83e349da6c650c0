"""Remap national seasonal and daily profiles to the regional timeslices.

Every timeslice, national or regional, covers a set of hours of the day in a set of months.
Values are mapped between timeslices in proportion to their overlapping hours per year.

``calendars`` defines the national timeslices of each node, with the columns ``node``,
``timeslice``, ``months``, ``start_hour`` and ``end_hour``. Hours are 1-based, the end is
exclusive, and an end before the start wraps around midnight. Null or empty ``months`` means all
twelve; a null start defaults to 1 and a null end to 25. A timeslice covers the union of its
calendar rows, or no hours if it has no rows.
"""

import calendar
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from gridloom.functions.literals import sql_array, sql_literal
from gridloom.operators.joins import join_lookup
from gridloom.operators.relational import filter_to_horizon, filter_by_codes
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.translation.crosswalk import DEMANDS, POWER_PLANTS, explode_source_codes
from gridloom.translation.demand import ANNUAL_DEMAND, DEMAND_PROFILE

_DAYS_IN_MONTH = {month: calendar.monthrange(2023, month)[1] for month in range(1, 13)}
_IS_CAPACITY_FACTOR = f"tech_class = '{POWER_PLANTS}'"
_SOURCE_KEYS = ["country", "tech_class", "source_code"]
_REGIONAL_KEYS = ["tech_class", "regional_code", "model_year"]


def _get_regional_timeslices(settings: Settings) -> list[tuple[Sequence[int], int]]:
    """Return the months and the hour-of-day bitmask of each regional timeslice."""
    return [
        (sorted(set(months)), _build_hour_bitmask(*bounds))
        for months in settings.seasons.values()
        for bounds in settings.dayparts.values()
    ]


def _build_hour_bitmask(start: int, end: int) -> int:
    return sum(
        {
            1 << (hour - 1) % 24
            for hour in range(start, end if end > start else end + 24)
        }
    )


def get_regional_timeslice_hours(settings: Settings) -> list[int]:
    """Return the number of hours per year in each regional timeslice."""
    timeslices = _get_regional_timeslices(settings)
    return [
        sum(map(_DAYS_IN_MONTH.get, months)) * mask.bit_count()
        for months, mask in timeslices
    ]


def _compute_overlap_hours(calendars: DataFrame, settings: Settings) -> DataFrame:
    """Compute the overlap of each node's national timeslices with the regional timeslices.

    ``hours`` is an array with one element per regional timeslice, and ``length`` is its sum.
    """
    before_start_mask, before_end_mask = (
        f"(shiftleft(1, least(greatest(coalesce({column}, {default}), 1), 25) - 1) - 1)"
        for column, default in (("start_hour", 1), ("end_hour", 25))
    )
    mask_expr = f"""IF(coalesce(end_hour, 25) < coalesce(start_hour, 1),
                  {before_end_mask} | ~{before_start_mask}, {before_end_mask} & ~{before_start_mask})"""
    in_month = "coalesce(array_size(months), 0) = 0 OR array_contains(months, {})"
    monthly_mask_exprs = (
        f"bit_or(IF({in_month.format(month)}, bits, 0)) AS m{month}"
        for month in _DAYS_IN_MONTH
    )
    overlap_exprs = (
        " + ".join(
            f"{_DAYS_IN_MONTH[month]} * bit_count(m{month} & {regional_mask})"
            for month in months
        )
        for months, regional_mask in _get_regional_timeslices(settings)
    )
    return (
        calendars.withColumn("bits", expr(mask_expr))
        .groupBy("node", "timeslice")
        .agg(*map(expr, monthly_mask_exprs))
        .selectExpr("node", "timeslice", f"array({', '.join(overlap_exprs)}) AS hours")
        .withColumn(
            "length", expr(_expand_sql_per_timeslice("hours[#]", settings, " + "))
        )
    )


def _expand_sql_per_timeslice(
    template: str, settings: Settings, separator: str = ", "
) -> str:
    """Repeat a SQL template for each regional timeslice, replacing ``#`` with its index.

    A year's timeslices are stored in one array to avoid multiplying the number of shuffled rows.
    """
    indices = range(len(settings.timeslices))
    return separator.join(template.replace("#", str(index)) for index in indices)


def _aggregate_national_timeslices(
    national: DataFrame, settings: Settings
) -> DataFrame:
    """Average each source's values by parameter, national timeslice and year."""
    params_df = filter_by_codes(
        national, "param", ["CapacityFactor", DEMAND_PROFILE, ANNUAL_DEMAND]
    )
    return (
        filter_to_horizon(params_df, settings.horizon)
        .filter("val IS NOT NULL")
        .groupBy(
            "country",
            "param",
            expr(
                f"IF(param = 'CapacityFactor', '{POWER_PLANTS}', '{DEMANDS}') AS tech_class"
            ),
            expr("IF(param = 'CapacityFactor', technology, fuel) AS source_code"),
            expr(f"IF(param = '{ANNUAL_DEMAND}', NULL, timeslice) AS timeslice"),
            "model_year",
        )
        .agg(avg("val").alias("val"), count("*").alias("n_lines"))
    )


def _join_timeslices_to_nodes(
    national: DataFrame, crosswalk: DataFrame, calendars: DataFrame, settings: Settings
) -> DataFrame:
    """Join national timeslice values to their regional codes and each node's overlap hours."""
    mapping_df = (
        explode_source_codes(crosswalk, [POWER_PLANTS, DEMANDS])
        .drop("target_code")
        .distinct()
    )
    mapped_df = join_lookup(
        _aggregate_national_timeslices(national, settings),
        mapping_df,
        _SOURCE_KEYS,
        ["timeslice", "model_year"],
    )
    overlaps_df = _compute_overlap_hours(calendars, settings)
    return join_lookup(
        mapped_df,
        overlaps_df,
        ["node", "timeslice"],
        ["source_code", "model_year"],
        "left",
    )


def _compute_source_profiles(timeslices_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute each source's yearly profile (``shape``) and its annual ``demand``, if any.

    ``shape`` has one element per regional timeslice, which is null if the source has no
    overlapping hours.
    """
    remap_template = f"""IF({_IS_CAPACITY_FACTOR}, sum(val * nullif(hours[#], 0)) / sum(nullif(hours[#], 0)),
                   sum(val * nullif(hours[#], 0) / nullif(length, 0)))"""
    return (
        timeslices_df.groupBy(*_REGIONAL_KEYS, "node", "source_code")
        .agg(
            expr(
                f"array({_expand_sql_per_timeslice(remap_template, settings)}) AS shape"
            ),
            expr(
                f"max(val) FILTER (WHERE param = '{ANNUAL_DEMAND}' AND val > 0) AS demand"
            ),
        )
        .filter(
            f"coalesce({_expand_sql_per_timeslice('shape[#]', settings)}) IS NOT NULL"
        )
    )


def _aggregate_regional_profiles(
    profiles_df: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate source profiles into one ``shape`` per regional code and year."""
    agg_template = f"""CASE WHEN {_IS_CAPACITY_FACTOR} THEN avg(shape[#])
                      WHEN count(demand) > 0 THEN sum(shape[#] * coalesce(demand, 0)) / sum(demand)
                      ELSE sum(shape[#]) / count(*) END"""
    return profiles_df.groupBy(*_REGIONAL_KEYS).agg(
        expr(f"array({_expand_sql_per_timeslice(agg_template, settings)}) AS shape")
    )


def remap_timeslices(
    national: DataFrame,
    crosswalk: DataFrame,
    calendars: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return capacity factors and demand profiles per regional code, regional timeslice and year.

    A capacity factor is a rate, so each regional timeslice gets the hour-weighted mean of the
    overlapping national timeslices, averaged over the plant's sources. A demand share is additive,
    so it is split across the timeslices it overlaps. A commodity's sources are weighted by annual
    demand, with missing or negative demand treated as zero; if none has positive demand, they are
    weighted equally. Shares are not normalized, so a national profile that does not sum to 1
    remains detectable.

    Regional timeslices with no overlapping national value are omitted. Values whose national
    timeslice covers no hours are dropped; :func:`find_unknown_timeslices` reports them.
    """
    timeslices_df = _join_timeslices_to_nodes(national, crosswalk, calendars, settings)
    return (
        _aggregate_regional_profiles(
            _compute_source_profiles(timeslices_df, settings), settings
        )
        .selectExpr("*", "posexplode(shape) AS (place, val)")
        .selectExpr(
            f"IF({_IS_CAPACITY_FACTOR}, 'CapacityFactor', '{DEMAND_PROFILE}') AS param",
            f"{sql_literal(settings.region)} AS region_code",
            f"IF({_IS_CAPACITY_FACTOR}, regional_code, NULL) AS technology",
            f"IF({_IS_CAPACITY_FACTOR}, NULL, regional_code) AS fuel",
            f"{sql_array(settings.timeslices)}[place] AS timeslice",
            "model_year",
            "val",
        )
        .filter("val IS NOT NULL")
    )


def find_unknown_timeslices(
    national: DataFrame,
    crosswalk: DataFrame,
    calendars: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find national timeslices that cover no hours at a node they map to.

    ``n_lines`` is the number of input rows dropped as a result.
    """
    return (
        _join_timeslices_to_nodes(national, crosswalk, calendars, settings)
        .filter(f"param <> '{ANNUAL_DEMAND}' AND coalesce(length, 0) = 0")
        .select("node", "param", "timeslice", "source_code", "model_year", "n_lines")
        .distinct()
        .groupBy("node", "param", "timeslice")
        .agg(F.sum("n_lines").alias("n_lines"))
    )
