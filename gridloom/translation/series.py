"""Fill gaps in national time series, so translation does not use defaults for missing years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lead, regr_slope

from gridloom.catalog import NATIONAL_KEY
from gridloom.operators.relational import prefix_keys_with_hash, repartition_by_size
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.translation.demand import ANNUAL_DEMAND

SERIES_KEY = tuple(column for column in NATIONAL_KEY if column != "model_year")


def _explode_years_between(
    df: DataFrame, lower_bound: str, upper_bound: str, settings: Settings
) -> DataFrame:
    """Explode each row into one row per horizon year strictly between the two bounds."""
    first_year_expr = f"greatest(bigint({lower_bound}) + 1, {settings.first_year})"
    last_year_expr = f"least(bigint({upper_bound}) - 1, {settings.last_year})"
    return df.filter(f"{first_year_expr} <= {last_year_expr}").withColumn(
        "model_year",
        expr(f"explode(sequence(int({first_year_expr}), int({last_year_expr})))"),
    )


def interpolate_years(
    national: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Linearly interpolate the model years that lie between two known years of a series.

    Only interpolated rows are returned, each with its bounding ``from_year`` and ``to_year``. Rows
    with duplicate keys are averaged first, so the window has one row per year of a series.
    """
    yearly_means = (
        repartition_by_size(national, *SERIES_KEY)
        .filter("model_year IS NOT NULL AND val IS NOT NULL")
        .groupBy(*SERIES_KEY, col("model_year").alias("from_year"))
        .agg(avg("val").alias("from_val"))
    )
    series_window = Window.partitionBy(*prefix_keys_with_hash(SERIES_KEY)).orderBy(
        "from_year"
    )
    intervals = yearly_means.withColumns(
        {
            "to_year": lead("from_year").over(series_window),
            "to_val": lead("from_val").over(series_window),
        }
    )
    return _explode_years_between(
        intervals, "from_year", "coalesce(to_year, from_year)", settings
    ).selectExpr(
        *NATIONAL_KEY,
        """from_val + (to_val - from_val) * (double(model_year) - from_year)
                    / (double(to_year) - from_year) AS val""",
        "from_year",
        "to_year",
    )


def extend_demand_trend(
    national: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_points: int = 3
) -> DataFrame:
    """Extrapolate each demand series that ends early, using its best-fit constant growth rate.

    The rate comes from a least-squares linear regression on the logarithms of the yearly means.
    """
    log_means = (
        national.filter(
            f"param = '{ANNUAL_DEMAND}' AND fuel IS NOT NULL AND model_year IS NOT NULL"
        )
        .filter("val > 0 AND val < double('inf')")
        .groupBy("country", "fuel", "model_year")
        .agg(expr("ln(avg(val)) AS level"))
    )
    trends = (
        log_means.groupBy("country", "fuel")
        .agg(
            regr_slope("level", "model_year").alias("slope"),
            avg("level").alias("mean_level"),
            avg("model_year").alias("mean_year"),
            F.max("model_year").alias("last_year"),
            expr("int(count(*)) AS n_points"),
        )
        .filter(f"n_points >= {min_points}")
    )
    return _explode_years_between(
        trends, "last_year", str(settings.last_year + 1), settings
    ).selectExpr(
        "country",
        "fuel",
        "model_year",
        "exp(mean_level + slope * (model_year - mean_year)) AS val",
        "exp(slope) AS growth_factor",
        "n_points",
    )
