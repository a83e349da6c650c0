"""Column functions for NaN handling, rounding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    floor,
    lit,
    log10,
    nanvl,
    rint,
    signum,
    try_divide,
)


def nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null so that Spark's aggregates skip it."""
    return nanvl(value, lit(None))


def round_significant(value: Column, digits: int = 2) -> Column:
    """Round a double's shortest decimal representation to significant digits, half to even.

    Scaling by a power of ten introduces floating-point error that would hide a tie such as 0.135.
    Instead, the value is compared with the double parsed from the midpoint's decimal string: they
    are equal exactly when the value is a decimal tie. Zero, infinities, NaN and null are unchanged.
    """
    magnitude = F.abs(value)
    exponent = floor(log10(magnitude)) - (digits - 1)
    truncated = floor(try_divide(magnitude, F.pow(lit(10.0), exponent)))
    midpoint = concat(truncated, lit(".5e"), exponent).cast("double")
    significand = rint(truncated + (signum(magnitude - midpoint) + 1) / 2).try_cast(
        "bigint"
    )
    rounded = signum(value) * concat(significand, lit("e"), exponent).cast("double")
    return coalesce(rounded, value)


def plain_decimal(column: str) -> Column:
    """Format a double at full precision with no exponent: ``1.2E-5`` becomes ``0.000012``."""
    text = f"string(abs({column}))"
    digits = (
        f"trim(TRAILING '0' FROM replace(substring_index({text}, 'E', 1), '.', ''))"
    )
    exponent = f"int(substring_index({text}, 'E', -1))"
    padded = f"rpad({digits}, greatest(length({digits}), {exponent} + 2), '0')"
    return expr(f"""
        CASE WHEN {column} = 0 OR abs({column}) >= 1e-3 AND abs({column}) < 1e7
                  OR NOT contains({text}, 'E')
             THEN string({column})
             ELSE IF({column} < 0, '-', '') || IF(
                 {exponent} < 0,
                 '0.' || repeat('0', -{exponent} - 1) || {digits},
                 overlay({padded} PLACING '.' FROM {exponent} + 2 FOR 0))
        END""")
