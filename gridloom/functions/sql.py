"""DuckDB equivalents of the scalar functions, used in the reference queries for tests."""

YEARS = "(SELECT range::INT AS model_year FROM range(2022, 2051))"
TIMESLICES = """(
    SELECT 'S' || season || 'D' || daypart AS timeslice
    FROM range(1, 3) s(season), range(1, 5) d(daypart))"""


def nan_to_null_sql(value: str) -> str:
    """Convert NaN to null. DuckDB may optimize ``isnan`` away, as Parquet statistics omit NaN."""
    return f"CASE WHEN {value}::VARCHAR NOT LIKE '%nan' THEN {value} END"


def trim_sql(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def to_double_sql(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN regexp_full_match({trim_sql(text)}, '{pattern}') "
        f"THEN try_cast({trim_sql(text)} AS DOUBLE) END"
    )


def to_integer_sql(text: str) -> str:
    return f"try_cast(trunc({to_double_sql(text)}) AS INT)"


def round_significant_sql(value: str) -> str:
    """Round to two significant digits, half to even.

    A value is a tie if its three-digit representation ends in 5 and round-trips exactly.
    """
    formatted = f"printf('%.2e', {value})"
    return f"""
        CASE WHEN {formatted}::DOUBLE <> {value} OR {formatted} NOT LIKE '%5e%'
                 THEN printf('%.1e', {value})::DOUBLE
             WHEN regexp_matches({formatted}, '[02468]5e') THEN replace({formatted}, '5e', 'e')::DOUBLE
             ELSE printf('%.1e', replace({formatted}, '5e', '9e')::DOUBLE)::DOUBLE END"""
