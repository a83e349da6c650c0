"""Test scalar functions against hand-computed values and the Python standard library."""

import csv
import random
from decimal import ROUND_HALF_EVEN, Context, Decimal

from pyspark.sql.functions import col, transform

from gridloom.functions.codes import (
    clean_code,
    compose_code,
    pad_cluster_id,
    parse_crop_label,
)
from gridloom.functions.literals import constant_table, sql_array, sql_in
from gridloom.functions.numbers import plain_decimal, round_significant
from gridloom.functions.text import (
    decode_path,
    split_fields,
    strip,
    to_double,
    to_integer,
    unquote,
)
from tests.support import create_df, rows


def evaluate_expression(spark, expression, data_type, values) -> dict:
    """Evaluate an expression on column ``x`` and map each input value to its result."""
    return dict(
        create_df(spark, f"x {data_type}", zip(values))
        .select("x", expression)
        .collect()
    )


def assert_function_results(spark, function, data_type, expected: dict) -> None:
    assert (
        evaluate_expression(spark, function(col("x")), data_type, expected) == expected
    )


def test_to_integer_truncates_and_returns_null_for_invalid_input(spark):
    valid = {
        "2022": 2022,
        "2022.0": 2022,
        "2022.9": 2022,
        " -1.9\r\n": -1,
        "2.031e3": 2031,
    }
    invalid = ["", " ", "20 22", "2022d", "0x10", "1e10", "NaN", "٢٠٢٢", "1,5", None]
    assert_function_results(spark, to_integer, "string", valid | dict.fromkeys(invalid))


def test_to_double_parses_only_decimal_numbers(spark):
    valid = {".5": 0.5, "5.": 5.0, "+1E-3": 0.001, "\t2 ": 2.0}
    assert_function_results(
        spark,
        to_double,
        "string",
        valid | dict.fromkeys(["inf", "nan", "-", ".", "1e", "1f"]),
    )


def test_strip_preserves_inner_whitespace(spark):
    assert_function_results(spark, strip, "string", {" \tA B\r\n": "A B", "\r": ""})


def test_round_significant_rounds_decimal_ties_to_even(spark):
    cases = {
        0.125: 0.12,
        0.135: 0.14,
        9.95: 10.0,
        1250.0: 1200.0,
        -0.125: -0.12,
        0.0: 0.0,
    }
    assert_function_results(
        spark,
        round_significant,
        "double",
        cases | {None: None, float("inf"): float("inf")},
    )


def test_round_significant_matches_decimal_arithmetic(spark):
    rng = random.Random(5)
    values = [
        float(f"{mantissa}e{exponent}")
        for mantissa in range(95, 1005, 5)
        for exponent in range(-40, 40)
    ]
    values += [
        rng.uniform(-10, 10) * 10.0 ** rng.randint(-300, 300) for _ in range(5000)
    ]
    for digits in (2, 4):
        context = Context(digits, ROUND_HALF_EVEN)
        expected = {
            value: float(context.create_decimal(repr(value))) for value in values
        }
        assert (
            evaluate_expression(
                spark, round_significant(col("x"), digits), "double", values
            )
            == expected
        )


def test_plain_decimal_round_trips_without_scientific_notation(spark):
    values = [1.2e-5, -1e-300, 0.001, 0.0, 1e7, -12345678.125, 1.5e22, 5e-324, 31.536]
    formatted = evaluate_expression(spark, plain_decimal("x"), "double", values)
    assert formatted[1.2e-5] == "0.000012" and formatted[1e7] == "10000000.0"
    assert all(
        "E" not in text and float(Decimal(text)) == value
        for value, text in formatted.items()
    )


def test_split_fields_matches_csv_reader(spark):
    lines = ["a,b", ",,", '"a,b",c', '"say ""hi""",""', ' a ,"b",']
    expected = {line: next(csv.reader([line])) for line in lines}
    expected['a,"b'] = None
    assert_function_results(
        spark, lambda line: transform(split_fields(line), unquote), "string", expected
    )


def test_parse_crop_label(spark):
    expected = {
        "MZE Rain-fed Low": ("MZE", "MZELR"),
        "Sweet  root Irrigation High": ("Sweet root", "Sweet rootHI"),
        "two words": None,
        "": None,
    }
    assert_function_results(spark, parse_crop_label, "string", expected)


def test_pad_clean_and_compose_codes(spark):
    assert_function_results(
        spark, pad_cluster_id, "string", {"3": "03", "03": "03", "123": "123", "": ""}
    )
    assert_function_results(
        spark, clean_code, "string", {"['Sweet root']\t": "Sweetroot\t"}
    )
    composed = evaluate_expression(
        spark, compose_code("PWR{x}'01"), "string", ["GAS", None]
    )
    assert composed == {"GAS": "PWRGAS'01", None: None}


def test_decode_path_decodes_only_percent_escapes(spark):
    assert_function_results(
        spark,
        decode_path,
        "string",
        {"a%20b+c": "a b+c", "100%": "100%", "%C3%91": "Ñ"},
    )


def test_sql_literals_preserve_special_characters(spark):
    values = ["O'L", "back\\slash", 'qu"ote', "Ñ\n", "${spark.app.name}"]
    df = constant_table(spark, zip(values), "x string")
    assert rows(df.filter(sql_in("x", values))) == rows(
        create_df(spark, "x string", zip(values))
    )
    assert df.selectExpr(sql_array(values)).first()[0] == values
    assert df.filter(sql_in("x", [])).isEmpty()
