"""Test that codes without special characters skip escaping and that the output is unchanged."""

from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_csv

from gridloom.functions.text import encode_name, escape_name
from gridloom.sinks.csv_folders import write_tables
from gridloom.sinks.csv_parts import QUOTING_OPTIONS
from tests.support import assert_rows_equal, read_all_files, create_df, read_table_lines

FIELDS_SCHEMA = "table string, A string, B string"
CODES = [
    "B-1.x_",
    "_a",
    ".a",
    "-a",
    "a b",
    " a",
    "#a",
    "a,b",
    'a"',
    "a\n",
    "a*",
    "a~",
    "é",
    "",
]


def test_plain_codes_bypass_encoders(spark, tmp_path, monkeypatch):
    for encoder in ("to_csv", "url_encode"):
        monkeypatch.setattr(F, encoder, lambda *_: lit("encoded"))
    df = create_df(spark, FIELDS_SCHEMA, [("Life.csv", "PWR_1", "-2.5")])
    write_tables(df.withColumn("table", encode_name("table")), str(tmp_path))
    assert read_table_lines(str(tmp_path), "Life") == ["A,B", "PWR_1,-2.5"]


def test_csv_output_matches_spark_to_csv(spark, tmp_path):
    pairs = product([*CODES, None], repeat=2)
    df = create_df(
        spark, FIELDS_SCHEMA, [("Life.csv", *pair) for pair in pairs]
    ).coalesce(1)
    write_tables(df, str(tmp_path))
    expected = df.select(to_csv(struct("A", "B"), QUOTING_OPTIONS)).collect()
    assert [*read_all_files(tmp_path).values()] == [
        "A,B\n" + "".join(f"{line}\n" for (line,) in expected)
    ]


def test_encode_name_matches_escape_name(spark):
    names_df = create_df(spark, "name string", zip(CODES))
    assert_rows_equal(
        names_df.select("name", encode_name("name")),
        zip(CODES, map(escape_name, CODES)),
    )
