"""Tests that the collection step avoids redundant scans of the delivered files."""

from pyspark.sql.functions import udf

from gridloom.ingestion.collection import write_country_folders
from gridloom.ingestion.deliveries import Deliveries
from tests.support import create_df, read_table_lines


def test_parses_input_once_for_tables_and_quarantine(spark, tmp_path):
    # The last line is intentionally invalid so that it is quarantined.
    body = "REGION,TECHNOLOGY,VALUE\nR,A,1\nR,B,2\nR,C,forty\n"
    uploads_df = create_df(
        spark, "national_files", [(1, "first/AAA/OperationalLife.csv", body)]
    )
    deliveries = Deliveries.from_bodies(uploads_df)
    parse_count = spark.sparkContext.accumulator(0)

    def count_parsed_line(reason):
        parse_count.add(1)
        return reason

    lines_df = deliveries.lines.withColumn(
        "reason", udf(count_parsed_line).asNondeterministic()("reason")
    )
    output_dir = write_country_folders(
        Deliveries(deliveries.files, lines_df), str(tmp_path)
    )
    assert read_table_lines(f"{output_dir}/AAA", "OperationalLife")[1:] == [
        "R,A,1.0",
        "R,B,2.0",
    ]
    assert parse_count.value == 3
