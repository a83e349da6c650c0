"""Line-based text readers for inputs whose schema varies between files.

Spark splits large files across tasks, so no file has to fit in a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    input_file_block_start,
    length,
    lit,
    regexp_replace,
    struct,
    substring,
    substring_index,
    when,
)

from gridloom.filesystem import FileSystem, batched_listing
from gridloom.functions.text import decode_path
from gridloom.operators.ordering import number_rows_in_runs, row_index_in_partition
from gridloom.raw_files import list_files
from gridloom.workspace import materialize

CLUSTER_PREFIXES = {
    "yield": "yield_",
    "precip": "precip_",
    "evap": "evap_",
    "deficit": "deficit_",
}


def _slash_count_sql(spark: SparkSession, folder: str, uri_expr: str) -> str:
    """Build SQL that counts the slashes in a file's URI up to the end of the ``folder`` prefix."""
    # "file:/a" has one slash before its first segment; "file:///a" and "hdfs://host/a" have three.
    return f"IF(contains({uri_expr}, '://'), 3, 1) + {FileSystem(spark, folder).depth(folder)}"


def first_path_segment(spark: SparkSession, folder: str, uri_expr: str) -> Column:
    """Return the first segment of :func:`relative_path` without computing the URI's length."""
    prefix_sql = f"substring_index({uri_expr}, '/', {_slash_count_sql(spark, folder, uri_expr)} + 1)"
    return expr(f"substring_index({prefix_sql}, '/', -1)")


def relative_path(spark: SparkSession, folder: str, uri_expr: str) -> Column:
    """Return the path of the file at ``uri_expr`` relative to ``folder``, still URI-encoded."""
    slash_count = _slash_count_sql(spark, folder, uri_expr)
    return expr(
        f"substring({uri_expr}, length(substring_index({uri_expr}, '/', {slash_count})) + 2)"
    )


class TextFolder:
    """Recursive reader for a folder of text files, identified by their relative ``file_path``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        with batched_listing(spark):
            self._scan = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)

    def _relative(self, uri_expr: str) -> Column:
        return decode_path(relative_path(self._spark, self._folder, uri_expr)).alias(
            "file_path"
        )

    def paths(self) -> DataFrame:
        """List all file paths, including empty files."""
        return list_files(self._spark, self._folder)

    def unnumbered_lines(self) -> DataFrame:
        """Return each ``raw_line`` without its line ending.

        ``run`` and ``counter`` are the sort keys for the lines within a file.
        """
        return self._scan.select(
            self._relative("input_file_name()"),
            regexp_replace("value", r"\r\z", "").alias("raw_line"),
            input_file_block_start().alias("run"),
            row_index_in_partition().alias("counter"),
        )

    def lines(self) -> DataFrame:
        """Return each ``raw_line`` with its 1-based ``line_no`` within its file."""
        return number_rows_in_runs(self.unnumbered_lines(), ["file_path"], "line_no")


def read_cluster_lines(
    spark: SparkSession, folder: str, prefixes: Mapping[str, str] = CLUSTER_PREFIXES
) -> DataFrame:
    """Read the land cluster files ``<prefix><country>.csv``, with one prefix per file kind.

    If several prefixes match, the longest takes precedence. A file may also be a directory of
    part files, of which only the first has the header.
    """
    file_name = substring_index("file_path", "/", 1)
    prefix_matches = [
        when(
            file_name.startswith(prefix) & file_name.endswith(".csv"),
            struct(
                substring(
                    file_name, len(prefix) + 1, length(file_name) - len(prefix) - 4
                ).alias("code"),
                lit(kind).alias("kind"),
            ),
        )
        for kind, prefix in sorted(prefixes.items(), key=lambda item: -len(item[1]))
    ]
    lines_df = (
        TextFolder(spark, folder)
        .unnumbered_lines()
        .withColumn("file", coalesce(*prefix_matches))
    )
    # Positions depend on the input splits, so materialize them before anything compares them.
    return materialize(
        lines_df.filter("file IS NOT NULL").select(
            decode_path(col("file.code")).alias("country"),
            col("file.kind").alias("file_kind"),
            "raw_line",
            struct("file_path", "run", "counter").alias("position"),
        )
    )
