"""Validate and parse delivered files.

A file is accepted if its path is ``<delivery>/<country>/<Name>.csv`` for a core parameter and its
header contains each of that parameter's columns exactly once. Columns may be in any order, and
extra columns are allowed. Every non-empty data line is either parsed into a typed row or
quarantined for one of these reasons:

- ``unknown_table``, ``bad_header``: the whole file is rejected and reported as line 0.
- ``field_count``: the line has more or fewer fields than the header, or unbalanced quotes.
- ``bad_integer``: the year or mode is neither empty nor a number that fits in an int.
- ``bad_value``: the value is not empty, ``NaN`` or a number.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    transform,
)

from gridloom.catalog import (
    CORE_LAYOUTS,
    INDEX_COLUMNS,
    INTEGER_COLUMNS,
    column_heading,
)
from gridloom.functions.literals import sql_array, sql_literal
from gridloom.functions.text import split_fields, to_double, to_integer, unquote
from gridloom.operators.joins import Lookup, join_lookup
from gridloom.operators.ordering import number_rows
from gridloom.operators.relational import compute_once, spread
from gridloom.sinks.revisions import Revisions, current_folder
from gridloom.sources.text_files import TextFolder
from gridloom.workspace import materialize, run_concurrently

ROW_SCHEMA = (
    "file_id bigint, line_no int, country string, param string, region_code string, "
    "technology string, fuel string, emission string, timeslice string, op_mode int, "
    "model_year int, val double"
)
QUARANTINE_SCHEMA = (
    "file_id bigint, line_no int, file_path string, reason string, raw_line string"
)

_FIELDS = (*INDEX_COLUMNS, "val")
ROW_COLUMNS = ("file_id", "line_no", "country", "param", *_FIELDS)

_PATH_PATTERN = r"\A[^/]+/([^/]+)/([^/]+)\.csv\z"


def _validate_files(files_df: DataFrame) -> DataFrame:
    """Validate each path and ``header``; add the table, column positions and rejection ``reason``."""
    required_columns_sql = ", ".join(
        f"{sql_literal(name)}, {sql_array(map(column_heading, (*index, 'val')))}"
        for name, index in CORE_LAYOUTS.items()
    )
    header = regexp_replace("header", "\\A\N{BYTE ORDER MARK}", "")
    parsed_df = compute_once(
        files_df,
        country=regexp_extract("file_path", _PATH_PATTERN, 1),
        param=regexp_extract("file_path", _PATH_PATTERN, 2),
        headings=transform(split_fields(header), unquote),
    ).withColumn("needed", expr(f"try_element_at(map({required_columns_sql}), param)"))
    return parsed_df.selectExpr(
        "*",
        "size(headings) AS width",
        f"""transform({sql_array(map(column_heading, _FIELDS))}, heading ->
                IF(array_contains(needed, heading), int(array_position(headings, heading)), 0) - 1
            ) AS places""",
        """CASE WHEN needed IS NULL THEN 'unknown_table'
                WHEN headings IS NULL OR exists(needed, heading ->
                         size(array_remove(headings, heading)) <> size(headings) - 1)
                THEN 'bad_header' END AS reason""",
    ).drop("header", "headings", "needed")


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines using their file's column positions and set a ``reason`` on invalid ones."""
    split_df = compute_once(lines_df, fields=split_fields(F.col("raw_line")))
    fields_df = split_df.selectExpr(
        "*", *(f"get(fields, places[{i}]) AS {name}" for i, name in enumerate(_FIELDS))
    )
    unquoted_df = compute_once(
        fields_df, **{f"{name}_text": unquote(F.col(name)) for name in _FIELDS}
    )
    cleaned_df = unquoted_df.withColumns(
        {name: expr(f"nullif({name}_text, '')") for name in _FIELDS}
    )
    numeric_cols = {name: to_integer(F.col(name)) for name in INTEGER_COLUMNS}
    numeric_cols["val"] = to_double(F.col("val"))
    parsed_df = compute_once(
        cleaned_df, **{f"{name}_read": col for name, col in numeric_cols.items()}
    )
    validated_df = parsed_df.withColumn(
        "reason",
        expr("""CASE WHEN fields IS NULL OR size(fields) <> width THEN 'field_count'
                    WHEN op_mode IS NOT NULL AND op_mode_read IS NULL
                      OR model_year IS NOT NULL AND model_year_read IS NULL THEN 'bad_integer'
                    WHEN val <> 'NaN' AND val_read IS NULL THEN 'bad_value' END"""),
    )
    return validated_df.selectExpr(
        *(
            f"{name}_read AS {name}" if name in numeric_cols else name
            for name in ROW_COLUMNS
        ),
        "file_path",
        "reason",
        "IF(reason IS NULL, NULL, raw_line) AS raw_line",
    )


@dataclass(frozen=True)
class Deliveries:
    """Delivered files and the data lines of accepted files, each with a nullable rejection reason."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_bodies(cls, uploads_df: DataFrame) -> "Deliveries":
        """Parse files from a table of ``file_id``, ``file_path``, ``sent_at`` and ``body``."""
        header = regexp_extract("body", r"\A([^\n]*?)(?:\r?\n|\z)", 1)
        files_df = _validate_files(uploads_df.withColumn("header", header))
        lines_df = (
            files_df.filter("reason IS NULL")
            .select("*", posexplode(split("body", r"\r?\n")).alias("place", "raw_line"))
            .filter("place > 0 AND raw_line <> ''")
            .withColumn("line_no", expr("place + 1"))
        )
        return cls(
            files_df.drop("body"), _parse_lines(spread(lines_df, "file_id", "line_no"))
        )

    @classmethod
    def from_folders(
        cls, spark: SparkSession, input_dir: str, upload_log_df: DataFrame | None = None
    ) -> "Deliveries":
        """Read and parse the files under ``input_dir``.

        ``upload_log_df`` has each file's ``file_id``, ``file_path`` and ``sent_at``, plus its
        ``stored_path`` if files are stored under different paths than they were uploaded with.
        Without a log, file IDs are assigned in path order.
        """
        folder = TextFolder(spark, input_dir)
        if upload_log_df is None:
            upload_log_df = number_rows(
                materialize(folder.paths()), [], ["file_path"], "file_id"
            )
        if "stored_path" not in upload_log_df.columns:
            upload_log_df = upload_log_df.withColumn("stored_path", F.col("file_path"))
        raw_df = folder.lines().selectExpr(
            "file_path AS stored_path", "int(line_no)", "raw_line"
        )
        headers_df = raw_df.filter("line_no = 1").selectExpr(
            "stored_path", "raw_line AS header"
        )
        file_lookup = Lookup(
            _validate_files(upload_log_df.join(headers_df, "stored_path", "left"))
        )
        body_df = raw_df.filter("line_no > 1 AND raw_line <> ''")
        lines_df = file_lookup.attach_to(body_df, ["stored_path"], ["line_no"]).filter(
            "reason IS NULL"
        )
        return cls(file_lookup.rows, _parse_lines(lines_df))

    def materialized(self) -> "Deliveries":
        """Return a materialized copy that can be reused without parsing the files again."""
        spark = self.files.sparkSession
        tasks = (partial(materialize, df) for df in (self.files, self.lines))
        return Deliveries(*run_concurrently(spark, *tasks))

    def accepted_files(self) -> DataFrame:
        return self.files.filter("reason IS NULL")

    def accepted_rows(self) -> DataFrame:
        """Return one typed row per accepted line.

        Empty fields and NaN become null; codes are left unchanged.
        """
        return self.lines.filter("reason IS NULL").select(*ROW_COLUMNS)

    def current_rows(self) -> DataFrame:
        """Return the accepted rows from the latest accepted file per country and parameter."""
        latest_df = get_latest_files(self.accepted_files()).select("file_id")
        return join_lookup(
            self.accepted_rows(), latest_df, ["file_id"], ["line_no"], "left_semi"
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected files and lines with their rejection reasons."""
        files_df = self.files.selectExpr(
            "file_id", "0 AS line_no", "file_path", "reason"
        )
        lines_df = self.lines.select(*files_df.columns, "raw_line")
        return lines_df.unionByName(files_df, allowMissingColumns=True).filter(
            "reason IS NOT NULL"
        )

    def write_rows(self, folder: str) -> None:
        self.accepted_rows().write.partitionBy("param").parquet(f"{folder}/rows")

    def write_quarantine(self, folder: str) -> None:
        self.quarantine().write.parquet(f"{folder}/quarantine")


def get_latest_files(accepted_df: DataFrame) -> DataFrame:
    """Return the latest ``file_id`` and the ``n_versions`` count per country and parameter.

    Files without a ``sent_at`` timestamp are treated as the oldest.
    """
    sent_at = "sent_at" if "sent_at" in accepted_df.columns else "NULL"
    return accepted_df.groupBy("country", "param").agg(
        expr(f"max(struct({sent_at}, file_id)).file_id AS file_id"),
        count("*").alias("n_versions"),
    )


def ingest_folders(
    spark: SparkSession,
    input_dir: str,
    output: str,
    upload_log_df: DataFrame | None = None,
) -> str:
    """Ingest ``input_dir`` into Parquet tables ``rows`` (partitioned by param) and ``quarantine``.

    Both are written to a new revision of ``output``. Returns the revision's folder.
    """
    deliveries = Deliveries.from_folders(spark, input_dir, upload_log_df)
    with Revisions(spark, output).drafting() as staging_dir:
        run_concurrently(
            spark,
            lambda: deliveries.write_rows(staging_dir),
            lambda: deliveries.write_quarantine(staging_dir),
        )
    return current_folder(spark, output)


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted rows of the latest ingestion, including all versions of each file."""
    path = f"{current_folder(spark, folder)}/rows"
    return spark.read.schema(ROW_SCHEMA).parquet(path).select(*ROW_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rejected files and lines of the latest ingestion."""
    path = f"{current_folder(spark, folder)}/quarantine"
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
