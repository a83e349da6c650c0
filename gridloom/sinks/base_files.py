"""Select the files to copy from a base directory into a dataset derived from it.

Every file is copied, regardless of name or depth, unless one of these exclusion reasons applies:

``rewritten``
    The current run writes its own table or report at that path.
``earlier_report``
    The file belongs to a report on the run that wrote the base, so it is stale for this run.
``marker``
    The file is a marker, checksum or temporary file left by Spark, Hadoop or this library while
    writing the base.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substring_index, when

from gridloom.operators.joins import join_lookup
from gridloom.raw_files import list_entries

REPORTS_DIR = "reports"

# Distinguishes this library's reports from other directories stored under REPORTS_DIR.
REPORT_MARKER = "_REPORT"

# Spark's success markers and temp files, this library's temp files, and resumable-write markers.
_MARKER_PATTERNS = (
    r"(\A|/)(_SUCCESS\z|_temporary/)",
    r"(\A|/)(_temporary-[0-9a-f]{32}/|_attempt-[0-9a-f]{32}\z)",
    r"\A_runs/[0-9]+\z|\.csv/_RUN\z",
)

# Hadoop stores the checksum of a local file ``name`` in a sidecar file, ``.name.crc``.
_CHECKSUM_PATTERN = r"(\A|/)\.([^/]+)\.crc\z"


def _flag_checksum_files(entries_df: DataFrame) -> DataFrame:
    """Add ``is_checksum``, which is true for a ``.name.crc`` file only if ``name`` also exists."""
    path = col("file_path")
    data_files_df = entries_df.select(
        path.alias("owner"), lit(True).alias("is_checksum")
    )
    candidates_df = entries_df.filter(path.rlike(_CHECKSUM_PATTERN))
    keyed_df = candidates_df.withColumn(
        "owner", regexp_replace(path, _CHECKSUM_PATTERN, "$1$2")
    )
    non_checksum_df = entries_df.filter(~path.rlike(_CHECKSUM_PATTERN)).withColumn(
        "is_checksum", lit(False)
    )
    return (
        keyed_df.join(data_files_df, "owner", "left")
        .drop("owner")
        .unionByName(non_checksum_df)
    )


def _flag_report_files(entries_df: DataFrame) -> DataFrame:
    """Add ``is_reported``, which is true for entries under a directory with a report marker."""
    keyed_df = entries_df.withColumn("top", substring_index("file_path", "/", 2))
    markers_df = keyed_df.filter(
        col("file_path").rlike(rf"\A{REPORTS_DIR}/[^/]+/{REPORT_MARKER}\z")
    )
    report_dirs_df = markers_df.select("top", lit(True).alias("is_reported"))
    return join_lookup(keyed_df, report_dirs_df, ["top"], ["file_path"], "left").drop(
        "top"
    )


def classify_base_files(
    spark: SparkSession, base_dir: str, output_paths: Collection[str]
) -> DataFrame:
    """Assign each ``file_path`` in ``base_dir`` an ``outcome``: ``carried`` or an exclusion reason.

    ``output_paths`` are the paths of the current run's tables and reports. A directory at one of
    these paths is not traversed and yields a single row, however many part files it contains.
    """
    output_paths = frozenset(output_paths)
    path = col("file_path")
    is_output = path.isin(sorted(output_paths))
    entries_df = list_entries(spark, base_dir, output_paths).filter(
        is_output | ~col("is_folder")
    )
    outcome = (
        when(is_output | (path == REPORTS_DIR), "rewritten")
        .when(col("is_reported"), "earlier_report")
        .when(col("is_checksum") | path.rlike("|".join(_MARKER_PATTERNS)), "marker")
        .otherwise("carried")
    )
    flagged_df = _flag_checksum_files(_flag_report_files(entries_df))
    return flagged_df.select("file_path", outcome.alias("outcome"))
