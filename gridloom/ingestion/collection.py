"""Consolidate delivered files into the per-country folders that translation reads.

Teams send multiple versions of a table, in their own column order and with some malformed lines.
This step keeps the latest accepted version of each table and writes it in the declared layout, so
that downstream jobs, which fail on malformed files, can run on the result.
"""

from functools import partial

from pyspark.sql.functions import concat, lit

from gridloom.catalog import CORE_LAYOUTS, group_by_index
from gridloom.functions.text import encode_name
from gridloom.ingestion.deliveries import Deliveries, get_latest_files
from gridloom.operators.joins import Lookup
from gridloom.operators.relational import filter_by_codes
from gridloom.sinks.csv_folders import (
    table_file_name,
    write_parameter_group,
    write_report,
)
from gridloom.sinks.revisions import Revisions, current_folder
from gridloom.workspace import materialize, delete_materialized, run_concurrently


def write_country_folders(
    deliveries: Deliveries, root: str, single_file: bool = False
) -> str:
    """Write each table's latest version as ``<country>/<Name>.csv`` in a new revision of ``root``.

    Line order is preserved, and a file with no accepted lines produces a header-only CSV. The
    ``current_files`` report lists each table's source file, and ``quarantine`` lists rejected input.
    The Spark job count is independent of the number of countries. Returns the revision's folder.
    """
    spark = deliveries.files.sparkSession
    parsed = deliveries.materialized()
    relative_path = concat(encode_name("country"), lit("/"), table_file_name("param"))
    latest_files = Lookup(
        get_latest_files(parsed.accepted_files()).withColumn("table", relative_path)
    )
    accepted_df = parsed.accepted_rows().withColumnRenamed("line_no", "position")
    joined_df = latest_files.attach_to(
        accepted_df, ["file_id", "country", "param"], ["position"]
    )
    lines_df = materialize(
        joined_df.drop("file_id", "country", "n_versions"), by="param"
    )

    def write_group(
        index: tuple[str, ...], param_names: list[str], folder: str
    ) -> None:
        rows_df, tables_df = (
            filter_by_codes(df, "param", param_names)
            for df in (lines_df, latest_files.rows)
        )
        write_parameter_group(rows_df, index, folder, tables_df, single_file)

    reports = {"current_files": latest_files.rows, "quarantine": parsed.quarantine()}
    with Revisions(spark, root).drafting() as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(write_group, *group, staging_dir)
                for group in group_by_index(CORE_LAYOUTS).items()
            ),
            *(
                partial(write_report, df, staging_dir, name)
                for name, df in reports.items()
            ),
        )
    delete_materialized(lines_df, latest_files.rows, parsed.files, parsed.lines)
    return current_folder(spark, root)
