"""Write datasets as solver input folders of CSV tables with headers.

Each core parameter is written by its own Spark job, and the jobs run concurrently. Filtering the
long-format DataFrame to one table lets Spark prune the other tables' inputs from that job's plan.
A table is committed with one rename regardless of its part count. Where the number of tables
depends on the data, tables with the same header share jobs and are committed by tasks rather than
by the driver.

Parameter tables repeat their codes for every year, so they compress well. ``compressed`` writes
the same part files, headers included, as ``.csv.gz``.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    monotonically_increasing_id,
    sha2,
)

from gridloom.catalog import (
    CORE_LAYOUTS,
    FUEL_SET_ALIAS,
    VALUE_HEADING,
    group_by_index,
    column_heading,
)
from gridloom.dataset import Dataset, explode_years, collect_years
from gridloom.filesystem import FileSystem, base_name
from gridloom.functions.literals import constant_table
from gridloom.functions.numbers import plain_decimal
from gridloom.functions.text import SENTINEL_TEXT, encode_name, escape_name
from gridloom.operators.relational import filter_by_codes, spread, union_all
from gridloom.raw_files import (
    copy_files,
    list_directory,
    exists,
    for_each,
    move_idempotent,
    open_atomic,
)
from gridloom.sinks.base_files import REPORT_MARKER, REPORTS_DIR, classify_base_files
from gridloom.sinks.csv_parts import QUOTING_OPTIONS, stage_parts, staging_folder_name
from gridloom.sinks.revisions import TASK_COMMIT_OPTIONS, Revisions, current_folder
from gridloom.workers import register_pickle_by_value
from gridloom.workspace import Action, run_concurrently

register_pickle_by_value(__name__)

LINES_PER_PART = 500_000
BASE_FILES_REPORT = "base_files"

_CSV_OPTIONS = {"header": True, **QUOTING_OPTIONS}
_RUN_DIGITS = 10


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a dataset folder."""
    return f"{folder}/{escape_name(name)}.csv"


def table_file_name(name: Column | str) -> Column:
    """Return the file name component of :func:`table_path` for a column of table names."""
    return concat(encode_name(name), lit(".csv"))


def format_csv_rows(df: DataFrame, index: Sequence[str], *extra_cols: str) -> DataFrame:
    """Select the index columns and ``val`` under their CSV headers, avoiding scientific notation.

    If the input has a ``years`` array, the year column is an array too, with one element per
    output line.
    """
    value = plain_decimal("val") if dict(df.dtypes)["val"] == "double" else col("val")
    reshaped_df = collect_years(df) if "model_year" in index else explode_years(df)
    csv_df = reshaped_df.select(
        *(f"`{column}`" for column in index), value, *extra_cols
    )
    return csv_df.toDF(*map(column_heading, (*index, "val")), *extra_cols)


def _lines_per_part(single_file: bool, compressed: bool) -> int | None:
    if single_file and compressed:
        raise ValueError("only tables that are made of parts can be compressed")
    return None if single_file else LINES_PER_PART


def _csv_writer(
    df: DataFrame, lines_per_part: int | None, compressed: bool
) -> DataFrameWriter:
    codec = "gzip" if compressed else "none"
    return df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=lines_per_part or 0, compression=codec
    )


def _group_within_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Stable-sort each partition by ``columns`` so that rows with equal keys are contiguous."""
    numbered_df = df.withColumn("line_no", monotonically_increasing_id())
    return numbered_df.sortWithinPartitions(*columns, "line_no").drop("line_no")


def _csv_writer_by_run(
    df: DataFrame, compressed: bool, *partition_cols: str
) -> DataFrameWriter:
    """Return a writer that writes each ``run`` of source lines as one file, without a shuffle."""
    padded_df = df.withColumn("run", lpad(col("run").cast("string"), _RUN_DIGITS, "0"))
    writer = _csv_writer(
        _group_within_partitions(padded_df, *partition_cols, "run"), None, compressed
    ).partitionBy(*partition_cols, "run")
    return writer.option("mapreduce.output.basename", "lines")


def _write_parts(
    df: DataFrame, path: str, lines_per_part: int | None, compressed: bool
) -> bool:
    """Write a table's part files to a new folder; return False and skip it if there are no lines."""
    fs = FileSystem(df.sparkSession, path)
    with fs.temporary_folder(fs.qualified(path).rpartition("/")[0]) as staging_dir:
        staged_df = stage_parts(
            df, df.columns, lit("/"), staging_dir, lines_per_part, compressed
        )
        staged_df.write.format("noop").mode("append").save()
        if has_lines := fs.exists(
            staged_path := f"{staging_dir}/{staging_folder_name('')}"
        ):
            fs.rename(staged_path, path)
    return has_lines


def _trailing_run_folder(table: str, run_dirs: Iterable[str]) -> str:
    """Return the path of the table's next ``run`` partition, numbered after all ``run_dirs``."""
    last_run = max(
        (int(run_dir.rpartition("=")[2]) for run_dir in run_dirs), default=-1
    )
    return f"{table}/run={last_run + 1:0{_RUN_DIGITS}d}"


def write_table(
    df: DataFrame,
    index: Sequence[str],
    path: str,
    order: Sequence[str] = (),
    single_file: bool = False,
    compressed: bool = False,
) -> None:
    """Write the index columns and ``val`` as a table at a new path.

    The table is a folder of part files, each with a header. If ``order`` is given, rows are sorted
    globally across the parts. An empty table is written with only its header.

    With ``single_file``, the table is one plain file instead. A single task writes it, so this is
    intended for models small enough to be solved on one machine.
    """
    write_args = (_lines_per_part(single_file, compressed), compressed)
    if single_file:
        present_cols = [column for column in index if column in df.columns]
        df = df.repartition(1).sortWithinPartitions(*(order or present_cols))
    elif order:
        df = df.orderBy(*order)
    fs = FileSystem(df.sparkSession, path)
    csv_df = format_csv_rows(df, index)
    with fs.temporary_folder(path.rpartition("/")[0] or ".") as staging_dir:
        if "years" not in df.columns:
            _csv_writer(csv_df, *write_args).csv(staging_dir)
        elif not _write_parts(csv_df, staging_dir, *write_args):
            _csv_writer(
                format_csv_rows(explode_years(df.limit(0)), index), *write_args
            ).csv(staging_dir)
        (staged_path,) = fs.children(staging_dir) if single_file else [staging_dir]
        fs.rename(staged_path, path)


def write_parameter(
    dataset: Dataset,
    name: str,
    folder: str,
    single_file: bool = False,
    compressed: bool = False,
) -> None:
    """Write one parameter of a dataset, preserving row order unless its keys are unique.

    Rows read directly from files are already ordered, so they are written to numbered subfolders
    without a shuffle. Only the rows appended after them are sorted, and go to the last subfolder.
    """
    param_df = dataset.params.filter(col("param") == name)
    index = dataset.layouts[name]
    path = table_path(folder, name)
    order = () if name in dataset.unique else ("position", *index, "val")
    if order and "run" in param_df.columns and not single_file:
        runs_df = explode_years(param_df.filter("run IS NOT NULL"))
        _csv_writer_by_run(format_csv_rows(runs_df, index, "run"), compressed).csv(path)
        run_dirs = FileSystem(param_df.sparkSession, path).children(path)
        param_df = param_df.filter("run IS NULL")
        path = _trailing_run_folder(path, run_dirs)
    write_table(param_df, index, path, order, single_file, compressed)


def _commit_table(
    staging_dir: str, folder: str, header: str, single_file: bool, table: str
) -> None:
    """Move a staged table, or a header-only one, to its final path unless already committed."""
    if exists(f"{folder}/{table}"):
        return
    source, runs_dir = (
        f"{staging_dir}/{prefix}{staging_folder_name(table)}"
        for prefix in ("lines/", "runs/table=")
    )
    if exists(runs_dir):
        if exists(source):
            move_idempotent(
                source,
                _trailing_run_folder(
                    runs_dir, (run.base_name for run in list_directory(runs_dir))
                ),
            )
        source = runs_dir
    elif not exists(source):
        source = f"{staging_dir}/empty/{uuid.uuid4().hex}"
        with open_atomic(f"{source}/part-00000.csv") as part:
            part.write(f"{header}\n".encode())
    if single_file:
        (part,) = (
            entry
            for entry in list_directory(source)
            if entry.base_name.startswith("part-")
        )
        source = f"{source}/{part.base_name}"
    move_idempotent(source, f"{folder}/{table}")


def write_tables(
    df: DataFrame,
    folder: str,
    wanted: DataFrame | None = None,
    single_file: bool = False,
    runs_df: DataFrame | None = None,
    compressed: bool = False,
) -> None:
    """Write any number of tables with the same header to paths that do not exist yet.

    The ``table`` column holds each row's destination path, relative to ``folder``. Tables listed in
    ``wanted`` that have no rows are written with only a header. Tasks both write and commit the
    tables, so the driver performs a constant number of file operations.

    ``runs_df`` holds additional rows with a ``run`` column, which come first in multi-part tables.
    """
    fs = FileSystem(df.sparkSession, folder)
    columns = df.drop("table").columns
    folder = fs.qualified(folder)
    header = ",".join(columns)
    with fs.temporary_folder(folder) as staging_dir:
        destination = concat("table", lit("/"))
        lines_per_part = _lines_per_part(single_file, compressed)
        df = _group_within_partitions(df, "table")
        table_name_dfs = [
            stage_parts(
                df,
                columns,
                destination,
                f"{staging_dir}/lines",
                lines_per_part,
                compressed,
            )
        ]
        if runs_df is not None:
            hashed_df = runs_df.withColumn("table", sha2("table", 256))
            writer = _csv_writer_by_run(hashed_df, compressed, "table")
            writer.options(**TASK_COMMIT_OPTIONS).csv(f"{staging_dir}/runs")
        if wanted is not None:
            table_name_dfs.append(wanted.select("table"))
        tables_df = spread(union_all(table_name_dfs), "table").distinct()
        for_each(
            tables_df, partial(_commit_table, staging_dir, folder, header, single_file)
        )


def write_parameter_group(
    df: DataFrame,
    index: Sequence[str],
    folder: str,
    wanted: DataFrame,
    single_file: bool = False,
    compressed: bool = False,
) -> None:
    """Write parameters that share an index, split by ``table`` and ordered by ``position``.

    As in :func:`write_parameter`, rows read directly from files are not shuffled.
    """
    order = ["table", "position", *(f"`{column}`" for column in index), "val"]
    runs_df = None
    if single_file:
        df = df.repartition("table").sortWithinPartitions(*order)
    elif "run" in df.columns:
        runs_df = format_csv_rows(
            explode_years(df.filter("run IS NOT NULL")), index, "table", "run"
        )
        df = df.filter("run IS NULL").orderBy(*order)
    else:
        df = df.orderBy(*order)
    write_tables(
        format_csv_rows(df, index, "table"),
        folder,
        wanted,
        single_file,
        runs_df,
        compressed,
    )


def _parameter_write_actions(
    dataset: Dataset, folder: str, single_file: bool, compressed: bool
) -> Iterator[Action]:
    """Yield one write action per core parameter and one per group of others sharing an index."""
    spark = dataset.params.sparkSession
    table_col = table_file_name("param")
    batched_layouts = {}
    for name, index in dataset.layouts.items():
        if name in CORE_LAYOUTS or "table" in map(str.lower, index):
            yield partial(
                write_parameter, dataset, name, folder, single_file, compressed
            )
        else:
            batched_layouts[name] = index
    for index, names in group_by_index(batched_layouts).items():
        group_df = filter_by_codes(dataset.params, "param", names).withColumn(
            "table", table_col
        )
        required_df = constant_table(spark, zip(names), "param string").withColumn(
            "table", table_col
        )
        yield partial(
            write_parameter_group,
            group_df,
            index,
            folder,
            required_df,
            single_file,
            compressed,
        )


def write_sets(
    sets: DataFrame, names: Iterable[str] | None, folder: str, single_file: bool = False
) -> None:
    """Write the named sets (all non-empty sets if None) as ordered single-column tables."""
    table_col = table_file_name("set_name").alias("table")
    required_df = None
    if names is not None:
        if not (names := sorted(names)):
            return
        sets = filter_by_codes(sets, "set_name", names)
        required_df = constant_table(
            sets.sparkSession, zip(names), "set_name string"
        ).select(table_col)
    if single_file:
        members_df = sets.repartition("set_name").sortWithinPartitions(
            "set_name", "position"
        )
    else:
        members_df = sets.orderBy("set_name", "position")
    csv_df = members_df.select(table_col, col("code").alias(VALUE_HEADING))
    write_tables(csv_df, folder, required_df, single_file)


def write_report(report_df: DataFrame, folder: str, name: str) -> None:
    """Write a human-readable report to ``<folder>/reports/<name>``."""
    fs = FileSystem(report_df.sparkSession, folder)
    with fs.temporary_folder(f"{folder}/{REPORTS_DIR}") as staging_dir:
        report_df.write.options(**_CSV_OPTIONS).csv(staging_dir)
        fs.write_line(f"{staging_dir}/{REPORT_MARKER}", name)
        fs.rename(staging_dir, f"{folder}/{REPORTS_DIR}/{name}")


def read_report(spark: SparkSession, folder: str, name: str, fields: str) -> DataFrame:
    """Read a report with the DDL schema ``fields``; return an empty DataFrame if it is missing."""
    path = f"{folder}/{REPORTS_DIR}/{name}"
    if not FileSystem(spark, folder).exists(path):
        return constant_table(spark, [], fields)
    options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": SENTINEL_TEXT}
    return spark.read.schema(fields).options(**options).csv(path)


def copy_base_files(
    spark: SparkSession,
    base: str,
    folder: str,
    generated_tables: Iterable[str],
    generated_reports: Iterable[str] = (),
) -> None:
    """Copy the base dataset's remaining files, whatever their names, to ``folder`` byte for byte.

    Generated tables and reports are never overwritten; see :mod:`gridloom.sinks.base_files` for
    the other exclusions. The ``base_files`` report records every file's outcome and also serves as
    the completion marker.
    """
    if FileSystem(spark, folder).exists(f"{folder}/{REPORTS_DIR}/{BASE_FILES_REPORT}"):
        return
    table_paths = (
        base_name(table_path(folder, name))
        for name in (*generated_tables, FUEL_SET_ALIAS)
    )
    report_paths = (
        f"{REPORTS_DIR}/{name}" for name in (*generated_reports, BASE_FILES_REPORT)
    )
    files_df = classify_base_files(spark, base, {*table_paths, *report_paths})
    copied_df = copy_files(files_df.filter("outcome = 'carried'"), base, folder)
    outcome_dfs = [
        files_df.filter("outcome <> 'carried'"),
        copied_df.withColumn("outcome", lit("carried")),
    ]
    write_report(union_all(outcome_dfs), folder, BASE_FILES_REPORT)


def read_base_file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the outcome of each base file, with the size and SHA-256 of its copy."""
    schema = "file_path string, outcome string, n_bytes bigint, digest string"
    return read_report(spark, folder, BASE_FILES_REPORT, schema)


def read_copied_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the base files copied to a folder, with the size and SHA-256 recorded at copy time."""
    return (
        read_base_file_outcomes(spark, folder)
        .filter("outcome = 'carried'")
        .drop("outcome")
    )


def write_dataset(
    dataset: Dataset,
    root: str,
    reports: Mapping[str, DataFrame] | None = None,
    single_file: bool = False,
    compressed: bool = False,
) -> str:
    """Write a complete dataset as the next revision of ``root`` and return that revision's folder.

    Nothing is reused from earlier revisions, so a rerun cannot leave stale tables in the output.
    """
    spark, reports = dataset.params.sparkSession, reports or {}
    with Revisions(spark, root).drafting() as draft_dir:
        actions = [
            partial(
                write_sets, dataset.sets, dataset.set_names, draft_dir, single_file
            ),
            *_parameter_write_actions(dataset, draft_dir, single_file, compressed),
            *(
                partial(write_report, report_df, draft_dir, name)
                for name, report_df in reports.items()
            ),
        ]
        if dataset.other_files:
            generated_tables = [*dataset.layouts, *dataset.set_names]
            actions.insert(
                0,
                partial(
                    copy_base_files,
                    spark,
                    dataset.other_files,
                    draft_dir,
                    generated_tables,
                    reports,
                ),
            )
        run_concurrently(spark, *actions)
    return current_folder(spark, root)
