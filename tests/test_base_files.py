"""Tests for the base directory files that are carried over into a dataset built on top of it."""

import hashlib

import pytest

from gridloom import raw_files
from gridloom.raw_files import list_entries
from gridloom.sinks.csv_folders import read_base_file_outcomes
from tests.support import rows, write_files

TABLE_FILES = {
    "REGION.csv": "VALUE\nR\n",
    "OperationalLife.csv": "REGION,TECHNOLOGY,VALUE\nR,T,1\n",
}
OTHER_FILES = {
    "ok.txt": "plain",
    "_notes.txt": "\N{BYTE ORDER MARK}a\r\n",
    ".provenance": "",
    "reports/x.txt": "somebody's own",
    "reports/audit/part-00000.csv": "so is this",
    ".git/objects/_a/b c/%41+ñ\n.gz": "not compressed",
    "_temporary.txt": "only named like a draft",
    ".lonely.crc": "belongs to no file",
}


def collect_outcomes(spark, base_dir: str) -> dict[str, str]:
    return dict(rows(read_base_file_outcomes(spark, base_dir), "file_path", "outcome"))


def test_large_directory_listing_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch, written_rows
):
    monkeypatch.setattr(raw_files, "ENTRIES_PER_WALK", 5)
    files = {
        f"top/{a}/{b}/.{c}": "x" * c
        for a in range(6)
        for b in range(3)
        for c in range(3)
    }
    base_dir = write_files(tmp_path, files | {"closed/inside": ""})
    entries_df = list_entries(spark, base_dir, unopened={"closed"})
    assert dict(rows(entries_df.filter("NOT is_folder"), "file_path", "n_bytes")) == {
        name: len(text) for name, text in files.items()
    }
    assert entries_df.count() == len(files) + 6 * 3 + 6 + 2
    assert len(written_rows) > 2 and next(iter(written_rows.values())) < 20
