"""Tests for building Merkle trees over WARC files and detecting corrupt records."""

import gzip
import hashlib
import random
from itertools import accumulate
from pathlib import Path

import pytest

from gridloom.llm.warc_fixity import (
    TREE_LEVELS,
    audit_replicas,
    find_corrupt_records,
    build_merkle_tree,
)
from tests.support import assert_rows_equal, rows


def make_warc_record(body: bytes) -> bytes:
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        body
    )
    return header + body + b"\r\n\r\n"


def archive() -> dict[str, list[bytes]]:
    """Return the stored records of each test file.

    Includes empty, duplicate and very large records, and payloads that resemble record headers.
    """
    rng = random.Random(10)
    bodies = [rng.randbytes(rng.randint(0, 40_000)) for _ in range(20)]
    bodies += [
        b"",
        b"",
        rng.randbytes(2_500_000),
        b"WARC/1.1 it is",
        gzip.compress(b"", mtime=0),
    ]
    records = list(map(make_warc_record, bodies))
    return {
        "plain.warc": records,
        "day 1/a+b%20.warc.gz": [
            gzip.compress(record, 0, mtime=0) for record in records
        ],
        "small.warc": records[:2],
        "empty.warc": [],
    }


def write(directory: Path, files: dict[str, list[bytes]]) -> str:
    directory.mkdir()
    for file_name, records in files.items():
        (directory / file_name).parent.mkdir(exist_ok=True)
        (directory / file_name).write_bytes(b"".join(records))
    return str(directory)


def offset(file_name: str, record_index: int) -> int:
    return sum(map(len, archive()[file_name][:record_index]))


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    replica_dir = write(tmp_path_factory.mktemp("warc") / "a b", archive())
    return build_merkle_tree(spark, replica_dir, block_bytes=100_000)


def test_leaves_match_records_regardless_of_file_splits(sound):
    expected = [
        (file_name, start, len(record), hashlib.sha256(record).hexdigest())
        for file_name, records in archive().items()
        for start, record in zip(accumulate(map(len, records), initial=0), records)
    ]
    leaves_df = sound.filter(f"depth = {len(TREE_LEVELS)}")
    assert_rows_equal(leaves_df.select("file", "offset", "length", "digest"), expected)
    assert rows(sound.filter("depth = 0"), "length") == [
        (sum(row[2] for row in expected),)
    ]


def test_majority_vote_detects_changed_missing_and_unexpected_records(
    spark, sound, tmp_path
):
    # Deliberately corrupt this replica.
    files = archive()
    gzip_name = "day 1/a+b%20.warc.gz"
    files["plain.warc"][22] = files["plain.warc"][22][:-9] + b"xxxxx\r\n\r\n"
    files[gzip_name][5] = b"\0" + files[gzip_name][5][1:]
    files["stray.warc"] = [files["small.warc"].pop()]
    corrupt_tree = build_merkle_tree(spark, write(tmp_path / "b", files))
    result_df = find_corrupt_records(
        {"damaged": corrupt_tree, "one": sound, "two": sound}
    )
    assert_rows_equal(
        result_df.select("replica", "file", "offset", "problem"),
        [
            ("damaged", "plain.warc", offset("plain.warc", 22), "changed"),
            ("damaged", gzip_name, offset(gzip_name, 4), "changed"),
            ("damaged", gzip_name, offset(gzip_name, 5), "missing"),
            ("damaged", "small.warc", offset("small.warc", 1), "missing"),
            ("damaged", "stray.warc", 0, "unexpected"),
        ],
    )


def test_records_after_deleted_bytes_are_reported_as_moved(spark, sound, tmp_path):
    # Deliberately corrupt this replica: delete three bytes and one of two identical records.
    files, file_name = archive(), "plain.warc"
    files[file_name][18] = files[file_name][18][:-7] + b"\r\n\r\n"
    deleted_bytes = 3 + len(files[file_name].pop(21))
    corrupt_tree = build_merkle_tree(spark, write(tmp_path / "b", files))
    result_df = find_corrupt_records({"sound": sound, "damaged": corrupt_tree})
    offsets = {i: offset(file_name, i) for i in range(18, 25)}
    assert_rows_equal(
        result_df.select("problem", "offset", "expected_offset"),
        [
            ("changed", offsets[18], offsets[18]),
            ("missing", offsets[21], offsets[21]),
            *(("moved", offsets[i] - 3, offsets[i]) for i in (19, 20)),
            *(("moved", offsets[i] - deleted_bytes, offsets[i]) for i in (22, 23, 24)),
        ],
    )


def test_tree_traversal_matches_brute_force_diff_under_random_corruption(
    spark, tmp_path
):
    rng = random.Random(11)
    intact_files = {
        f"{i}.warc": [
            make_warc_record(rng.randbytes(rng.randint(9, 9000))) for _ in range(200)
        ]
        for i in range(9)
    }

    def get_record_offsets(records: list[bytes]) -> dict[bytes, int]:
        return dict(zip(records, accumulate(map(len, records), initial=0)))

    # Corrupt each selected file in only one replica, so the other two form the majority.
    replicas, expected = {replica: dict(intact_files) for replica in "abc"}, []
    for file_name in list(intact_files)[:7]:
        replica, records = rng.choice("abc"), list(intact_files[file_name])
        for i in rng.sample(range(190), 3):
            first, second = records[i : i + 2]
            modified = first.replace(b"resource", b"response")
            records[i : i + 2] = rng.choice(
                [[modified, second], [second, first], [second]]
            )
        replicas[replica][file_name] = records
        actual, original = get_record_offsets(records), get_record_offsets(
            intact_files[file_name]
        )
        moved = (
            actual[record]
            for record in actual.keys() & original.keys()
            if actual[record] != original[record]
        )
        added = {actual[record] for record in actual.keys() - original.keys()}
        removed = {original[record] for record in original.keys() - actual.keys()}
        offsets_by_problem = {
            "moved": moved,
            "changed": added & removed,
            "missing": removed - added,
        }
        for problem, offsets in (
            offsets_by_problem | {"unexpected": added - removed}
        ).items():
            expected += [
                (replica, file_name, record_offset, problem)
                for record_offset in offsets
            ]
    assert {"changed", "missing", "moved"} <= {problem for *_, problem in expected}

    replica_dirs = {
        replica: write(tmp_path / replica, files) for replica, files in replicas.items()
    }
    audit_df = audit_replicas(spark, replica_dirs)
    assert_rows_equal(audit_df.select("replica", "file", "offset", "problem"), expected)


def test_skips_subtrees_with_matching_digests(sound):
    tampered_digest_expr = (
        f"IF(depth IN (0, 1, {len(TREE_LEVELS)}), 'other', digest) AS digest"
    )
    tampered_tree = sound.selectExpr(
        *(set(sound.columns) - {"digest"}), tampered_digest_expr, "'x' AS replica"
    )
    assert rows(find_corrupt_records({"one": sound, "two": tampered_tree})) == []


def test_empty_replicas_report_no_corruption(spark, tmp_path):
    replica_dirs = {
        "a": write(tmp_path / "a", {}),
        "b": write(tmp_path / "b", {"empty.warc": []}),
    }
    assert rows(audit_replicas(spark, replica_dirs)) == []
