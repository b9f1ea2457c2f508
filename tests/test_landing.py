"""Test reading source files and ingesting them into the raw zone."""

import gzip
import random
from hashlib import sha256

import pytest

from tests.support import assert_rows_equal, stopped_before_publishing, write_text_file
from tillhouse.plans.landing import NAME_CONFLICT_MESSAGE, land_files
from tillhouse.session import settings
from tillhouse.sources.deliveries import (
    explode_lines,
    scan_lines,
    reassemble_split_lines,
)
from tillhouse.sources.folders import BLOCK_BYTES_SETTING, PART_BYTES_SETTING
from tillhouse.sources.tables import Table, read_table

# Synthetic source files; stray.bin is deliberately invalid UTF-8.
FILE_CONTENTS = {
    "profile/a b+c%20.csv": "\ufeffheader\r\n1,Änn\r\n".encode(),
    "profile/twin.csv": "\ufeffheader\r\n1,Änn\r\n".encode(),
    "transaction/2025-07-01/empty.csv": b"",
    "transaction/2025-07-01/unended.csv": b"header\nlast",
    "transaction/marked and unended.csv": "\ufeffheader\r\r\n\nlast\r".encode(),
    "transaction/_late.csv": b"header\nlate\n",
    ".hidden/.note": "ä\n".encode("utf-16"),
    "stray.parquet": b"no table",
    "stray.bin": b"\xff\x00\xfe",
}


@pytest.fixture
def source(tmp_path):
    for name, content in FILE_CONTENTS.items():
        path = tmp_path / "source store" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return tmp_path / "source store"


def read_landed_files(spark, table_path):
    parts = read_table(spark, table_path).toPandas().sort_values("part_no")
    return parts.groupby("object_name").content.agg(b"".join).to_dict()


def test_files_are_copied_byte_for_byte(spark, source, target):
    manifest = land_files(spark, str(source), target)
    assert read_landed_files(spark, target) == FILE_CONTENTS
    assert_rows_equal(
        manifest.select("object_name", "status", "size_bytes", "sha256", "source"),
        [
            (name, "copied", len(raw), sha256(raw).hexdigest(), f"{source}/{name}")
            for name, raw in FILE_CONTENTS.items()
        ],
    )


@pytest.mark.parametrize("part_bytes", ["1", "4"])
def test_part_size_does_not_affect_content_checksums_or_lines(
    spark, source, target, part_bytes
):
    expected = (
        land_files(spark, str(source), f"{target}/whole").drop("destination").collect()
    )
    with settings(spark, {PART_BYTES_SETTING: part_bytes}):
        assert_rows_equal(
            land_files(spark, str(source), f"{target}/parts").drop("destination"),
            expected,
        )
    assert read_landed_files(spark, f"{target}/parts") == FILE_CONTENTS
    unsplit_df, split_df = (
        read_table(spark, f"{target}/{table_name}") for table_name in ("whole", "parts")
    )
    assert split_df.count() > unsplit_df.count()
    assert_rows_equal(
        explode_lines(reassemble_split_lines(split_df)),
        explode_lines(reassemble_split_lines(unsplit_df)).collect(),
    )


def test_large_files_respect_max_part_size_regardless_of_content(
    spark, tmp_path, target
):
    contents = {
        "a.csv": b"1,Ann\n" * 200_000,
        "b.gz": gzip.compress(random.randbytes(900_000)),
        "c": bytes(900_000),
    }
    (tmp_path / "large.parquet").mkdir()
    for name, content in contents.items():
        (tmp_path / "large.parquet" / name).write_bytes(content)
    manifest = land_files(spark, f"files={tmp_path}/large.parquet", target)
    assert read_landed_files(spark, target) == contents
    assert_rows_equal(
        manifest.select("object_name", "sha256"),
        [(name, sha256(raw).hexdigest()) for name, raw in contents.items()],
    )
    assert read_table(spark, target).where("length(content) > 256 * 1024").isEmpty()


def test_name_conflict_is_rejected_without_overwriting(spark, source, target):
    land_files(spark, str(source), target)
    write_text_file(source / "stray.bin", "changed")
    write_text_file(source / "Stray.bin", "new")
    manifest = land_files(spark, str(source), target).select(
        "object_name", "status", "sha256", "error"
    )
    assert_rows_equal(
        manifest.where("status = 'refused'"),
        [(name, "refused", None, NAME_CONFLICT_MESSAGE) for name in FILE_CONTENTS],
    )
    with pytest.raises(FileExistsError):
        land_files(spark, str(source), target, strict=True)
    assert read_table(spark, target).count() == len(FILE_CONTENTS) + 1
    assert read_landed_files(spark, target) == FILE_CONTENTS | {"Stray.bin": b"new\n"}


def test_interrupted_landing_commits_nothing(spark, source, target):
    with stopped_before_publishing(target):
        land_files(spark, str(source), target)
    assert not Table(spark, target).exists()
    land_files(spark, str(source), target, strict=True)
    assert read_landed_files(spark, target) == FILE_CONTENTS


def test_scan_lines_preserves_line_content(spark, tmp_path):
    lines = ['"a,b",\tc ', "", "header", "lone\rreturn", "\x01,é"]
    write_text_file(tmp_path / "lf.csv", "header", *lines)
    write_text_file(tmp_path / "_late.csv", "header", *lines)
    write_text_file(tmp_path / "stray.parquet", "header")
    write_text_file(tmp_path / "only_header.csv", "header")
    (tmp_path / "crlf.csv").write_bytes("\r\n".join(["header", *lines]).encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress((tmp_path / "lf.csv").read_bytes())
    )
    expected = [
        (name, line_no, line, line.count(",") + 1)
        for name in ("lf.csv", "_late.csv", "crlf.csv", "packed.csv.gz")
        for line_no, line in enumerate(lines, start=2)
    ]
    assert_rows_equal(scan_lines(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("block_bytes", ["2000", "10", "3"])
def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path, block_bytes):
    path = write_text_file(
        tmp_path / "long.csv", *[f"line {line_no}" for line_no in range(1, 3000)]
    )
    with settings(spark, {BLOCK_BYTES_SETTING: block_bytes, PART_BYTES_SETTING: "300"}):
        lines = scan_lines(spark, path)
    assert_rows_equal(
        lines,
        [("long.csv", line_no, f"line {line_no}", 1) for line_no in range(2, 3000)],
    )
