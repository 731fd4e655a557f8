"""Tests for strict CSV reading from paths and bytes. All malformed files are synthetic."""

import hashlib
from collections import Counter
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from tests.awkward import EDGE_CASE_FILES
from tests.support import HEADER, csv_bytes, raw_row, collect_sorted_rows
from tillsift.operators.frames import create_small_dataframe
from tillsift.retail.tables import RAW, SOURCE_COLUMN_NAMES
from tillsift.sources import csv
from tillsift.sources.csv import (
    UnsoundCsv,
    inspect_csv,
    inspect_csv_chunks,
    read_chunks,
    read_raw_csv,
)
from tillsift.sources.folders import list_files

VALID_CSV = csv_bytes(raw_row())
RECORD = VALID_CSV.splitlines()[1]


def make_files_df(spark, contents):
    rows = [(f"{index}.csv", content) for index, content in enumerate(contents)]
    return create_small_dataframe(spark, rows, "file_name string, content binary")


@pytest.fixture(params=["path", "bytes"])
def read(request, spark, tmp_path):
    """Return a function that reads the given file contents in a single load."""

    def read_from_path(*contents):
        for index, content in enumerate(contents):
            (tmp_path / f"day 100%+{index}.csv").write_bytes(content)
        return read_raw_csv(spark, str(tmp_path), RAW.schema)

    def read_from_bytes(*contents):
        return read_raw_csv(spark, make_files_df(spark, contents), RAW.schema)

    return read_from_path if request.param == "path" else read_from_bytes


@pytest.fixture
def tiny_pieces(settings, monkeypatch):
    """Shrink split and chunk sizes to simulate large files with lines longer than a chunk."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(csv, "PIECE_BYTES", 37)
    monkeypatch.setattr(csv, "_USUAL_LINE_BYTES", 11)


def test_round_trip_preserves_arbitrary_text(read, tiny_pieces):
    rng = Random(5)
    values = [
        None,
        "",
        "NULL",
        " a ",
        "a,b",
        '"',
        'say ""hi""',
        "\\",
        "a\rb",
        "\xe9\U0001f600",
    ]
    rows = [tuple(rng.choices(values, k=7)) for _ in range(150)]
    rows += [
        rows[0],
        tuple(SOURCE_COLUMN_NAMES),
        ("x" * 2000, *[None] * 6),
        (None,) * 7,
    ]

    def format_field(text: str | None) -> str:
        if text is None:
            return ""
        return (
            text
            if text and not {*text} & {*',"'}
            else '"' + text.replace('"', '""') + '"'
        )

    lines = (
        rng.choice(["\n", "\r\n", "\n\r\n"]) + ",".join(map(format_field, row))
        for row in rows
    )
    loaded_df = read(HEADER + "".join(lines).encode(), HEADER, HEADER + b"\r\n")
    assert loaded_df.dtypes == [(name, "string") for name in SOURCE_COLUMN_NAMES]
    assert Counter(collect_sorted_rows(loaded_df)) == Counter(rows)


@pytest.mark.parametrize(
    "content",
    [
        b"",
        RECORD,
        b"\n" + VALID_CSV,
        b"\xef\xbb\xbf" + VALID_CSV,
        b"\xef\xbb\xbf" + VALID_CSV.rstrip(),
        VALID_CSV.replace(b"amount", b"Amount"),
        VALID_CSV.replace(b"signup_date,purchase_date", b"purchase_date,signup_date"),
    ],
    ids=[
        "empty",
        "none",
        "on line 2",
        "marked",
        "marked and unclosed",
        "case",
        "order",
    ],
)
def test_invalid_header_fails_eagerly(read, content):
    with pytest.raises(UnsoundCsv, match=r"1 of 2 files.*1\.csv \(bad_header\)"):
        read(VALID_CSV, content)


@pytest.mark.parametrize(
    "line",
    [
        b"T2,C2",
        RECORD + b",",
        b'"' + RECORD,
        b'"T"' + RECORD,
        b'"T\n"' + RECORD,
        b"\xe9" + RECORD,
    ],
    ids=["short", "long", "open quote", "after quote", "quoted line end", "not UTF-8"],
)
def test_malformed_record_raises_even_on_count(read, line):
    with pytest.raises(SparkRuntimeException, match=r"1\.csv has a malformed record"):
        read(VALID_CSV, VALID_CSV + line).count()


def test_load_without_files_fails(read):
    with pytest.raises(UnsoundCsv, match="no files"):
        read()


def test_reads_subdirectories_recursively(spark, tmp_path):
    (tmp_path / "north").mkdir()
    for directory in (tmp_path, tmp_path / "north"):
        (directory / "sales.csv").write_bytes(VALID_CSV)
    assert read_raw_csv(spark, str(tmp_path), RAW.schema).count() == 2
    assert len(list_files(spark, str(tmp_path))) == 2


def test_hidden_data_file_fails_load_but_success_marker_is_ignored(spark, tmp_path):
    (tmp_path / "_late").mkdir()
    for name in ("a[1].csv", "_late/{c}.csv", "_SUCCESS"):
        (tmp_path / name).write_bytes(VALID_CSV)
    assert read_raw_csv(spark, str(tmp_path), RAW.schema).count() == 2
    (tmp_path / "_b.csv").write_bytes(VALID_CSV)
    with pytest.raises(UnsoundCsv, match=r"1 of 3 files.*_b\.csv \(unreadable\)"):
        read_raw_csv(spark, str(tmp_path), RAW.schema)


def test_missing_path_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_raw_csv(spark, str(tmp_path / "absent.csv"), RAW.schema)


@pytest.mark.parametrize("piece_bytes", [1, 37, len(HEADER), len(HEADER) + 1])
def test_profile_is_independent_of_chunk_size(spark, monkeypatch, piece_bytes):
    files_df = make_files_df(spark, EDGE_CASE_FILES)
    expected = collect_sorted_rows(inspect_csv(files_df, RAW.schema))
    monkeypatch.setattr(csv, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(csv, "_USUAL_LINE_BYTES", 11)
    assert collect_sorted_rows(inspect_csv(files_df, RAW.schema)) == expected


def test_large_file_is_split_across_partitions(read, tiny_pieces, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_counts_df = (
        read(csv_bytes(*[raw_row()] * 200)).groupBy(spark_partition_id()).count()
    )
    assert max(row_count for _, row_count in partition_counts_df.collect()) < 100


def test_file_on_disk_is_checksummed_from_raw_bytes(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(VALID_CSV)
    chunks = read_chunks(spark, list_files(spark, str(tmp_path)))
    (profile,) = inspect_csv_chunks(chunks, RAW.schema).collect()
    assert profile.file_name.endswith("/one.csv")
    assert (profile.status, profile.checksum) == (
        "ok",
        hashlib.sha256(VALID_CSV).hexdigest(),
    )


def test_split_and_whole_file_reads_validate_identically(
    spark, tmp_path, tiny_pieces, monkeypatch
):
    for index, content in enumerate(
        [*filter(None, EDGE_CASE_FILES), csv_bytes(*[raw_row()] * 99)]
    ):
        (tmp_path / f"{index}.csv").write_bytes(content)

    def inspect_files() -> list[tuple]:
        profile_df = inspect_csv_chunks(
            read_chunks(spark, list_files(spark, str(tmp_path))), RAW.schema
        )
        return collect_sorted_rows(
            profile_df.select(
                "file_name", "status", "record_count", "first_malformed_line"
            )
        )

    expected = inspect_files()
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 10)
    assert inspect_files() == expected
