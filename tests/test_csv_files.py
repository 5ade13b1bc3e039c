"""Tests for reading and writing CSV. All edge-case values are synthetic."""

from __future__ import annotations

import gzip
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparison import plan_of, sorted_rows
from vouchlens.operators.frames import literal_rows
from vouchlens.sources.csv_files import (
    ExportError,
    export_as_csv,
    read_csv,
    read_export,
    write_csv,
)
from vouchlens.sources.filesystem import HadoopFileSystem


@pytest.mark.parametrize("line_breaks", ["\n\r", ""])
def test_special_characters_round_trip(spark, tmp_path, line_breaks):
    alphabet = [
        '"',
        ",",
        "\\",
        *line_breaks,
        " ",
        "\t",
        "#",
        "a",
        "森",
        "\0",
        "\N{BYTE ORDER MARK}",
    ]
    values = [None, "null", "x" * 100_000]
    values += [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    original_df = literal_rows(
        spark,
        [(value, value, value) for value in values],
        "a string, b string, c string",
    )
    write_csv(original_df, str(tmp_path / "table.csv"), rows_per_file=300)
    assert sorted_rows(
        read_csv(spark, str(tmp_path / "table.csv"), ["a", "b", "c"])
    ) == sorted_rows(original_df)


@pytest.mark.parametrize("multi_line", [True, False])
def test_columns_are_resolved_by_header_per_file(spark, tmp_path, multi_line):
    (tmp_path / "plain.csv").write_bytes(b"a,b\n1,null\n")
    (tmp_path / "reordered [v2] 100%.csv").write_bytes(b'B,extra,"a"\n,x,2\n')
    (tmp_path / "windows.csv").write_bytes(b"\xef\xbb\xbfa,b\r\n3, y \r\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'\nb,a\n"",4\n'))
    (tmp_path / "ragged.csv").write_bytes(b"a,b\n5\n6,z,surplus\n")
    (tmp_path / "nothing.csv").write_bytes(b"")
    assert sorted_rows(read_csv(spark, str(tmp_path), ["a", "b"], multi_line)) == [
        ("1", "null"),
        ("2", None),
        ("3", " y "),
        ("4", None),
        ("5", None),
        ("6", "z"),
    ]


def test_large_file_is_split_unless_it_has_multiline_values(session_with, tmp_path):
    spark = session_with({"spark.sql.files.maxPartitionBytes": "16k"})
    csv_text = "a,b\n" + "".join(f'{i},"say ""hi"", {i}"\n' for i in range(5000))
    expected = [(str(i), f'say "hi", {i}') for i in range(5000)]
    (tmp_path / "plain.csv").write_text(csv_text)
    single_line_df = read_csv(spark, str(tmp_path / "plain.csv"), ["a", "b"])
    assert single_line_df.selectExpr(
        "spark_partition_id()"
    ).distinct().count() > 4 and sorted_rows(single_line_df) == sorted(expected)

    (tmp_path / "broken.csv").write_text(csv_text + 'last,"two\nlines"\n')
    combined_df = read_csv(spark, str(tmp_path), ["a", "b"])
    assert sorted_rows(combined_df) == sorted(
        [*expected, *expected, ("last", "two\nlines")]
    )
    assert plan_of(combined_df).count("REBALANCE") == 1


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(ExportError, match="user_referrals.csv is absent"):
        read_export(spark, str(tmp_path))


def test_missing_column_error_includes_file_and_column_names(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "short.csv").write_text("a\n1\n")
    with pytest.raises(ExportError, match=r"short.csv lacks the column\(s\) b"):
        read_csv(spark, str(tmp_path), ["a", "b"])


def test_leads_are_exported_under_their_file_name(spark, odd_dir):
    file_names = [
        entry.path.rpartition("/")[2]
        for entry in HadoopFileSystem(spark).find(export_as_csv(spark, odd_dir), "*")
    ]
    assert len(file_names) == 7 and "lead_log.csv" in file_names


def test_staged_export_is_gzipped_csv_with_headers(spark, odd_dir):
    part_files = list(
        Path(urlparse(export_as_csv(spark, odd_dir)).path).glob(
            "user_referrals.csv/part-*"
        )
    )
    assert part_files and all(
        gzip.decompress(part_file.read_bytes()).startswith(b"referral_id,")
        for part_file in part_files
    )
