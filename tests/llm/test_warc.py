from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.corpora import with_conflicting_columns
from vouchlens.llm import warc

# Synthetic page content that mimics a WARC record boundary.
EMBEDDED_WARC_HEADER = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"

PAGES = [
    (1, "https://example.org/a", "<p>é🙂</p>"),
    (9, "https://example.org/b\r\nWARC-Type: x", "<p>é🙂</p>"),
    (None, None, "<p>é🙂</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "https://example.org/trap", EMBEDDED_WARC_HEADER),
    (4, "https://example.org/trap", EMBEDDED_WARC_HEADER),
    (0, "https://example.org/trap", EMBEDDED_WARC_HEADER),
    (None, "https://example.org/alone", "alone"),
    (5, "https://example.org/long", "<b>long</b>" * 400_000),
]


def build_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <{record_id}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_indexed_records(path: str) -> list[bytes]:
    """Read a normalised archive, decompressing each record independently from its indexed offset."""
    data = Path(path).read_bytes()
    position = 0
    records = []
    for entry in map(
        json.loads, Path(path + warc.INDEX_SUFFIX).read_text().splitlines()
    ):
        assert entry["offset"] == position
        position += entry["length"]
        decompressor = zlib.decompressobj(31)
        records.append(decompressor.decompress(data[entry["offset"] : position]))
        assert decompressor.eof and not decompressor.unused_data
    assert position == len(data)
    return records


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_pages_round_trip(spark, tmp_path, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "whole"), file_bytes=1000
    )
    for archive in warc.normalise_archives(
        archives_df, f"file://{tmp_path}/split up"
    ).collect():
        assert archive.error is None
        assert b"".join(read_indexed_records(archive.path[7:])) == zlib.decompress(
            Path(archive.source).read_bytes(), 31
        )

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_id = max(
            (
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
    records_df = warc.read_archives(
        warc.read_index(spark, f"file://{tmp_path}/split up")
    )
    assert (
        Counter(map(tuple, warc.resolve_archived_pages(records_df).collect()))
        == expected
    )
    assert (
        records_df.filter("record_type = 'revisit' AND length(payload) > 0").count()
        == 0
    )


def test_normalises_any_compression_layout_and_reports_corruption(spark, tmp_path):
    records = [
        build_warc_record(1, EMBEDDED_WARC_HEADER.encode()),
        build_warc_record(2, b""),
        build_warc_record(3, bytes(range(256)) * 10_000),
    ]
    warc_bytes = b"".join(records)
    # The last three files are intentionally corrupted.
    files = {
        "a/one": (gzip.compress(warc_bytes), 3),
        "b/one": (gzip.compress(warc_bytes[:50]) + gzip.compress(warc_bytes[50:]), 3),
        "plain 100%": (warc_bytes, 3),
        "empty": (gzip.compress(b""), 0),
        "bad-stream": (gzip.compress(warc_bytes)[:-2000], 2),
        "bad-record": (gzip.compress(warc_bytes[:-2000]), 2),
        "bad-start": (gzip.compress(records[0] + b"something else\r\n"), 1),
    }
    for name, (data, _) in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(data)
    archives = warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
    ).collect()
    assert len(archives) == len(files)
    for archive in archives:
        name = archive.source.partition("/in/")[2].removesuffix(".warc.gz")
        assert (
            read_indexed_records(archive.path) == records[: files[name][1]]
            and archive.records == files[name][1]
        )
        assert (archive.error is not None) == name.startswith("bad")

    filtered_rows = warc.read_archives(
        warc.read_index(spark, str(tmp_path / "out")).filter("record_id = '<1>'")
    ).collect()
    assert [(row.record_type, row.payload) for row in filtered_rows] == [
        ("resource", EMBEDDED_WARC_HEADER.encode())
    ] * 6
