"""Write WARC web archives, make them seekable, and read them through an index.

An archive compressed as a single gzip stream is not splittable, so one task has to read it from the start.
`normalise_archives` does that once, rewriting each record as a separate gzip member and adding a sidecar index.
After that, any task has random access to any record.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.llm import warc_records as records
from vouchlens.llm.corpus import (
    Columns,
    map_partitions,
    estimate_num_partitions,
    steps,
    text_or_empty,
)
from vouchlens.llm.warc_records import MalformedArchiveError
from vouchlens.operators.frames import alias_columns
from vouchlens.operators.lookup import lookup
from vouchlens.sources.filesystem import HadoopFileSystem, join

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"

# The WARC profile for a revisit whose payload is identical to that of the record it refers to.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Target compressed sizes of a contiguous range of records, and of all the ranges assigned to one read task.
READ_RANGE_BYTES = 2**16
TASK_BYTES = 2**24

# Column name to WARC header field, for the index and for `read_archives`.
INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
HEADER_COLUMNS = {**INDEXED_FIELDS, "refers_to": "warc-refers-to", "page_id": "page-id"}

_GZIP_WBITS = zlib.MAX_WBITS + 16


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 2**23,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html`, and return the `path` of each archive.

    Each archive is a single gzip stream of about `file_bytes` uncompressed bytes. Payloads are deduplicated: the page
    with the largest id is written as a response, and its duplicates as revisits without a payload. Rows tied for that
    id are all responses, and null ids sort first. Null HTML is written as empty, and a null URL as `about:blank`.
    """
    rows = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    with steps(pages.sparkSession) as workspace:
        duplicates = rows.groupBy("digest").agg(
            *alias_columns(response=F.max("page_id"), copies=F.count("*"))
        )
        duplicates = workspace.store(
            duplicates.filter("copies > 1").drop("copies")
        ).frame
        sorted_df = lookup(rows, duplicates, "digest").sortWithinPartitions(
            "page_id", "digest", "url"
        )
        paths = map_partitions(
            sorted_df,
            partial(_write_partition, folder, date, file_bytes, level),
            "path string",
        )
        return workspace.keep(workspace.store(paths))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` file under `folder`."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite the archive at each distinct `path` into `folder`, with one gzip member per record and an index.

    Each source is decompressed in one streaming pass, with only one compressed record in memory at a time. It may be
    single-member gzip, multi-member gzip or uncompressed. Headers and blocks are copied byte for byte. The index
    has one JSON line per record with its member's `offset` and `length`.

    Returns one row per `source`, with its new `path` and its number of `records`. For a corrupt archive, the records
    before the corruption are kept and the failure is reported in `error`. An empty archive has no records, and null
    paths are ignored.
    """
    spark = archives.sparkSession
    HadoopFileSystem(spark).make_folder(folder)

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _iter_rows(batches):
            yield [[value] for value in _normalise_archive(row["path"], folder, level)]

    with steps(spark) as workspace:
        sources = workspace.store(archives.select("path").dropna().distinct())
        paths = sources.frame.repartition(max(sources.rows, 1))
        results = map_partitions(
            paths,
            normalise_partition,
            "source string, path string, records bigint, error string",
        )
        return workspace.keep(workspace.store(results))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the indexes of the normalised archives in `folder`, adding each record's archive `path`.

    Filter the result before passing it to `read_archives` to read a subset of the records.
    """
    index = spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index.withColumn("path", F.concat(F.lit(join(folder, "")), "archive")).drop(
        "archive"
    )


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index`, returning `HEADER_COLUMNS`, `payload` and `payload_digest`.

    The payload is the content block with any HTTP header removed. Revisit records have an empty payload.
    """
    locations = index.select("path", "offset", "length")
    # The index is tiny compared to its archives, so Spark's default partitioning would create too few read tasks.
    num_partitions = estimate_num_partitions(locations, F.col("length"), TASK_BYTES)
    partitioned = locations.repartition(
        num_partitions, "path", F.floor(F.col("offset") / READ_RANGE_BYTES)
    ).sortWithinPartitions("path", "offset")
    schema = (
        ", ".join(f"{name} string" for name in HEADER_COLUMNS)
        + ", payload binary, payload_digest string"
    )
    return map_partitions(partitioned, _read_partition, schema)


def resolve_archived_pages(records_df: DataFrame) -> DataFrame:
    """Return the page id and the full payload's size and digest for each record from `read_archives`.

    A revisit takes its size and digest from the response it references, and `refers_to` holds that response's page
    id. These are null if the response is missing.
    """
    sizes = records_df.withColumns(
        {"page_id": F.col("page_id").try_cast("long"), "payload": F.length("payload")}
    )
    with steps(records_df.sparkSession) as workspace:
        stored = workspace.keep(workspace.store(sizes.drop("url")))
    metadata = F.struct("page_id", "payload", "payload_digest")
    responses = (
        stored.filter("record_type = 'response'")
        .groupBy("record_id")
        .agg(F.max(metadata).alias("response"))
    )
    resolved = F.when(F.col("record_type") == "revisit", F.col("response")).otherwise(
        metadata
    )
    return lookup(
        stored, responses, {"refers_to": "record_id"}, spread_by="record_id"
    ).select(
        "page_id",
        *alias_columns(
            payload_bytes=resolved["payload"].cast("long"),
            payload_digest=resolved["payload_digest"],
        ),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _write_partition(
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
):
    pending = (_format_page_record(date, **page) for page in _iter_rows(batches))
    for file_index, first_record in enumerate(pending):
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        size = 0
        with records.new_file(path) as archive:
            for record in chain([first_record], pending):
                archive.write(compressor.compress(record))
                if (size := size + len(record)) >= file_bytes:
                    break
            archive.write(compressor.flush())
        yield [[path]]


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    html: str,
    digest: str,
    response: int | None,
):
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}').urn}>"

    payload = html.encode()
    is_revisit = response not in (None, page_id)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{records.payload_digest(payload)}",
        "WARC-Profile": IDENTICAL_PAYLOAD if is_revisit else None,
        "WARC-Refers-To": make_record_id(response) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return records.format_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _normalise_archive(
    source: str, folder: str, level: int
) -> tuple[str, str, int, str | None]:
    # Sources in different folders may share a file name, so prefix the output name with a hash of the full path.
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:16]}-{stem}.warc.gz"
    count, error = 0, None
    with ExitStack() as stack:
        stream = _open_decompressed(stack.enter_context(records.open_file(source)))
        # Files are closed in reverse order, so the index is never committed before its archive.
        index = stack.enter_context(records.new_file(f"{folder}/{name}{INDEX_SUFFIX}"))
        archive = stack.enter_context(records.new_file(f"{folder}/{name}"))
        try:
            while header := records.read_header(stream):
                offset = archive.tell()
                _copy_record(header, stream, archive, level)
                header_values = {
                    column: header.fields.get(field)
                    for column, field in INDEXED_FIELDS.items()
                }
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                    **header_values,
                }
                index.write(json.dumps(entry).encode() + b"\n")
                count += 1
        except (MalformedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return source, f"{folder}/{name}", count, error


def _open_decompressed(file: BinaryIO) -> BinaryIO:
    stream = io.BufferedReader(file, records.CHUNK_BYTES)
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )


def _copy_record(
    header: records.Header, stream: BinaryIO, archive: BinaryIO, level: int
) -> None:
    """Append the record as one gzip member, buffering the compressed bytes so a truncated record is never written."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    chunks = chain(
        [header.raw], records.read_block(stream, header), [records.RECORD_END]
    )
    archive.writelines([*map(compressor.compress, chunks), compressor.flush()])


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for (path, _), entries in groupby(
        _iter_rows(batches),
        lambda row: (row["path"], row["offset"] // READ_RANGE_BYTES),
    ):
        with records.open_file(path) as archive:
            members = [
                archive.read_at(entry["length"], entry["offset"]) for entry in entries
            ]
        yield list(zip(*map(_parse_gzip_member, members)))


def _parse_gzip_member(member: bytes) -> tuple:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    header = records.read_header(stream)
    payload = b"".join(records.read_block(stream, header))
    if header.fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    return (
        *(header.fields.get(field) for field in HEADER_COLUMNS.values()),
        payload,
        records.payload_digest(payload),
    )
