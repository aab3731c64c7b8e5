"""Read and write WARC web archives (ISO 28500), streaming each file within a single task."""

from __future__ import annotations

import gzip
import io
import itertools
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from http import HTTPStatus
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    format_string,
    lit,
    regexp_replace,
    timestamp_add,
    transform,
    translate,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from staycast.llm.packing import get_shuffle_partitions
from staycast.llm.task_files import create_file, open_file
from staycast.llm.tasks import arrow_schema, ship_package
from staycast.sources.files import SharedPath
from staycast.sources.scratch import materialize
from staycast.sources.versions import new_version

WARC_RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, "
    "refers_to string, truncated string, http_status int, "
    "http_headers array<struct<name: string, value: string>>, payload binary"
)

# Columns that map directly to WARC header fields.
_WARC_HEADER_NAMES = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "truncated": "WARC-Truncated",
}
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ (\d{3})\b")
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\n[ \t]+")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as `WARC_RECORD_SCHEMA` plus an `error` column.

    For records without an HTTP response, `payload` is the whole content block. Missing or
    unparseable fields are null. Corrupt data yields a row with only `error` set, and reading
    resumes at the next record, or at the next file if decompression fails.

    Spark cannot estimate the result size. Materialize it before joining, or use a merge join hint.
    """
    ship_package(spark)
    schema = f"{WARC_RECORD_SCHEMA}, error string"
    batch_schema = arrow_schema(schema)

    def read_partition(batches):
        for file_path in (p for batch in batches for p in batch["path"].to_pylist()):
            buffer, buffered_bytes = [], 0
            for record in _read_file(file_path):
                buffer.append(record)
                buffered_bytes += len(record.get("payload", b"")) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, batch_schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, batch_schema)

    files = materialize(spark.read.format("binaryFile").load(path).select("path"))
    # Partition by range: with few files, round-robin partitioning may put several in one task.
    n_tasks = max(1, min(files.count(), get_shuffle_partitions(spark)))
    return files.repartitionByRange(n_tasks, "path").mapInArrow(read_partition, schema)


def write_warc(records: DataFrame, output: str | None = None, level: int = 6) -> str:
    """Write and commit one gzipped WARC file per partition, and return the output directory.

    Columns outside `WARC_RECORD_SCHEMA` are ignored, missing columns and nulls are omitted, and
    line breaks in headers become spaces. Each record is a separate gzip member compressed at
    `level`, so readers can seek to it.
    """
    spark = records.sparkSession
    ship_package(spark)
    columns = [
        (col(f.name) if f.name in records.columns else lit(None))
        .cast(f.dataType)
        .alias(f.name)
        for f in StructType.fromDDL(WARC_RECORD_SCHEMA)
    ]
    with new_version(spark, output) as version:
        output_dir = SharedPath(spark, version.path("warc")).qualified()

        def write_partition(batches):
            filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            count = 0
            with create_file(f"{output_dir}/{filename}") as sink:
                for record in (
                    record for batch in batches for record in batch["record"]
                ):
                    sink.write(gzip.compress(record.as_py(), level, mtime=0))
                    count += 1
            yield pa.record_batch({"records": [count]})

        serialized = records.select(*columns).select(
            _serialize_record().alias("record")
        )
        counts = serialized.mapInArrow(write_partition, "records long")
        version.notes["records"] = counts.agg(F.sum("records")).first()[0] or 0
        SharedPath(spark, f"{output_dir}/_SUCCESS").create(b"")
        return output_dir


class _MultiMemberGzipReader(io.RawIOBase):
    """Decompress concatenated gzip members. `gzip.open` is slow with many small members."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._member = None
        self._unread = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while (
            compressed := self._unread or self._source.read(1 << 14)
        ) or self._member:
            member = self._member or zlib.decompressobj(_GZIP_WBITS)
            content = member.decompress(compressed, len(buffer))
            self._unread = member.unused_data if member.eof else member.unconsumed_tail
            self._member = None if member.eof else member
            if content:
                buffer[: len(content)] = content
                return len(content)
            if not compressed:
                raise EOFError("the file ends inside a record")
        return 0


def _read_file(path: str) -> Iterator[dict]:
    with open_file(path) as source:
        stream = io.BufferedReader(source, 1 << 20)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(_MultiMemberGzipReader(stream), 1 << 16)
        try:
            yield from _iter_records(stream, path)
        except (EOFError, zlib.error) as exc:
            yield {"error": f"{path}: {exc}"}


def _iter_records(stream: BinaryIO, path: str) -> Iterator[dict]:
    lines, in_sync = iter(stream.readline, b""), True
    for line in filter(bytes.strip, lines):
        if not line.startswith(b"WARC/"):
            if in_sync:
                yield {"error": f"{path}: stray bytes between records"}
            in_sync = False
            continue
        raw_headers = b"".join(itertools.takewhile(bytes.strip, lines))
        fields = {name.lower(): value for name, value in _parse_headers(raw_headers)}
        length = fields.get("content-length", "")
        block = _read_up_to(stream, int(length)) if length.isdecimal() else None
        in_sync = block is not None and len(block) == int(length)
        yield (
            _parse_record(fields, block)
            if in_sync
            else {"error": f"{path}: wrong record length"}
        )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    record = {
        column: fields.get(name.lower()) for column, name in _WARC_HEADER_NAMES.items()
    }
    record |= {
        "warc_date": _parse_timestamp(fields.get("warc-date", "")),
        "payload": block,
    }
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    if is_http and (status := _STATUS_LINE_PATTERN.match(block)):
        head, *body = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
        headers = _parse_headers(head.partition(b"\n")[2])
        record.update(
            http_status=int(status[1]), http_headers=headers, payload=b"".join(body)
        )
    return record


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    try:
        text = raw_headers.decode()
    except UnicodeDecodeError:
        text = raw_headers.decode("latin-1")
    parts = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(" ", text.replace("\r", "")).split("\n")
    )
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]


def _parse_timestamp(text: str) -> datetime | None:
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def _serialize_record() -> Column:
    """Build an expression that serializes a row as a binary WARC record."""
    status = col("http_status")
    reasons = create_map(
        *[lit(x) for code in HTTPStatus for x in (code.value, code.phrase)]
    )
    reason = coalesce(try_element_at(reasons, status), lit(""))
    headers = transform(
        "http_headers",
        lambda header: _format_header_line(header["name"], header["value"]),
    )
    http_head = _format_header_block(
        format_string("HTTP/1.1 %d %s", status, reason), headers
    )
    parts = when(status.isNotNull(), http_head), col("payload")
    block = concat(*[coalesce(part, lit(b"")) for part in parts])

    utc_timestamp = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros("warc_date"), utc_timestamp
    )
    fields = {name: col(column) for column, name in _WARC_HEADER_NAMES.items()} | {
        "WARC-Date": concat(
            translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")
        ),
        "Content-Type": when(status.isNotNull(), "application/http; msgtype=response"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = array(
        *[_format_header_line(lit(name), value) for name, value in fields.items()]
    )
    return concat(_format_header_block(lit("WARC/1.1"), lines), block, lit(b"\r\n\r\n"))


def _format_header_line(name: Column, value: Column) -> Column:
    return regexp_replace(concat(name, lit(": "), value), "[\r\n]", " ")


def _format_header_block(first_line: Column, lines: Column) -> Column:
    return concat_ws("\r\n", first_line, lines, lit("\r\n")).cast("binary")
