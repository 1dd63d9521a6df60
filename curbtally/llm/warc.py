"""Web archives (WARC) as a Spark data source that reads and writes record by record.

    spark.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)
    read_warc(spark, folder).where("type = 'response'")

Reading plans one partition for about `PARTITION_BYTES` of files. Every record's header is parsed first. Filters on
header columns are pushed down: a record that fails one is skipped before its payload is read. With the option
`payload` set to `false`, the payload column is left out and no payload is read at all.

Writing gives each task one file, compressed record by record as is usual for archives. Files move to their place only when all tasks are
done, so a lost executor or a stopped job leaves nothing that is read. Folders may lie in any store that pyarrow opens
by its address: local and shared disks, HDFS, S3, GCS.

`archive_records` turns pages into records. Of equal payloads, the page with the smallest id holds the payload and
the others refer to it. Null payloads are empty ones. Pages without an id, and repeated ids with equal payloads, are all
responses. An empty table writes no record.
"""

from __future__ import annotations

import gzip
import posixpath
import re
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from io import BufferedIOBase, BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, Not, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import StructType

#: File bytes that one read task takes; a larger file is read by one task.
PARTITION_BYTES = 128 << 20
#: Payload bytes that a task gathers before it hands them to Spark; a single larger payload goes alone.
BATCH_BYTES = 4 << 20
HEADERS = {
    "type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
IN_BRACKETS = ("record_id", "refers_to")
#: What a record says when its payload equals that of another one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else (fs.LocalFileSystem(), path)


@dataclass
class Files(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcSource(DataSource):
    """The data source `warc`. Options: `path`, `payload` (`false` leaves payloads out)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        payload = ", payload binary" if self.options.get("payload", "true").lower() != "false" else ""
        return ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long" + payload

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode 'append'")
        return WarcWriter(self.options["path"])


def _test_of(one: Filter) -> tuple[str | None, Callable[[str | None], bool] | None]:
    """The column of a filter and the same test in Python; no test for kinds that Spark does itself."""
    if isinstance(one, Not):
        column, inner = _test_of(one.child)
        return column, inner and (lambda value: value is not None and not inner(value))
    column = one.attribute[0]
    if isinstance(one, EqualTo):
        return column, lambda value: value == one.value
    if isinstance(one, In):
        return column, lambda value: value is not None and value in one.value
    if isinstance(one, StringStartsWith):
        return column, lambda value: value is not None and value.startswith(one.value)
    if isinstance(one, IsNotNull):
        return column, lambda value: value is not None
    return column, None


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]) -> None:
        self.path, self.columns = path, columns
        self.tests: list[tuple[str, Callable[[str | None], bool]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over the filters on header columns; Spark keeps the others."""
        for one in filters:
            column, test = _test_of(one)
            if test is None or column not in HEADERS:
                yield one
            else:
                self.tests.append((column, test))

    def partitions(self) -> Sequence[InputPartition]:
        store, folder = _opened(self.path)
        listed = store.get_file_info(folder)
        files = store.get_file_info(fs.FileSelector(folder, recursive=True)) if listed.type == fs.FileType.Directory else [listed]
        parts, size = [], PARTITION_BYTES
        for file in sorted(files, key=lambda file: file.path):
            if file.type != fs.FileType.File or (file is not listed and re.search("(^|/)[._]", file.path[len(folder) :])):
                continue
            if size + file.size > PARTITION_BYTES:
                parts.append(Files([]))
                size = 0
            parts[-1].paths.append(file.path)
            size += file.size
        return parts or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = _opened(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                start = raw.read(2)
                raw.seek(0)
                for row in self._records(gzip.GzipFile(fileobj=raw) if start == b"\x1f\x8b" else BufferedReader(raw)):
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size >= BATCH_BYTES:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([row.get(name) for row in rows], types.get(name, pa.string())) for name in self.columns], names=self.columns)

    def _records(self, stream: BufferedIOBase) -> Iterator[dict]:
        """Wanted records of an archive; payloads of the others are skipped."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record starts with {line[:40]!r}")
            header = _header(stream)
            length = int(header["content-length"])
            row = {name: header.get(title.lower()) for name, title in HEADERS.items()}
            row |= {name: row[name].strip("<>") for name in IN_BRACKETS if row[name]}
            if not all(test(row[column]) for column, test in self.tests):
                _skip(stream, length)
                continue
            if header.get("content-type", "").startswith("application/http"):
                counted = _Counted(stream)
                http = _header(counted, first_line=True)
                length -= counted.taken
                row["payload_bytes"] = int(http.get("content-length", length))
            else:
                row["payload_bytes"] = length
            if "payload" in self.columns and row["type"] != "revisit":
                row["payload"] = stream.read(length)
            else:
                _skip(stream, length)
            yield row


class _Counted:
    """A stream that counts the bytes of the lines read from it."""

    def __init__(self, stream: BufferedIOBase) -> None:
        self.stream, self.taken = stream, 0

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.taken += len(line)
        return line


def _header(stream: BufferedIOBase | _Counted, first_line: bool = False) -> dict[str, str]:
    """Fields up to the next empty line, by lower-case name. `first_line` skips a status line."""
    if first_line:
        stream.readline()
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _skip(stream: BufferedIOBase, length: int) -> None:
    if isinstance(stream, gzip.GzipFile):
        while length > 0 and (read := len(stream.read(min(length, 1 << 20)))):
            length -= read
    else:
        stream.seek(length, 1)


class WarcWriter(DataSourceArrowWriter):
    """Writes rows with the columns of `archive_records`, one file for each task."""

    def __init__(self, path: str) -> None:
        self.path, self.attempt = path, f"_unfinished-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _opened(self.path)
        store.create_dir(posixpath.join(folder, self.attempt), recursive=True)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for at in range(batch.num_rows):
                if out is None:
                    out = store.open_output_stream(posixpath.join(folder, self.attempt, name), compression=None)
                    out.write(gzip.compress(_block({"type": "warcinfo", "record_id": f"urn:uuid:{uuid.uuid4()}", "content_type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"), mtime=0))
                out.write(gzip.compress(_record(batch.slice(at, 1).to_pylist()[0]), mtime=0))
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _opened(self.path)
        store.create_dir(folder, recursive=True)
        for message in messages:
            if message and message.name:
                store.move(posixpath.join(folder, self.attempt, message.name), posixpath.join(folder, message.name))
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove what this job left unfinished."""
        store, folder = _opened(self.path)
        unfinished = posixpath.join(folder, self.attempt)
        if store.get_file_info(unfinished).type == fs.FileType.Directory:
            store.delete_dir(unfinished)


def _block(row: dict, content: bytes) -> bytes:
    """A record with its header, ready to be compressed."""
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = {title: row.get(name) for name, title in HEADERS.items()} | {"WARC-Date": row.get("date") or now}
    for name in IN_BRACKETS:
        if row.get(name):
            fields[HEADERS[name]] = f"<{row[name]}>"
    if row["type"] == "revisit":
        fields["WARC-Profile"] = SAME_PAYLOAD
    fields |= {"Content-Type": row["content_type"], "Content-Length": str(len(content))}
    # Control characters and spaces would end or change a field.
    lines = [f"{name}: {re.sub('[\x00-\x20\x7f]+', lambda bad: quote(bad[0]), value) if name == 'WARC-Target-URI' else value}" for name, value in fields.items() if value]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + content + b"\r\n\r\n"


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    digest = f"sha1:{b32encode(row['payload_sha1']).decode()}"
    return _block({**row, "payload_digest": digest, "content_type": "application/http;msgtype=response"}, http + payload)


def archive_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """One archive record for each page, named `urn:page:<id>`.

    Of pages with equal payloads of at least `least_bytes`, all but the one with the smallest id are revisits without a payload.
    Only ids and digests are compared; payloads move only if the revisits are too many to be sent to them.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.select("*", F.unhex(F.sha1("payload")).alias("payload_sha1"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    narrow = rows.where(F.col("payload_bytes") >= least_bytes).select("id", "payload_sha1")
    first = narrow.groupBy("payload_sha1").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = narrow.join(first, "payload_sha1").where("id <> first").distinct()
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    again = F.col("first").isNotNull()
    return rows.join(revisits, ["id", "payload_sha1"], "left").select(
        F.when(again, "revisit").otherwise("response").alias("type"),
        F.coalesce(name("id"), F.concat(F.lit("urn:uuid:"), F.uuid())).alias("record_id"),
        "target_uri", name("first").alias("refers_to"), "payload_sha1", "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Add records (with the columns of `archive_records`) to a folder of archives."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of an archive file or of a folder of them. Turns filter pushdown to Python sources on for the session."""
    spark.dataSource.register(WarcSource)
    spark.conf.set(PUSHDOWN, "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_number(name: str | Column) -> Column:
    """The id in a name like `urn:page:12`, NULL for other names."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name.startswith("urn:page:"), F.substring(name, len("urn:page:") + 1, 30)).try_cast("long")
