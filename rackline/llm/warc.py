"""Web archives (WARC 1.1) as a Spark data source, and archives of web pages.

``spark.read.format("warc")`` plans one partition for each archive file, or
for several small ones.  Record headers are read first: predicates on the
record type and other header columns are pushed down to them, and the payload
of a record that doesn't qualify is passed over without being decoded, as all
payloads are with the option ``payload=false``.  Writing gives each task a
file of its own; a manifest written last names those that count, so what
failed or repeated tasks leave behind is never read.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from rackline.operators.joins import checked_broadcast

# Header columns and the WARC header that each stands for.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long"
MANIFEST = "_files.json"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes of small files that one partition takes, and of rows in one batch.
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _header_block(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, with names in lower case, and the bytes read."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _skip(stream: io.BufferedIOBase, size: int) -> None:
    if size and not isinstance(stream, gzip.GzipFile):
        stream.seek(size, io.SEEK_CUR)
        return
    while size > 0 and (got := len(stream.read(min(size, 1 << 20)))):
        size -= got


def read_records(stream: io.BufferedIOBase, wanted: Callable[[dict[str, str | None]], bool],
                 payload: bool) -> Iterator[tuple]:
    """Header columns, payload size and (if asked for) payload of each record that is wanted."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            if version.strip():
                raise ValueError(f"no WARC record where one should begin: {version[:60]!r}")
            continue
        header, _ = _header_block(stream)
        rest = int(header.get("content-length", 0))
        row = {c: header.get(h.lower()) for c, h in HEADERS.items()}
        if wanted(row):
            size = rest
            if header.get("content-type", "").startswith("application/http"):
                status = len(stream.readline())
                http, read = _header_block(stream)
                rest -= status + read
                # A revisit has the headers of a payload that stands elsewhere.
                size = int(http.get("content-length", rest))
            if payload:
                yield *row.values(), size, stream.read(rest)
                rest = 0
            else:
                yield *row.values(), size
        _skip(stream, rest)


@dataclass
class _Files(InputPartition):
    paths: tuple[str, ...]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: pa.Schema) -> None:
        self.path, self.schema = path, schema
        self.equal: list[tuple[str, frozenset]] = []
        self.prefix: list[tuple[str, str]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take predicates on header columns; Spark keeps the others."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column in HEADERS and isinstance(f, EqualTo):
                self.equal.append((column, frozenset([f.value])))
            elif column in HEADERS and isinstance(f, In):
                self.equal.append((column, frozenset(f.value)))
            elif column in HEADERS and isinstance(f, StringStartsWith):
                self.prefix.append((column, f.value))
            elif column in HEADERS and isinstance(f, IsNotNull):
                self.prefix.append((column, ""))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """One partition for each file, small files together."""
        store, root = _open(self.path)
        if store.get_file_info(root).is_file:
            return [_Files((root,))]
        manifest = store.get_file_info(f"{root}/{MANIFEST}")
        if manifest.is_file:
            with store.open_input_stream(manifest.path) as file:
                found = [(f"{root}/{name}", size) for name, size in json.loads(file.read())]
        else:
            listed = store.get_file_info(fs.FileSelector(root, recursive=True))
            found = [(x.path, x.size) for x in listed if x.is_file and x.path.endswith((".warc", ".warc.gz"))]
        groups: list[list[str]] = []
        room = -1
        for path, size in sorted(found):
            if size > room:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(path)
            room -= size
        return [_Files(tuple(g)) for g in groups] or [_Files(())]

    def _wanted(self, header: dict[str, str | None]) -> bool:
        return (all(header[c] in values for c, values in self.equal)
                and all(header[c] is not None and header[c].startswith(start) for c, start in self.prefix))

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        store, _ = _open(self.path)
        payload = "payload" in self.schema.names
        for path in partition.paths:
            with store.open_input_file(path) as file:
                stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else io.BufferedReader(file, 1 << 18)
                rows: list[tuple] = []
                size = 0
                for row in read_records(stream, self._wanted, payload):
                    rows.append(row)
                    size += 500 + (len(row[-1]) if payload else 0)
                    if size > BATCH_BYTES:
                        yield self._batch(rows)
                        rows, size = [], 0
                if rows:
                    yield self._batch(rows)

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), self.schema.types, strict=True)],
            schema=self.schema)


@dataclass
class _Written(WriterCommitMessage):
    name: str
    size: int


def record_bytes(row: dict) -> bytes:
    """One WARC record: an HTTP response with its payload, or a revisit with the response's headers alone."""
    body = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    # A line break in a value would end its header.
    fields = [f"{h}: {' '.join(str(row[c]).split())}" for c, h in HEADERS.items() if row[c] is not None]
    if row["record_type"] == "revisit":
        fields.append(f"WARC-Profile: {REVISIT_PROFILE}")
    head = "\r\n".join(["WARC/1.1", *fields, "Content-Type: application/http; msgtype=response",
                        f"Content-Length: {len(http) + len(body)}"])
    return head.encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        """Write this task's records to one new file, a gzip member for each record."""
        store, root = _open(self.path)
        store.create_dir(root, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        size = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in iterator:
                for i in range(batch.num_rows):
                    size += file.write(gzip.compress(record_bytes(batch.slice(i, 1).to_pylist()[0]), 1, mtime=0))
        return _Written(name, size)

    def commit(self, messages: list[_Written | None]) -> None:
        store, root = _open(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{MANIFEST}", compression=None) as file:
            file.write(json.dumps([(m.name, m.size) for m in messages if m]).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        """Nothing to undo: files that no manifest names are not read."""


class WarcSource(DataSource):
    """``path`` is a file or a folder; ``payload=false`` leaves the payload column out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA + ("" if self.options.get("payload", "true").lower() == "false" else ", payload binary")

    def reader(self, schema) -> WarcReader:
        types = {"bigint": pa.int64(), "binary": pa.binary()}
        return WarcReader(self.options["path"], pa.schema(
            [(f.name, types.get(f.dataType.simpleString(), pa.string())) for f in schema.fields]))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("an archive folder is written once; choose a new path")
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of an archive file or folder; filters on header columns reach the reader."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 100, id_column: str = "page_id",
                  url_column: str = "url", html_column: str = "html") -> None:
    """Write a record for every page to the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id becomes a response and the others revisit it; rows
    that repeat that id are responses as well, and so are all smaller
    payloads.  A null page has an empty payload, and a null id counts as
    larger than any other.  Ids stand in the record ids, after
    ``urn:page:``.  Only digests and ids are grouped; payloads stay where
    they are.
    """
    body = F.encode(F.coalesce(F.col(html_column), F.lit("")), "utf-8")
    pages = pages.select(F.col(id_column).alias("_id"), F.col(url_column).alias("target_uri"), body.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    repeated = (
        pages.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("digest").agg(F.min("_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 and first_id is not null").select("digest", "first_id")
    )
    is_copy = F.col("first_id").isNotNull() & ~F.col("_id").eqNullSafe(F.col("first_id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    records = pages.join(checked_broadcast(repeated), "digest", "left").select(
        F.when(is_copy, "revisit").otherwise("response").alias("record_type"),
        name("_id").alias("record_id"), "target_uri",
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("record_date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_copy, name("first_id")).alias("refers_to"), "payload_bytes",
        F.when(~is_copy, F.col("payload")).alias("payload"),
    )
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str, id_column: str = "page_id", id_type: str = "long") -> DataFrame:
    """What an archive of pages holds for each page: size and digest of its payload, and what it revisits.

    Size and digest of a response are taken from the payload as stored, so
    that a damaged or shortened one shows; a revisit has no payload of its
    own, and its header tells them.
    """
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(.*)>$", 1), F.lit("")).cast(id_type)
    stored = F.col("record_type") == "response"
    return read_archives(spark, path).where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias(id_column),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
