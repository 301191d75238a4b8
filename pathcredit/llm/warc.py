"""WARC archives as a Spark data source, with repeated payloads stored once.

Each record is one gzip member, so archives can be joined by appending them and
other tools can seek to a record.  Reading is sequential: members are unpacked
a piece at a time, a record ends where its content length says, and digests are
checked on the way, so a task holds no more than one payload.

    spark.dataSource.register(WarcSource)
    with_revisits(pages, "page_id", "url", F.col("html")).write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder)

Folders are opened with pyarrow's file systems: local or mounted folders, and
the stores that their URIs name.

Defined results: a null payload is an empty one, and a null url has no target
uri.  Of records with equal payloads the smallest id is stored and the others
refer to it; rows that repeat that id are stored as well, and rows without an id
are always stored.  Other columns are ignored.  An empty table writes no archive,
and a folder without archives has no records.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

RESPONSE, REVISIT = "response", "revisit"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, target_uri string, date string, "
    "payload_bytes long, payload_digest string, refers_to string, payload binary"
)
WRITTEN = ("record_id", "url", "payload", "payload_bytes", "payload_sha1", "refers_to")

READ_BYTES = 1 << 20
MAX_HEADER_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
ARCHIVE_BYTES = 1 << 30  # an archive is closed once it has this size
_END = b"\r\n\r\n"


class ArchiveError(ValueError):
    """An archive that is cut off, badly framed or does not match its digests."""


def with_revisits(pages: DataFrame, record_id: str, url: str, payload: Column, least_bytes: int = 0) -> DataFrame:
    """Pages as records to write: those whose payload a smaller id holds refer to it and carry none.

    Payloads below ``least_bytes`` are always stored.  Only ids and digests are
    grouped; payloads are shuffled once, by id.
    """
    whole = F.coalesce(payload.cast("binary"), F.lit(b""))
    named = pages.select(F.col(record_id).alias("id"), F.col(url).cast("string").alias("url"), whole.alias("payload"))
    digests = (F.sha1("payload").alias("payload_sha1"), F.sha2("payload", 256).alias("payload_sha256"))
    known = named.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"), *digests)
    key = ["payload_sha1", "payload_sha256"]
    ids = known.filter((F.col("payload_bytes") >= least_bytes) & F.col("id").isNotNull()).select("id", *key)
    first = ids.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    repeats = ids.distinct().join(first, key).filter("id > first").select("id", "payload_sha256", F.col("first").alias("refers_to"))
    # Joined by sort-merge at every size, so the plan does not change as the corpus grows.
    joined = known.join(repeats.hint("merge"), ["id", "payload_sha256"], "left")
    return joined.select(
        F.col("id").cast("string").alias("record_id"),
        "url",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        "payload_bytes",
        "payload_sha1",
        F.col("refers_to").cast("string").alias("refers_to"),
    )


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


def _urn(record_id: str | None) -> str:
    return f"<urn:row:{record_id or ''}>"


def _from_urn(value: str | None) -> str | None:
    """The id in a header that this module wrote; other ids stay as they are."""
    return None if value is None else value.strip().removeprefix("<").removesuffix(">").removeprefix("urn:row:") or None


def _uri(text: str) -> str:
    """White space and control characters, which would end the header line, in percent form."""
    return re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), text)


def record_bytes(row: dict, date: str) -> Iterator[bytes]:
    """One record as a gzip member; the payload follows the HTTP header that tells its length."""
    payload, revisit = row["payload"] or b"", row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}{_END.decode()}".encode()
    block = hashlib.sha1(http)
    block.update(payload)
    headers = {
        "WARC-Type": REVISIT if revisit else RESPONSE,
        "WARC-Record-ID": _urn(row["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else _uri(row["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_sha1"])).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(block.digest()).decode(),
        "WARC-Refers-To": _urn(row["refers_to"]) if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(payload)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    packer = zlib.compressobj(wbits=31)
    for part in (f"WARC/1.1\r\n{lines}\r\n".encode(), http, payload, _END):
        yield packer.compress(part)
    yield packer.flush()


class _Member:
    """The unpacked bytes of one gzip member, read a piece at a time."""

    def __init__(self, source, packed: bytes):
        self.source, self.packed, self.ready = source, packed, b""
        self.unpacker = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Unpacks another piece; false at the member's end."""
        while not self.unpacker.eof:
            packed = self.packed or self.source.read(READ_BYTES)
            if not packed:
                raise ArchiveError("the archive ends within a record")
            try:
                piece = self.unpacker.decompress(packed, READ_BYTES)
            except zlib.error as error:
                raise ArchiveError(f"not a gzip member: {error}") from error
            self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
            if piece:
                self.ready += piece
                return True
        return False

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready:
            if len(self.ready) > MAX_HEADER_BYTES or not self.more():
                raise ArchiveError("a header does not end")
        found, _, self.ready = self.ready.partition(mark)
        return found

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes, in pieces."""
        while n:
            if not self.ready and not self.more():
                raise ArchiveError("a record is shorter than its content length")
            piece, self.ready = self.ready[:n], self.ready[n:]
            n -= len(piece)
            yield piece


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is left out."""
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


class _Digest:
    """Checks content against a header like ``sha1:<base32 or hexadecimal digits>``; unknown algorithms are not checked."""

    def __init__(self, header: str | None):
        algorithm, _, self.wanted = (header or "").partition(":")
        self.hash = hashlib.new(algorithm) if algorithm.lower() in hashlib.algorithms_guaranteed - {"shake_128", "shake_256"} else None

    def update(self, piece: bytes) -> None:
        if self.hash:
            self.hash.update(piece)

    def check(self, what: str) -> None:
        if self.hash:
            found = self.hash.digest()
            if self.wanted.upper() not in (base64.b32encode(found).decode(), found.hex().upper()):
                raise ArchiveError(f"the {what} does not match its digest")


def _length(text: str | None) -> int:
    if not re.fullmatch(r"[0-9]+", text or ""):
        raise ArchiveError(f"not a content length: {text!r}")
    return int(text)


def _record(member: _Member, keep_payload: bool) -> dict:
    head = member.until(_END)
    if not head.startswith(b"WARC/"):
        raise ArchiveError("a record does not start with its version")
    fields = _headers(head)
    left = _length(fields.get("content-length"))
    revisit, digest = fields.get("warc-type") == REVISIT, fields.get("warc-payload-digest")
    block, payload_digest = _Digest(fields.get("warc-block-digest")), _Digest(None if revisit else digest)
    stated = None
    if fields.get("content-type", "").startswith("application/http"):
        http = member.until(_END)
        left -= len(http) + len(_END)
        if left < 0:
            raise ArchiveError("a record is shorter than its HTTP header")
        block.update(http + _END)
        stated = _headers(http).get("content-length")
    size, kept = 0, []
    for piece in member.take(left):
        size += len(piece)
        block.update(piece)
        payload_digest.update(piece)
        if keep_payload:
            kept.append(piece)
    block.check("block")
    payload_digest.check("payload")
    if b"".join(member.take(len(_END))) != _END or member.ready or member.more():
        raise ArchiveError("a record does not end with its gzip member")
    return {
        "record_id": _from_urn(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_bytes": _length(stated) if revisit and stated else size,
        "payload_digest": digest and digest.partition(":")[2],
        "refers_to": _from_urn(fields.get("warc-refers-to")),
        "payload": b"".join(kept) if keep_payload and not revisit else None,
    }


def records(source, keep_payload: bool = True) -> Iterator[dict]:
    """The records of an open archive, in order; raises :class:`ArchiveError` where it is damaged."""
    packed = source.read(READ_BYTES)
    while packed:
        member = _Member(source, packed)
        yield _record(member, keep_payload)
        packed = member.packed or source.read(READ_BYTES)


@dataclass
class _Archive(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class _Reader(DataSourceReader):
    def __init__(self, schema: StructType, folder: str, keep_payload: bool):
        self.schema, self.folder, self.keep_payload = schema, folder, keep_payload

    def partitions(self) -> list[_Archive]:
        store, folder = _store(self.folder)
        found = store.get_file_info(pafs.FileSelector(folder))
        return [_Archive(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith(".warc.gz")]

    def read(self, partition: _Archive | None) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        if partition is None:  # no archive in the folder
            return
        schema = to_arrow_schema(self.schema)
        store, _ = _store(self.folder)
        rows, size = [], 0
        with store.open_input_stream(partition.path, compression=None) as source:
            try:
                for row in records(source, self.keep_payload):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            except ArchiveError as error:
                raise ArchiveError(f"{partition.path}: {error}") from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class _Writer(DataSourceArrowWriter):
    """Tasks write to a folder of this run; archives of the tasks that count move to their place at the end."""

    def __init__(self, folder: str, date: str):
        self.folder, self.date, self.run = folder, date, uuid.uuid4().hex

    def _unfinished(self) -> tuple[pafs.FileSystem, str, str]:
        store, folder = _store(self.folder)
        return store, folder, f"{folder}/_writing-{self.run}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, _, unfinished = self._unfinished()
        names, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    store.create_dir(unfinished)
                    out = store.open_output_stream(f"{unfinished}/{names[-1]}", compression=None)
                for part in record_bytes({name: batch.column(name)[i].as_py() for name in WRITTEN}, self.date):
                    out.write(part)
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        store, folder, unfinished = self._unfinished()
        store.create_dir(unfinished)
        for name in (name for message in messages if message for name in message.names):
            store.move(f"{unfinished}/{name}", f"{folder}/{name}")
        store.delete_dir(unfinished)

    def abort(self, messages: list[_Written | None]) -> None:
        store, _, unfinished = self._unfinished()
        store.create_dir(unfinished)
        store.delete_dir(unfinished)


class WarcSource(DataSource):
    """Reads and appends archives of a folder.  Options: ``payload`` (``false`` leaves payloads out), ``date`` of the records written."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(schema, self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only appended")
        missing = set(WRITTEN) - set(schema.names)
        if missing:
            raise ValueError(f"records to write lack {', '.join(sorted(missing))}")
        return _Writer(self.options["path"], self.options.get("date") or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
