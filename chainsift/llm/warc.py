"""WARC archives of web pages: a writer, and a reader that goes on after damage."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.llm.token_files import list_files
from chainsift.operators.joins import checked_broadcast
from chainsift.session import ship_package

#: A gzip member of no bytes.  Spark's text writer ends each row with a separator, and this one unpacks to nothing.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff0300") + bytes(8)
#: Where a record can begin: a gzip member or a version line.
BEGINNING = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 18

FOUND = (
    "file string, start long, end long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, damage string"
)


def digest_text(data: bytes) -> str:
    """A SHA-1 digest as WARC headers hold it, without the name of the algorithm."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response, or a revisit, which has the HTTP header but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Refers-To": None if refers_to is None else page_urn(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha1:{digest_text(payload)}",
        "WARC-Block-Digest": f"sha1:{digest_text(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes ``pages`` (``page_id, url, html``) into a new ``folder``, one archive per task and a gzip member per record.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest ``page_id`` is a
    response and the others are revisits that refer to it; rows with that same id are responses too.
    Null html is an empty payload.  Pages without id are written with an empty one and only referred
    to by none.  An empty table gives an empty folder.  Further columns are ignored.

    The text writer of Spark does the writing, so a lost task leaves no half-written archive.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = (
        rows.where(F.length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    planned = rows.join(checked_broadcast(copies), "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200).to_pydict()
                records = (page_record(*row, date) for row in zip(*part.values()))
                yield pa.RecordBatch.from_arrays([pa.array([_member(r) for r in records], pa.binary())], ["value"])

    packed = planned.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    # The separator isn't UTF-8; Latin-1 stands for its bytes one by one.
    packed.write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1").option("compression", "none").text(folder)


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


class Damaged(Exception):
    """What stands at a place is no whole and consistent record."""


@dataclass
class Record:
    fields: dict[str, str]
    payload: bytes
    payload_bytes: int

    @classmethod
    def parse(cls, head: bytes, block: bytes) -> "Record":
        """Checks a record's digests and splits HTTP headers from its payload."""
        lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")[1:]
        pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
        fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
        payload, size = block, len(block)
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = len(payload)
            stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            if fields.get("warc-type") == "revisit" and stated:
                size = int(stated[1])
        whole = fields.get("warc-type") != "revisit"
        for name, data in (("warc-block-digest", block), ("warc-payload-digest", payload if whole else None)):
            stated_digest = fields.get(name, "")
            if data is not None and stated_digest.lower().startswith("sha1:") and stated_digest[5:].upper() != digest_text(data):
                raise Damaged(f"{name} differs")
        if whole:
            fields.setdefault("warc-payload-digest", f"sha1:{digest_text(payload)}")
        return cls(fields, payload, size)


class Archive:
    """Random access to the records of one archive file."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.size = file.size()

    def read(self, start: int, size: int) -> bytes:
        return self.file.read_at(min(size, self.size - start), start) if start < self.size else b""

    def records_at(self, start: int) -> tuple[list[Record], int]:
        """The records that begin at ``start`` (those of one gzip member, or one plain record) and where they end."""
        head = self.read(start, 10)
        if head.startswith(b"\x1f\x8b\x08"):
            return self._member_at(start)
        if VERSION.match(head):
            return self._plain_at(start)
        raise Damaged("no record begins here")

    def _member_at(self, start: int) -> tuple[list[Record], int]:
        unpacker, parts, at = zlib.decompressobj(31), [], start
        while not unpacker.eof:
            data = self.read(at, CHUNK)
            if not data:
                raise Damaged("cut gzip member")
            at += len(data)
            try:
                parts.append(unpacker.decompress(data))
            except zlib.error as e:
                raise Damaged("broken gzip member") from e
        content, records, begin = b"".join(parts), [], 0
        while begin < len(content):
            end = content.find(b"\r\n\r\n", begin)
            if end < 0 or not VERSION.match(content, begin):
                raise Damaged("gzip member without records")
            size = _content_length(content[begin:end])
            records.append(Record.parse(content[begin:end], _closed(content[end + 4 : end + 8 + size], size)))
            begin = end + 8 + size
        return records, at - len(unpacker.unused_data)

    def _plain_at(self, start: int) -> tuple[list[Record], int]:
        head = b""
        while (end := head.find(b"\r\n\r\n")) < 0:
            more = self.read(start + len(head), CHUNK)
            if not more or len(head) > 16 * CHUNK:
                raise Damaged("record header without end")
            head += more
        size = _content_length(head[:end])
        if start + end + 8 + size > self.size:
            raise Damaged("cut record")
        return [Record.parse(head[:end], _closed(self.read(start + end + 4, size + 4), size))], start + end + 8 + size

    def next_beginning(self, start: int) -> int:
        """The first place from ``start`` where a record may begin, or the end of the file."""
        while start < self.size:
            data = self.read(start, CHUNK)
            found = BEGINNING.search(data)
            if found:
                return start + found.start()
            # A beginning of up to ten bytes may lie across two chunks.
            start += len(data) if start + len(data) == self.size else len(data) - 9
        return self.size

    def salvage(self) -> Iterator[tuple[int, int, Record | str]]:
        """``(start, end, record)`` for each good record, and ``(start, end, reason)`` for each gap between them."""
        at = 0
        while at < self.size:
            try:
                records, end = self.records_at(at)
            except Damaged as damage:
                start, reason = at, str(damage)
                while at < self.size:
                    at = self.next_beginning(at + 1)
                    try:
                        self.records_at(at)
                        break
                    except Damaged:
                        pass
                yield start, at, reason
                continue
            for record in records:
                yield at, end, record
            at = end


def _content_length(head: bytes) -> int:
    found = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", head)
    if not found:
        raise Damaged("record without length")
    return int(found[1])


def _closed(data: bytes, size: int) -> bytes:
    if data[size:] != b"\r\n\r\n":
        raise Damaged("record doesn't end where it should")
    return data[:size]


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record in the WARC files of ``folder``, compressed by record or not, and every gap between records.

    A record has ``file, start, end`` (bytes), its type, ids, digest and payload without HTTP headers
    (null unless ``payloads``).  ``payload_bytes`` is the size of the payload, for a revisit of the
    one it stands for.  ``damage`` is null for records.  Where a record is cut, inconsistent, or fails
    its checksum or digests, the reader searches on, byte by byte, for the next member or version
    line that begins a good record; the bytes between are one row with the reason in ``damage`` and
    no other fields.  So rows cover each file from end to end, but for empty gzip members.  A folder
    without files gives no rows.

    Each file is read by one task, one record at a time; archives are usually cut at about a
    gigabyte.  Files are opened by pyarrow: local and mounted paths, HDFS, S3 and GCS.
    """
    ship_package(spark)
    files = list_files(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                store, path = pyarrow.fs.FileSystem.from_uri(name)
                with store.open_input_file(path) as file:
                    held, rows = 0, []
                    for start, end, found in Archive(file).salvage():
                        if isinstance(found, str):
                            rows.append((name, start, end, *[None] * 7, found))
                        else:
                            f = found.fields
                            digest = f.get("warc-payload-digest", "").partition(":")[2] or None
                            ids = (f.get("warc-type"), f.get("warc-record-id"), f.get("warc-target-uri"), f.get("warc-refers-to"))
                            rows.append((name, start, end, *ids, digest, found.payload_bytes, found.payload if payloads else None, None))
                            held += len(found.payload) if payloads else 0
                        if len(rows) == 5000 or held > 32 << 20:
                            yield _batch(rows)
                            held, rows = 0, []
                    if rows:
                        yield _batch(rows)

    names = spark.createDataFrame([(f,) for f, size in files if size], "file string")
    return names.repartition(max(1, len(files))).mapInArrow(read, FOUND)


_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [c.split() for c in FOUND.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[kind]) for c, (_, kind) in zip(zip(*rows), columns)], [n for n, _ in columns])
