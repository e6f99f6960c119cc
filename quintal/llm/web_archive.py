"""Web pages in WARC records, packaged in ZIP archives that are read in place.

Each task writes one archive with two stored (uncompressed) members: the WARC file, whose records
are compressed one by one, and an index of their places.  Pages with equal payloads are
written once: the page with the largest id is the response, the others are revisit records
that refer to it.

The reader finds the central directory from the end of the archive, through the ZIP64 records
where they exist, locates the stored members, and reads single records by byte range; nothing
is unpacked to disk.

Edge cases: null html is an empty payload.  A page without an id, and every copy of a row that
holds the response's own id, is written as a response.  An empty table gives no archives.
Other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import struct
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.llm.common import fresh_folder, open_folder, read_table, stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads of at least this many bytes are written once.
LEAST_REVISIT_BYTES = 0
_RECORDS_PER_READ = 2_000


def record(page: dict, digest: str, length: int, payload: bytes, date: str) -> bytes:
    """One WARC record; a revisit (``page["keeper"]`` set) has the HTTP headers without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    revisit = page["keeper"] is not None
    block = http if revisit else http + payload
    name = "" if page["page_id"] is None else page["page_id"]
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(page['url'] or '', safe=';/?:@&=+$,#%[]!()*~')}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['keeper']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The headers of a record by lower-case name, and its HTTP block under "block"."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    return fields | {"block": rest[:int(fields["content-length"])]}


class StoredArchive:
    """Reads stored members of a ZIP archive by byte range from a seekable file."""

    def __init__(self, file):
        self.file = file
        file.seek(0, io.SEEK_END)
        size = file.tell()
        start = max(0, size - 65_557 - 20)  # the longest comment, the end record and the ZIP64 locator
        tail = self.read(start, size - start)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError("not a ZIP archive: no end of central directory")
        count, length, first = struct.unpack_from("<HII", tail, at + 10)
        if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":
            end = self.read(struct.unpack_from("<Q", tail, at - 12)[0], 56)
            count, length, first = struct.unpack_from("<QQQ", end, 32)
        self.members = self._members(self.read(first, length), count)

    def read(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(length)

    def _members(self, directory: bytes, count: int) -> dict[str, tuple[int, int]]:
        """Offset and length of the content of each member."""
        out, at = {}, 0
        for _ in range(count):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + name_size].decode()
            extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
            while len(extra) >= 4:
                kind, size = struct.unpack_from("<HH", extra)
                if kind == 1:  # ZIP64: one 8-byte number for each field that is all ones, in this order
                    wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
                    plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
                extra = extra[4 + size:]
            if method == zipfile.ZIP_STORED:
                sizes = struct.unpack("<HH", self.read(header + 26, 4))
                out[name] = header + 30 + sum(sizes), packed
            at += 46 + name_size + extra_size + comment_size
        return out

    def index(self) -> Iterator[dict]:
        for line in self.read(*self.members[INDEX]).decode().splitlines():
            yield json.loads(line[line.index("{"):])


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z",
                   least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write all pages (page_id, url, html) and return the archives' names with their record counts.

    Only archives of successful task attempts are listed; a retried task writes a new one.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("sha1"), F.length(payload).alias("bytes"))
    copies = (
        rows.where(F.col("bytes") >= least_revisit_bytes).groupBy("sha1")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").select("sha1", "keeper")
    )
    refers = F.when((F.col("bytes") >= least_revisit_bytes) & (F.col("page_id") != F.col("keeper")), F.col("keeper"))
    rows = rows.join(copies, "sha1", "left").select("page_id", "url", "html", "sha1", refers.alias("keeper"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        name, index, at = f"pages-{uuid.uuid4().hex}.wacz", io.StringIO(), 0
        store, path = open_folder(folder)
        store.create_dir(path)
        with store.open_output_stream(posixpath.join(path, name)) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                for batch in chain([first], batches):
                    for k in range(batch.num_rows):
                        page = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                        content = (page["html"] or "").encode()
                        digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
                        packed = gzip.compress(record(page, digest, len(content), content, date), 5, mtime=0)
                        member.write(packed)
                        entry = {"offset": at, "length": len(packed), "digest": f"sha1:{digest}", "filename": RECORDS}
                        index.write(f"{quote(page['url'] or '', safe=':/?&=')} {json.dumps(entry)}\n")
                        at += len(packed)
            archive.writestr(INDEX, index.getvalue())
        yield pa.RecordBatch.from_pydict({"archive": [name], "records": [index.getvalue().count("\n")]})

    return stored(rows.mapInArrow(write, "archive string, records long"), "page-archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives: page_id, payload_bytes, payload_digest, record_type, refers_to and html (null for revisits)."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with store.open_input_file(posixpath.join(path, name)) as file:
                    archive = StoredArchive(file)
                    start = archive.members[RECORDS][0]
                    entries = [(start + x["offset"], x["length"]) for x in archive.index()]
                for k in range(0, len(entries), _RECORDS_PER_READ):
                    part = entries[k:k + _RECORDS_PER_READ]
                    yield pa.RecordBatch.from_pydict({
                        "archive": [name] * len(part), "part": [k // _RECORDS_PER_READ] * len(part),
                        "offset": [x[0] for x in part], "length": [x[1] for x in part]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, file = None, None
        number = lambda urn: int(urn[len("<urn:page:"):-1]) if urn and urn != "<urn:page:>" else None
        for batch in batches:
            out = {x: [] for x in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html")}
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    name, file = archive, store.open_input_file(posixpath.join(path, archive))
                file.seek(offset)
                found = parse_record(gzip.decompress(file.read(length)))
                http, _, payload = found["block"].partition(b"\r\n\r\n")
                revisit = found["warc-type"] == "revisit"
                digest = found["warc-payload-digest"].removeprefix("sha1:")
                if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged payload in {archive} at {offset}")
                for column, value in zip(out, (
                        number(found["warc-record-id"]), int(http.decode().rpartition("Content-Length: ")[2]), digest,
                        found["warc-type"], number(found.get("warc-refers-to")), None if revisit else payload.decode())):
                    out[column].append(value)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], list(out))

    found = archives.select("archive").repartition("archive").mapInArrow(places, "archive string, part long, offset long, length long")
    # The places are small and the records behind them aren't, so their number sets the number of tasks.
    parts = archives.agg(F.ceil(F.sum("records") / (4 * _RECORDS_PER_READ))).first()[0] or 1
    return found.repartition(parts, "archive", "part").sortWithinPartitions("archive", "offset").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page was stored."""
    target = fresh_folder(spark, "web-archive")
    archives = write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(archives, target).drop("html")
