"""Web archives (WARC) written from pages, and read back.

Payloads of any size travel as rows of a record's identifier, a chunk number and
some bytes. Writing and reading go through the chunks one at a time, with digests
that grow along, so no task holds a whole record. Payloads met before are written
as ``revisit`` records that name the first one.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.runtime import materialize
from starload.sources.storage import storage_of

#: Bytes of a chunk.
CHUNK = 1 << 16
#: An archive that has reached this many bytes is closed, and another begun.
ARCHIVE_BYTES = 1 << 30
#: Rows of chunks in a batch that the reader passes on.
BATCH_CHUNKS = 256

_ID = "urn:x-record:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(pages: DataFrame, payload: str) -> DataFrame:
    """The rows with ``chunk`` (from 0), ``last`` and ``data`` in place of the
    payload; null is an empty payload, which has one empty chunk. Chunks of a row
    follow each other."""
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.withColumn("_data", data).drop(payload)
    last = F.floor(F.greatest(F.octet_length("_data") - 1, F.lit(0)) / CHUNK)
    cut = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda k: F.struct(
        k.alias("chunk"), (k == last).alias("last"), F.substring(F.col("_data"), (k * CHUNK + 1).cast("int"), F.lit(CHUNK)).alias("data")))
    rest = [c for c in rows.columns if c != "_data"]
    return rows.select(*rest, cut.alias("_chunks")).select(*rest, F.explode("_chunks").alias("_c")).select(*rest, "_c.*")


def digests(pages: DataFrame, id_column: str, payload: str) -> DataFrame:
    """``id``, ``payload_bytes`` and ``payload_digest`` of each page."""
    kind = pages.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, size = sha1(), 0
        for batch in batches:
            sizes, found, ends = [], [], []
            for i, (last, data) in enumerate(zip(batch.column("last").to_pylist(), batch.column("data"))):
                view = data.as_buffer()
                state.update(view)
                size += view.size
                if last:
                    ends.append(i)
                    sizes.append(size)
                    found.append(state.hexdigest())
                    state, size = sha1(), 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(ends, pa.int64())), pa.array(sizes, pa.int64()), pa.array(found, pa.string())],
                names=["id", "payload_bytes", "payload_digest"])

    return payload_chunks(pages.select(F.col(id_column).alias("id"), F.col(payload).alias("payload")), "payload").mapInArrow(
        run, f"id {kind}, payload_bytes long, payload_digest string")


def revisits(described: DataFrame, least_bytes: int) -> DataFrame:
    """``id``, ``refers_to``: pages whose payload another page with a larger id has too."""
    large = described.where(F.col("payload_bytes") >= least_bytes)
    key = ["payload_digest", "payload_bytes"]
    # Payloads that occur once need no join, and the repeated ones are few.
    repeated = materialize(large.groupBy(*key).agg(F.max("id").alias("refers_to"), F.count("*").alias("_n"))
                           .where("_n > 1").drop("_n"), "repeated_payloads")
    return large.join(repeated, key).where("id <> refers_to").select("id", "refers_to").distinct()


def header(fields: list[tuple[str, str | None]], first: str) -> bytes:
    lines = [first] + [f"{name}: {value}" for name, value in fields if value is not None]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


class Archive:
    """One archive file, each record compressed on its own."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        storage, inner = storage_of(self.path)
        self.file, self.records = storage.open_output_stream(inner, compression=None), 0

    def begin(self, head: bytes) -> None:
        self.packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        self.write(head)

    def write(self, data: bytes | pa.Buffer) -> None:
        self.file.write(self.packer.compress(data))

    def end(self) -> None:
        self.file.write(self.packer.compress(b"\r\n\r\n") + self.packer.flush())
        self.records += 1


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 1000, written_at: datetime | None = None) -> DataFrame:
    """Write a record for every page into new archives; returns their ``path``
    and number of ``records``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is a ``response`` and the others are ``revisit`` records that
    refer to it; all others are responses. ``folder`` must exist on storage that
    all executors share. A task that is run again writes another archive; only
    those returned belong to the result. Null payloads are written as empty ones,
    null addresses left out. Rows that repeat an id and payload are alike.
    """
    when = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    described = materialize(digests(pages, id_column, payload_column), "payload_digests")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(payload_column).alias("payload"))
    data = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    marked = rows.join(materialize(revisits(described, least_bytes), "revisits"), "id", "left").withColumn(
        "digest", F.sha1(data)).withColumn("size", F.octet_length(data))
    # A revisit has no payload of its own.
    again = F.col("refers_to").isNotNull() & (F.col("size") >= least_bytes)
    marked = marked.withColumn("refers_to", F.when(again, F.col("refers_to")).cast("string")).withColumn(
        "payload", F.when(~again, data)).withColumn("id", F.col("id").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, archive = [], None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                if row["chunk"].as_py() == 0:
                    if archive and archive.file.tell() >= ARCHIVE_BYTES:
                        archive.file.close()
                        done, archive = done + [archive], None
                    archive = archive or Archive(folder)
                    of, size = row["refers_to"].as_py(), row["size"].as_py()
                    http = header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(size))], "HTTP/1.1 200 OK")
                    url = row["url"].as_py()
                    archive.begin(header([
                        ("WARC-Type", "response" if of is None else "revisit"),
                        ("WARC-Record-ID", f"<{_ID}{quote(row['id'].as_py() or '')}>"), ("WARC-Date", when),
                        ("WARC-Target-URI", None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url)),
                        ("WARC-Payload-Digest", f"sha1:{row['digest'].as_py()}"),
                        ("WARC-Refers-To", None if of is None else f"<{_ID}{quote(of)}>"),
                        ("WARC-Profile", None if of is None else _PROFILE),
                        ("Content-Type", "application/http; msgtype=response"),
                        ("Content-Length", str(len(http) + (size if of is None else 0)))], "WARC/1.1") + http)
                archive.write(row["data"].as_buffer())
                if row["last"].as_py():
                    archive.end()
        if archive:
            archive.file.close()
            done.append(archive)
        yield pa.RecordBatch.from_arrays([pa.array([a.path for a in done], pa.string()),
                                          pa.array([a.records for a in done], pa.int64())], names=["path", "records"])

    return materialize(payload_chunks(marked, "payload").mapInArrow(run, "path string, records long"), "archives")


class Source:
    """An archive's bytes, unpacked as they are asked for."""

    def __init__(self, path: str):
        storage, inner = storage_of(path)
        self.file, self.packed = storage.open_input_stream(inner, compression=None), b""
        self.held, self.unpacker = b"", None
        self.packed = self.file.read(CHUNK)
        self.zipped = self.packed[:2] == b"\x1f\x8b"

    def more(self) -> bool:
        """Hold some more bytes; false at the end."""
        while True:
            if not self.packed:
                self.packed = self.file.read(CHUNK)
                if not self.packed:
                    if self.unpacker and not self.unpacker.eof:
                        raise ValueError("the archive ends within a compressed record")
                    return False
            if not self.zipped:
                self.held, self.packed = self.held + self.packed, b""
                return True
            if not self.unpacker or self.unpacker.eof:
                self.unpacker = zlib.decompressobj(31)
            got = self.unpacker.decompress(self.packed, CHUNK)
            self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
            if got:
                self.held += got
                return True

    def head(self) -> list[str] | None:
        """The lines up to the next empty one; none at the end."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.held.strip():
                    raise ValueError("the archive ends within a header")
                return None
        lines, self.held = self.held[:end], self.held[end + 4 :]
        return lines.decode("utf-8", "replace").lstrip("\r\n").split("\r\n")

    def take(self, most: int) -> bytes:
        """The next bytes, ``most`` unless the archive ends."""
        while len(self.held) < most and self.more():
            pass
        data, self.held = self.held[:most], self.held[most:]
        return data


def fields_of(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records_of(path: str) -> Iterator[dict]:
    """The chunks of all records of an archive, in order.

    The payload of an HTTP response is what follows its headers. That of a
    revisit is empty, but has the size and digest given for it.
    """
    source, number = Source(path), 0
    while (lines := source.head()) is not None:
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"{path}: no record where one should begin: {lines[0][:80]!r}")
        fields = fields_of(lines)
        left = int(fields["content-length"])
        again, size = fields.get("warc-type") == "revisit", None
        if fields.get("content-type", "").startswith("application/http") and left:
            before = source.head() or []
            left -= sum(len(line.encode()) + 2 for line in before) + 2
            size = fields_of(before).get("content-length")
        row = {"path": path, "record": number, "type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
               "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to")}
        state, taken, chunk = sha1(), 0, 0
        while True:
            data = source.take(min(CHUNK, left))
            if len(data) < min(CHUNK, left):
                raise ValueError(f"{path}: record {number} ends too early")
            state.update(data)
            left, taken = left - len(data), taken + len(data)
            digest = state.hexdigest()
            if again and not left:
                taken, digest = int(size or taken), fields.get("warc-payload-digest", digest).removeprefix("sha1:")
            yield row | {"chunk": chunk, "last": not left, "data": data, "bytes": taken, "digest": digest}
            chunk += 1
            if not left:
                break
        source.take(4)
        number += 1


CHUNKS = ("path string, record long, type string, record_id string, uri string, refers_to string, chunk long, "
          "last boolean, data binary, bytes long, digest string")
_KINDS = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """A row for each chunk of the records in the archives named by ``path``.

    ``bytes`` and ``digest`` (SHA-1) cover the payload up to and including the
    chunk, so the row marked ``last`` has those of the whole payload. Without
    ``with_data`` only these last rows are returned, and ``data`` is null.
    Archives may be plain or compressed; a damaged one is an error.
    """
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    schema = pa.schema([(c.split()[0], _KINDS[c.split()[1]]) for c in CHUNKS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held = []
                for row in records_of(path):
                    if with_data or row["last"]:
                        held.append(row if with_data else row | {"data": None})
                    if len(held) == BATCH_CHUNKS:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    # An archive is a task's whole work, whatever the number of rows that name it.
    return archives.select("path").repartition("path").mapInArrow(run, CHUNKS).select(*names)


def record_key(identifier: str):
    """The id that a record written here was given, from its record identifier."""
    return F.nullif(F.url_decode(F.regexp_replace(F.regexp_extract(identifier, f"^<{_ID}(.*)>$", 1), r"\+", "%2B")), F.lit(""))
