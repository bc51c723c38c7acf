"""Web archives (WARC 1.1): writing with revisit records and splittable reading.

Every record is a gzip member of its own.  The reader cuts files into byte ranges; a
task looks for gzip magic in its range, accepts a candidate only if its first bytes
decode to a WARC header, and owns the records that start inside the range, reading past
its end for the last one.  Textual payloads cannot hold the magic; an uncompressed
archive stored as a payload could, and should be read with one range per file.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
#: Shorter payloads are always stored.
REVISIT_BYTES = 100
FILE_BYTES, RANGE_BYTES, CHUNK = 256 << 20, 32 << 20, 64 << 10
#: Copies of a payload are spread over so many join keys.
SALTS = 32
RECORD_ID = "urn:record:"


def file_system(path: str):
    """The file system of a path or URI, and the path inside it."""
    from pyarrow import fs

    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def mark_revisits(df: DataFrame, key: str, url: str, payload: str) -> DataFrame:
    """Rows with payload digest and, for a copy, the smallest key that has the same payload."""
    rows = df.select(F.col(key).alias("_key"), F.col(url).cast("string").alias("_url"),
                     F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("_payload"))
    rows = rows.withColumn("_digest", F.sha2("_payload", 256)).withColumn("_salt", F.pmod(F.xxhash64("_key"), F.lit(SALTS)).cast("int"))
    firsts = rows.where(F.octet_length("_payload") >= REVISIT_BYTES).groupBy("_digest").agg(F.min("_key").alias("_first"), F.count("*").alias("_n"))
    spread = firsts.where("_n > 1").select("_digest", "_first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    return rows.join(spread, ["_digest", "_salt"], "left").select(
        "_key", "_url", "_payload", "_digest", F.when(F.col("_first") != F.col("_key"), F.col("_first")).alias("_refers_to"))


def record(key: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header and leaves out the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{RECORD_ID}{'' if key is None else key}>"), ("WARC-Date", date),
              ("WARC-Target-URI", quote(url or "", safe="!#$%&'()*+,/:;=?@[]~")), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(df: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write one record per row below ``folder``, a new shared folder; returns the files (``path``, ``length``).

    A null payload is empty.  Of equal payloads of at least ``REVISIT_BYTES`` bytes only
    the one with the smallest key is stored.  A task that runs again writes files under
    new names, and only files of finished tasks are in the returned list.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, length = None, 0
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                if out is None:
                    store, inside = file_system(path := f"{folder}/records-{uuid.uuid4().hex}.warc.gz")
                    store.create_dir(inside.rpartition("/")[0], recursive=True)
                    out, length = store.open_output_stream(inside, compression=None), 0
                out.write(data := record(*row, date))
                length += len(data)
                if length >= FILE_BYTES:
                    out.close()
                    yield pd.DataFrame({"path": [path], "length": [length]})
                    out = None
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "length": [length]})

    rows = mark_revisits(df, key, url, payload)
    keys = [F.col(c).cast("string").alias(c) for c in ("_key", "_refers_to")]
    rows = rows.select(keys[0], "_url", "_payload", "_digest", keys[1])
    rows.mapInPandas(write, "path string, length long").write.parquet(f"{folder}/files")
    return df.sparkSession.read.parquet(f"{folder}/files")


def members(path: str, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of the records that start in a byte range."""
    store, inside = file_system(path)
    with store.open_input_file(inside) as source:
        source.seek(start)
        data = bytearray(source.read(end - start + CHUNK))
        at = data.find(MAGIC)
        while 0 <= at < end - start:
            decoder, parts, used = zlib.decompressobj(31), [], at
            try:
                while not decoder.eof:
                    if used >= len(data):
                        if not (more := source.read(CHUNK)):
                            raise ValueError(f"{path}: the record at {start + at} is cut off")
                        data += more
                    parts.append(decoder.decompress(data[used:used + CHUNK]))
                    used = min(used + CHUNK, len(data))
                    if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                        raise zlib.error("no archive record")
            except zlib.error:
                if len(parts) > 1:
                    raise
                at = data.find(MAGIC, at + 1)
                continue
            yield start + at, b"".join(parts)
            at = data.find(MAGIC, used - len(decoder.unused_data))


def described(offset: int, content: bytes) -> tuple:
    """The fields of one record; a payload that is present must have the digest it was stored with."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} differs from its digest")
    length = next(int(x[15:]) for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")) if revisit else len(payload)
    name = lambda field: fields[field].strip("<>").removeprefix(RECORD_ID) or None if field in fields else None
    return (offset, name("warc-record-id"), fields["warc-type"], fields["warc-target-uri"], length, digest, name("warc-refers-to"), None if revisit else payload)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the records of archive files (``path``, ``length``) in byte ranges.

    Returns one row per record: ``path``, ``offset``, ``record_key``, ``record_type``,
    ``url``, ``payload_bytes`` and ``payload_digest`` (of the full payload, also for a
    revisit), ``refers_to_key`` and ``payload`` (null for a revisit).  No files: no rows.
    """
    columns = ["offset", "record_key", "record_type", "url", "payload_bytes", "payload_digest", "refers_to_key", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end in batch.itertuples(index=False, name=None):
                rows, held = [], 0
                for offset, content in members(path, start, end):
                    rows.append(described(offset, content))
                    held += len(content)
                    if held >= range_bytes:
                        yield pd.DataFrame(rows, columns=columns).assign(path=path)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns).assign(path=path)

    starts = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = starts.select("path", "start", F.least("length", F.col("start") + range_bytes).alias("end")).repartition("path", "start")
    return ranges.mapInPandas(read, "path string, offset long, record_key string, record_type string, url string, payload_bytes long, "
                                    "payload_digest string, refers_to_key string, payload binary")
