"""Write pages to WARC archives and put them together again.

Pages are stored as HTTP responses in chunked transfer framing. A long record
is cut into segments: the first record and continuations that name it as their
origin, which may lie anywhere in the archives. Reading groups segments by
origin, orders them by number, checks the total length, and takes the framing
off. A page whose payload another record holds is stored as a revisit.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import materialize, scratch_path

#: Payloads of fewer bytes are always stored whole.
LEAST_REVISITED = 1000
#: Most bytes in one record; longer blocks are continued in further records.
SEGMENT = 1 << 16
CHUNK = 1 << 13

_DATE = "2000-01-01T00:00:00Z"  # pages carry no time of capture
_RECORD = "origin string, segment int, total long, type string, refers_to string, digest string, block binary"


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def frame_chunks(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[k:k + CHUNK] for k in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unframe_chunks(body: bytes) -> bytes:
    """The payload of a chunked body; extensions of chunk sizes are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) != size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")
        at = end + 4 + size


def page_records(name: str, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 segment: int = SEGMENT) -> Iterator[bytes]:
    """The records that store one page."""
    common = {"WARC-Record-ID": f"<{name}>", "WARC-Date": _DATE, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http;msgtype=response"}
    if url and not set(url) & set("\r\n"):
        common["WARC-Target-URI"] = url
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<urn:page:{refers_to}>",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
                      f"{head}Content-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + frame_chunks(payload)
    parts = [block[k:k + segment] for k in range(0, len(block), segment)]
    numbered = {"WARC-Segment-Number": 1} if len(parts) > 1 else {}
    yield _record({"WARC-Type": "response", **common, **numbered}, parts[0])
    for number, part in enumerate(parts[1:], start=2):
        total = {"WARC-Segment-Total-Length": len(block)} if number == len(parts) else {}
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Date": _DATE,
                       "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number, **total}, part)


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive (page_id, url, html) rows; returns the paths written, one row for each.

    Null pages have an empty payload. Of equal payloads of 1,000 bytes or more
    that with the largest id is stored, and the others refer to it. Rows that
    repeat an id are stored as records of their own. ``folder`` must be shared
    by all executors; by default it is a new one below the checkpoint folder.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    long_enough = F.octet_length("payload") >= LEAST_REVISITED
    held = (rows.where(long_enough).groupBy(F.sha2("payload", 256).alias("held"))
            .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1"))
    rows = (rows.join(held, long_enough & (F.sha2("payload", 256) == F.col("held")), "left")
            .select("page_id", "url", "payload", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        part, written = f"{root}/.{uuid.uuid4().hex}", 0
        with target.open_output_stream(part, compression=None) as sink:
            for batch in batches:
                for page_id, url, payload, refers_to in batch.itertuples(index=False):
                    name = f"urn:page:{'' if pd.isna(page_id) else int(page_id)}:{shard}.{written}"
                    for record in page_records(name, url, payload, hashlib.sha1(payload).hexdigest(),
                                               None if pd.isna(refers_to) else int(refers_to)):
                        sink.write(record)
                    written += 1
        target.move(part, f"{root}/pages-{shard:06d}.warc.gz")
        yield pd.DataFrame({"path": [f"{folder}/pages-{shard:06d}.warc.gz"], "pages": [written]})

    return materialize(rows.mapInPandas(write, "path string, pages long"), "archive-list")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record in an open, decompressed archive."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("no record where one should start")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) != size or stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record is shorter than it says")
        yield headers, block


def read_archives(archives: DataFrame) -> DataFrame:
    """(page_id, type, refers_to, digest, payload_bytes, payload) of every page in the archives.

    Digest and length of a revisit are those of the payload it refers to; its
    own payload is null. A missing segment or a wrong digest is an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            source, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with source.open_input_file(name) as file, gzip.open(file) as stream:
                for headers, block in read_records(stream):
                    rows.append((headers.get("warc-segment-origin-id", headers["warc-record-id"]).strip("<>"),
                                 int(headers.get("warc-segment-number", 1)), int(headers.get("warc-segment-total-length", 0)),
                                 headers["warc-type"], headers.get("warc-refers-to", "").strip("<>"),
                                 headers.get("warc-payload-digest", "").removeprefix("sha1:"), block))
                    held += len(block)
                    if held > 1 << 23:
                        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")])
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")])

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_page(*row) for row in batch.itertuples(index=False)],
                               columns=["page_id", "type", "refers_to", "digest", "payload_bytes", "payload"]
                               ).astype({"page_id": "Int64", "refers_to": "Int64"})

    records = archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, _RECORD)
    whole = records.groupBy("origin").agg(
        F.max("total").alias("total"), F.max(F.when(F.col("segment") == 1, F.struct("type", "refers_to", "digest"))).alias("first"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("segments"))
    return whole.select("origin", "total", "first.*", "segments.segment", "segments.block").mapInPandas(
        unpack, "page_id long, type string, refers_to long, digest string, payload_bytes long, payload binary")


def _page(origin: str, total: int, kind: str, refers_to: str, digest: str, numbers, blocks) -> tuple:
    """Put the segments of one page together and take its payload out."""
    block = b"".join(blocks)
    if list(numbers) != list(range(1, len(numbers) + 1)) or len(numbers) > 1 and len(block) != total or not len(numbers):
        raise ValueError(f"segments of {origin} are missing")
    head, _, body = block.partition(b"\r\n\r\n")
    page_id = origin.split(":")[2]
    if kind == "revisit":
        length = next(int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        return int(page_id) if page_id else None, kind, int(refers_to.split(":")[2]), digest, length, None
    payload = unframe_chunks(body)
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {origin} is damaged")
    return int(page_id) if page_id else None, kind, None, digest, len(payload), payload
