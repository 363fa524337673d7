"""Token ids of a corpus in seekable binary files.

Documents are put in id order over many files. A file is a row of independent
zstandard frames, each with a checksum and holding the ids of whole documents
as little-endian unsigned 32-bit integers. Behind them stand, in frames that
ordinary decoders skip, a table of the documents and the public seek table of
the "zstd seekable format" (sizes and checksum of every frame). A reader thus
decompresses only the frames of the documents it is asked for.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.piece_ids import PieceEncoder, byte_bpe, spans
from comptoir.session import materialize, scratch_path

END = (0).to_bytes(4, "little")  # the id that closes each document
FRAME_IDS = 1 << 18  # a frame is closed once it holds a megabyte of ids

_SKIPPED, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1  # magic numbers of the public format
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("offset", "<u4"), ("count", "<u4")])


class TokenFileWriter:
    """Writes one file; add documents in their order, then close."""

    def __init__(self, sink) -> None:
        self._sink, self._frames, self._documents = sink, [], []
        self._pending, self._held, self.ids = [], 0, 0
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress

    def add(self, doc_id: int, ids: bytes) -> None:
        count = len(ids) // 4
        self._documents.append((doc_id, len(self._frames), self._held, count))
        self._pending.append(ids)
        self._held += count
        self.ids += count
        if self._held >= FRAME_IDS:
            self._flush()

    def _flush(self) -> None:
        raw = b"".join(self._pending)
        frame = self._compress(raw)
        self._sink.write(frame)
        self._frames.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self._pending, self._held = [], 0

    def close(self) -> None:
        if self._pending:
            self._flush()
        table = self._compress(np.array(self._documents, dtype=_DOCUMENT).tobytes())
        self._sink.write(struct.pack("<II", _SKIPPED, len(table) + 4) + table + struct.pack("<I", len(table)))
        seek = b"".join(struct.pack("<III", *frame) for frame in self._frames)
        self._sink.write(struct.pack("<II", _SEEK_TABLE, len(seek) + 9) + seek
                         + struct.pack("<IBI", len(self._frames), 0x80, _SEEKABLE))


class TokenFile:
    """Reads documents of one file, given as a seekable binary stream."""

    def __init__(self, source) -> None:
        self._source = source
        size = source.seek(0, os.SEEK_END)
        frames, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        seek_start = size - 9 - 12 * frames
        self._frames = np.frombuffer(self._at(seek_start, 12 * frames), dtype="<u4").reshape(-1, 3)
        self._starts = np.concatenate([[0], np.cumsum(self._frames[:, 0], dtype=np.int64)])
        length, = struct.unpack("<I", self._at(seek_start - 12, 4))
        self.documents = np.frombuffer(zstandard.decompress(self._at(seek_start - 12 - length, length)), dtype=_DOCUMENT)

    def _at(self, start: int, length: int) -> bytes:
        self._source.seek(int(start))
        return self._source.read(int(length))

    def frame(self, number: int) -> np.ndarray:
        """Ids of one frame, checked against the seek table."""
        size, raw_size, checksum = self._frames[number]
        raw = zstandard.decompress(self._at(self._starts[number], size))
        if len(raw) != raw_size or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(raw, dtype="<u4")

    def read(self, doc_ids: Iterable[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, ids before it in the file, ids) of the wanted documents, or of all."""
        before = np.cumsum(self.documents["count"], dtype=np.int64) - self.documents["count"]
        wanted = range(len(self.documents)) if doc_ids is None else np.flatnonzero(
            np.isin(self.documents["doc_id"], list(doc_ids)))
        held, ids = -1, None
        for k in wanted:
            doc_id, frame, offset, count = self.documents[k].item()
            if frame != held:
                held, ids = frame, self.frame(frame)
            yield doc_id, int(before[k]), ids[offset:offset + count]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None) -> DataFrame:
    """Encode every document and write the files; returns (shard, path, documents, ids, first_id), one row for each.

    Ids are those that the tokenizers library gives for a whole text, so a
    special token's string becomes that token. Null texts are empty, and each
    document ends with the id 0. Rows that repeat an id are all written, in the
    order of their texts; a null id is written as -1 at the start. ``folder`` must be shared by all executors;
    by default it is a new one below the checkpoint folder. A task that runs
    twice writes the same file again under its name.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())  # a vocabulary does not grow with the corpus

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = PieceEncoder(byte_bpe(vocabulary.value)), 0
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        name, part = f"{root}/tokens-{shard:06d}.zst", f"{root}/.{uuid.uuid4().hex}"
        with target.open_output_stream(part, compression=None) as sink:
            writer = TokenFileWriter(sink)
            for batch in batches:
                for low, high in spans(batch["text"]):
                    (ids, counts), = encoder.encode(batch["text"].slice(low, high - low))
                    ends = np.cumsum(counts).tolist()
                    for doc_id, start, end in zip(batch["doc_id"].slice(low, high - low).to_pylist(), [0, *ends], ends):
                        writer.add(doc_id, ids[start:end].tobytes() + END)
                written += batch.num_rows
            writer.close()
        target.move(part, name)
        row = {"shard": [shard], "path": [f"{folder}/tokens-{shard:06d}.zst"], "documents": [written], "ids": [writer.ids]}
        yield pa.RecordBatch.from_pydict(row)

    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                           F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = materialize(ordered.mapInArrow(write, "shard long, path string, documents long, ids long"), "token-files")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("first_id", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in ``files``; start counts the ids of all documents before it."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first_id in zip(batch["path"], batch["first_id"]):
                source, name = fs.FileSystem.from_uri(path)
                with source.open_input_file(name) as file:
                    rows, held = [], 0
                    for doc_id, before, ids in TokenFile(file).read():
                        rows.append((doc_id, first_id + before, ids.tobytes()))
                        held += len(ids)
                        if held >= 4 * FRAME_IDS:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    tasks = max(1, files.count())
    return files.repartition(tasks).mapInPandas(read, "doc_id long, start long, ids binary")
