"""Texts in compressed form, for steps that must shuffle the whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compressed(texts: DataFrame, chosen: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """(doc_id, text) with each text as a zstandard frame of its UTF-8 bytes; a null stays null.

    ``chosen`` tells from ids which rows to keep; then no id may be null.
    """
    def press(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            if chosen:
                batch = batch.filter(pa.array(chosen(batch["doc_id"].to_numpy())))
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                text = [None if t is None else frames.compress(t) for t in some["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(text, pa.binary())], ["doc_id", "text"])

    return texts.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(press, "doc_id long, text binary")


def restored(frame: bytes | None) -> bytes:
    """The bytes of a compressed text, none for a null."""
    return b"" if frame is None else zstandard.decompress(frame)
