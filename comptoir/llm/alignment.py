"""Two tokenizations of the same texts laid side by side.

Both tokenizers must be lossless: the bytes of a text's tokens in a row are a
space and the text. Token starts are then matched across the two sides with
an as-of join, which finds the token that covers each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comptoir.llm.piece_ids import PieceEncoder, byte_bpe, sentence_pieces, spans
from comptoir.llm.rows import packed, unpacked


def byte_bpe_bytes(vocabulary: str) -> list[bytes]:
    """Bytes of each token of a byte-level BPE vocabulary, in which a character stands for each byte."""
    from tokenizers import Tokenizer

    # Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printable}
    byte |= {chr(256 + k): b for k, b in enumerate(sorted({*range(256)}.difference(printable)))}
    tokenizer = Tokenizer.from_str(vocabulary)
    return [bytes(map(byte.__getitem__, tokenizer.id_to_token(k))) for k in range(tokenizer.get_vocab_size())]


def sentence_piece_bytes(model: bytes) -> list[bytes]:
    """Bytes of each piece of a sentencepiece model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    piece = processor.id_to_piece
    return [bytes([int(piece(k)[1:-1], 16)]) if processor.is_byte(k) else piece(k).replace("▁", " ").encode()
            for k in range(processor.get_piece_size())]


def _matched(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """For each token of ``left`` the row in ``right`` of the token that covers its start."""
    covering = right[["document", "start"]].assign(row=np.arange(len(right)))
    return pd.merge_asof(left[["document", "start"]], covering, on="start", by="document")["row"].to_numpy()


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all overlapping tokens of two sides (document, start), whose starts rise over all documents.

    Of two tokens that overlap, one holds the start of the other, so both
    directions together find every pair.
    """
    a_in_b, b_in_a = _matched(a, b), _matched(b, a)
    later = a["start"].to_numpy()[b_in_a] != b["start"].to_numpy()  # equal starts are matched from either side
    return (np.concatenate([np.arange(len(a)), b_in_a[later]]), np.concatenate([a_in_b, np.flatnonzero(later)]))


class _Side:
    """One tokenizer's tokens: their bytes, lengths and ids written in decimal, with the mark that follows."""

    def __init__(self, tokens: list[bytes], last: str) -> None:
        self.bytes = np.array(tokens, dtype=object)
        self.length = np.array(list(map(len, tokens)), dtype=np.int64)
        self.text = np.array([[f"{k}{mark}" for k in range(len(tokens))] for mark in (",", last)], dtype=object)

    def spelled(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Bytes of the tokens of each text in a row."""
        whole = b"".join(self.bytes[ids].tolist())
        ends = np.cumsum(self.length[ids])
        ends = np.concatenate([[0], ends])[np.cumsum(counts)].tolist()
        return [whole[low:high] for low, high in zip([0, *ends], ends)]


def _align(texts: list[str | None], encoder: PieceEncoder, a_side: _Side, b_side: _Side) -> dict[str, list]:
    """Columns n_a, n_b, groups, n_groups and links of some texts."""
    spaced = [" " + text if text else "" for text in texts]
    raw = [text.encode() for text in spaced]
    frames = []
    (a, a_count), (b, b_count) = encoder.encode(spaced)
    lossless = np.array([bool(t) and t == x == y for t, x, y in
                         zip(raw, a_side.spelled(a, a_count), b_side.spelled(b, b_count))], dtype=bool)
    for ids, count, side in ((a, a_count, a_side), (b, b_count, b_side)):
        ids = ids[np.repeat(lossless, count)]
        count *= lossless
        ends = np.cumsum(side.length[ids])
        frames.append(pd.DataFrame({"document": np.repeat(np.arange(len(texts)), count), "id": ids.astype(np.int64),
                                    "start": ends - side.length[ids], "end": ends}))
    a, b = frames
    a_end, b_end = a["end"].to_numpy(), b["end"].to_numpy()
    in_a, in_b = overlaps(a, b)
    together = a_end[in_a] == b_end[in_b]
    in_a, in_b = in_a[together], in_b[together]
    order = np.argsort(in_a)
    in_a, in_b = in_a[order], in_b[order]  # a group ends where two tokens end together
    links = (a["id"].to_numpy()[in_a] * len(b_side.bytes) + b["id"].to_numpy()[in_b]).astype("<u8")
    linked = np.bincount(a["document"].to_numpy()[in_a], minlength=len(texts))
    # Groups in order, each with the tokens of a and then those of b.
    a_place = np.arange(len(a)) + np.concatenate([[0], in_b + 1])[np.searchsorted(a_end[in_a], a_end)]
    b_place = np.arange(len(b)) + (in_a + 1)[np.searchsorted(a_end[in_a], b_end)]
    marked = np.empty(len(a) + len(b), dtype=object)
    last_a, last_b = np.zeros(len(a), np.int8), np.zeros(len(b), np.int8)
    last_a[in_a], last_b[in_b] = 1, 1
    marked[a_place], marked[b_place] = a_side.text[last_a, a["id"]], b_side.text[last_b, b["id"]]
    marked, tokens, ends = marked.tolist(), np.cumsum(a_count + b_count).tolist(), np.cumsum(linked).tolist()
    return {"n_a": a_count, "n_b": b_count, "n_groups": linked,
            "groups": ["".join(marked[low:high])[:-1] for low, high in zip([0, *tokens], tokens)],
            "links": [links[low:high].tobytes() for low, high in zip([0, *ends], ends)]}


def align_tokens(docs: DataFrame, byte_bpe_file: str, sentence_piece_file: str) -> DataFrame:
    """``docs`` with both tokenizations of each text and how they fit together.

    ``n_a`` and ``n_b`` count the tokens of the byte-level BPE tokenizer, which
    is given a space and the text, and of the sentencepiece model. Where tokens
    of both end at the same byte, a group ends: ``n_groups`` counts them and
    ``groups`` lists their ids, as in ``a1,a2|b1;a3|b2,b3``. ``links`` packs the
    pair of tokens at each such end as a * (size of b's vocabulary) + b in
    little-endian 64-bit integers. Strings of special tokens are plain text. A
    text that is null, empty or not kept byte for byte by both tokenizers has
    no tokens. Repeated rows are aligned each; columns of the names above are
    replaced.
    """
    with open(byte_bpe_file, encoding="utf-8") as file, open(sentence_piece_file, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), model.read()))  # vocabularies don't grow with the corpus
    rows = packed(docs)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pieces = shared.value
        encoder = PieceEncoder(byte_bpe(vocabulary, special=False), sentence_pieces(pieces), held=32 << 20)
        a_side, b_side = _Side(byte_bpe_bytes(vocabulary), "|"), _Side(sentence_piece_bytes(pieces), ";")
        for batch in batches:
            texts = batch["doc"].field("text")
            for low, high in spans(texts, 1 << 19):
                found = _align(texts.slice(low, high - low).to_pylist(), encoder, a_side, b_side)
                yield pa.RecordBatch.from_pydict({"doc": batch["doc"].slice(low, high - low), **found})

    added = StructType.fromDDL("n_a long, n_b long, n_groups long, groups string, links binary")
    return unpacked(rows.mapInArrow(align, StructType([*rows.schema, *added])), *added.names)


def _parts(rows: int, size: int = 500) -> list[tuple[int, int]]:
    """(start, length) of parts small enough for arrays of all their links."""
    return [(low, size) for low in range(0, max(rows, 1), size)]


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every linked pair of token ids, packed and sorted, and how often it is linked in the whole corpus.

    The bytes of one token of a pair end those of the other, so two
    vocabularies have no more pairs than bytes in all their tokens, whatever
    the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, total = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for some in (batch["links"].slice(*span) for batch in batches for span in _parts(batch.num_rows)):
            some, times = np.unique(np.frombuffer(b"".join(some.to_pylist()), "<u8"), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, some]), return_inverse=True)
            total = np.bincount(place, np.concatenate([total, times]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"pair": pairs.astype(np.int64), "times": total})

    found = (aligned.select("links").mapInArrow(count, "pair long, times long")
             .groupBy("pair").agg(F.sum("times").alias("times")).toPandas().sort_values("pair"))
    return found["pair"].to_numpy(np.int64), found["times"].to_numpy(np.int64)


def rate_links(aligned: DataFrame, sentence_piece_file: str) -> DataFrame:
    """Aligned documents with ``n_best`` and ``count_sum``, which tell how usual their links are.

    A link's count is how often the corpus links its pair. ``count_sum`` adds
    them up; ``n_best`` counts the links whose token b is linked with no other
    token a more often. ``aligned`` is read twice, so it should be written
    first; ``links`` is left out of the result.
    """
    with open(sentence_piece_file, "rb") as model:
        size = len(sentence_piece_bytes(model.read()))
    pairs, times = link_counts(aligned)
    best = np.zeros(size, np.int64)
    np.maximum.at(best, pairs % size, times)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, times, times == best[pairs % size]))

    def rate_some(links: pd.Series) -> pd.DataFrame:
        pairs, times, is_best = shared.value
        ends = np.cumsum(links.str.len().to_numpy(np.int64) // 8)
        place = np.searchsorted(pairs, np.frombuffer(b"".join(links), "<i8"))
        sums = [np.concatenate([[0], np.cumsum(value[place], dtype=np.int64)])[ends] for value in (is_best, times)]
        return pd.DataFrame({"n_best": np.diff(sums[0], prepend=0), "count_sum": np.diff(sums[1], prepend=0)})

    @F.pandas_udf("n_best long, count_sum long")
    def rate(links: pd.Series) -> pd.DataFrame:
        return pd.concat([rate_some(links.iloc[low:low + count]) for low, count in _parts(len(links))])

    rated = aligned.withColumn("rated", rate("links"))
    kept = [name for name in aligned.columns if name not in ("links", "n_best", "count_sum")]
    return rated.select(*kept, "rated.n_best", "rated.count_sum")
