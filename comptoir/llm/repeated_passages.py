"""Remove byte strings that occur earlier in the corpus, by suffix arrays.

1. Anchors. A string of ``length`` bytes is assigned to the smallest hash
   inside it, which depends on its content alone. Consecutive strings of one
   anchor make up a short stretch. Only stretches whose anchor occurs again can
   repeat anything; the rest of the corpus goes no further.
2. Shards. A stretch that its task has seen in an earlier place is a repeat at
   once; the others of an anchor meet in one task. Equal ones are settled
   at once; the others are joined into shards, whose suffixes are sorted by
   Larsson-Sadakane refinement: sort by the first bytes, then re-sort only the
   groups still tied by the rank of what follows. It ends at ``length`` bytes,
   where a tie means an equal string.
3. Merging. An anchor too large for one shard goes on in the next, where its
   strings are looked up in the sorted earlier ones by binary search.
4. Common anchors. Where a passage follows differing texts in very many
   documents, the anchor at its edge has more strings than a task can hold.
   Stretches of such an anchor are cut into their single strings, which are
   spread over the tasks by a hash of all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.shingles import mix
from comptoir.llm.small_texts import compressed, restored
from comptoir.session import materialize

LENGTH = 100
_GRAM = 24           # bytes of an anchor
_SHARD = 1 << 20     # bytes in one suffix array
_SEEN = 200_000      # stretches that a task remembers
#: Stretches of one anchor that meet in one task; those of an anchor with more are cut into single strings.
MEETING = 20_000


def _eight(data: np.ndarray) -> np.ndarray:
    """Eight bytes from every position on as one big-endian number; behind the end stand zeros."""
    wide = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for shift in (1, 2, 4):
        wide = (wide[:-shift] << np.uint64(8 * shift)) | wide[shift:]
    return wide


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, strings, alone) of each stretch: it covers ``strings`` starts from ``start`` on.

    ``alone`` marks those that may repeat a string within themselves.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    eight, count = _eight(data), len(data) - _GRAM + 1
    odd = np.uint64(0x9E3779B97F4A7C15)
    hashes = mix(mix(mix(eight[:count]) * odd + eight[8:8 + count]) * odd + eight[16:16 + count])
    width = length - _GRAM + 1
    least = _slide(hashes, width, np.minimum)
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    anchors = hashes[hashes == _slide(padded, width, np.maximum)]
    twice = anchors[1:][anchors[1:] == anchors[:-1]]
    return least[start], start, np.diff(np.concatenate([start, [len(least)]])), np.isin(least[start], twice)


def tied_ranks(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Ranks of all suffixes by their first ``length`` bytes; equal ranks mean equal bytes."""
    n = len(data)
    active, key, rank, depth = np.arange(n), _eight(data), np.zeros(n + length, np.int64), 8
    base = np.zeros(n, np.int64)  # where the group of each active suffix starts in the order
    while True:
        order = np.lexsort([key, base])
        active, key, base = active[order], key[order], base[order]
        new_group = np.concatenate([[True], base[1:] != base[:-1]])
        starts = np.flatnonzero(new_group | np.concatenate([[True], key[1:] != key[:-1]]))
        group_start = np.maximum.accumulate(np.where(new_group, np.arange(len(base)), 0))
        sizes = np.diff(np.concatenate([starts, [len(base)]]))
        base = np.repeat(base[starts] + starts - group_start[starts], sizes)
        rank[active] = base + 1
        tied = np.repeat(sizes > 1, sizes)
        if depth >= length or not tied.any():
            return rank[:n]
        step = min(depth, length - depth)
        active, base = active[tied], base[tied]
        key = rank[active + step].copy()
        depth += step


class _Shards:
    """Collects stretches in corpus order and finds the strings in them that occur earlier."""

    def __init__(self, length: int) -> None:
        self._length, self._rows, self._bytes, self.found = length, [], 0, []
        self._earlier = (None, np.zeros(0, f"S{length}"))  # an anchor that went on, and its strings in order

    def add(self, key: int, doc_id: int, start: int, text: bytes) -> None:
        if self._bytes > _SHARD:
            self.settle(key)
        self._rows.append((key, doc_id, start, text))
        self._bytes += len(text)

    def settle(self, going_on: int | None = None) -> None:
        """Sort the shard's suffixes. ``going_on`` is the anchor of the next stretch."""
        if not self._rows:
            return
        length, lengths = self._length, np.array([len(text) for *_, text in self._rows])
        data = np.frombuffer(b"".join(text for *_, text in self._rows), np.uint8)
        begin = np.cumsum(lengths) - lengths
        rank = tied_ranks(data, length)
        strings = np.arange(len(data)) < np.repeat(begin + lengths - length + 1, lengths)  # wholly in their stretch
        at = np.flatnonzero(strings)
        first = np.zeros(len(data), bool)
        first[at[np.unique(rank[at], return_index=True)[1]]] = True
        known_key, known = self._earlier
        keys = np.repeat([key for key, *_ in self._rows], lengths)
        if known_key is not None and len(known):
            mine = np.flatnonzero(first & (keys == known_key))
            found = self._bytes_at(data, mine)
            place = np.minimum(np.searchsorted(known, found), len(known) - 1)
            first[mine[known[place] == found]] = False
        if going_on is not None and going_on == self._rows[-1][0]:
            new = self._bytes_at(data, np.flatnonzero(first & (keys == going_on)))
            self._earlier = (going_on, np.sort(np.concatenate([known, new]) if known_key == going_on else new))
        else:
            self._earlier = (None, known[:0])
        repeated = strings & ~first
        edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.view(np.int8), [0]])))
        for low, high in edges.reshape(-1, 2):  # a stretch ends with starts that are no strings, so runs stay inside one
            row = int(np.searchsorted(begin, low, side="right")) - 1
            shift = self._rows[row][2] - begin[row]
            self.found.append((self._rows[row][1], low + shift, high - 1 + shift + length))
        self._rows, self._bytes = [], 0

    def _bytes_at(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(data[at[:, None] + np.arange(self._length)]).view(f"S{self._length}").ravel()


def _repeats(length: int):
    """From stretches sorted by anchor and place: (doc_id, low, high) of bytes that occur earlier."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards, held_key, first, waiting = _Shards(length), None, set(), None
        last = None
        for batch in batches:
            columns = (batch[c] for c in ("key", "doc_id", "start", "alone", "high", "text"))
            for key, doc_id, start, alone, high, text in zip(*columns):
                if text is None:  # found before
                    shards.found.append((doc_id, start, high))
                    continue
                if (key, doc_id, start) == last:
                    continue  # a row that repeats another
                last = (key, doc_id, start)
                if key != held_key:
                    held_key, first, waiting = key, set(), None
                if text in first:
                    shards.found.append((doc_id, start, start + len(text)))
                    continue
                if not first and not alone:
                    waiting = (key, doc_id, start, text)  # goes on only if another text follows
                else:
                    if waiting:
                        shards.add(*waiting)
                        waiting = None
                    shards.add(key, doc_id, start, text)
                first.add(text)
            if shards.found:
                yield pd.DataFrame(shards.found, columns=["doc_id", "low", "high"])
                shards.found = []
        shards.settle()
        yield pd.DataFrame(shards.found, columns=["doc_id", "low", "high"], dtype="int64")
    return find


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _joined(doc_id: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of documents, with those that overlap or touch made one."""
    order = np.lexsort([low, doc_id])
    doc_id, low, high = doc_id[order], low[order], high[order]
    # Stretches of one document don't contain each other, so their ends are in order too.
    first = np.ones(len(low), bool)
    first[1:] = (doc_id[1:] != doc_id[:-1]) | (low[1:] > high[:-1])
    return doc_id[first], low[first], high[np.roll(first, -1)]


def _stretch_rows(key, doc_id, start, alone, high, text) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(start, pa.int32()), pa.array(alone, pa.bool_()),
         pa.array(np.asarray(high, dtype=np.int32)), pa.array(text, pa.binary())],
        ["key", "doc_id", "start", "alone", "high", "text"])


def _string_key(string: bytes) -> int:
    return int.from_bytes(blake2b(string, digest_size=8).digest(), "little", signed=True)


def meeting_stretches(docs: DataFrame, length: int = LENGTH, meeting: int = MEETING) -> DataFrame:
    """(key, doc_id, start, alone, high, text) of stretches that may repeat a string of another with the same key.

    Rows without a text are ranges, up to ``high``, already known to repeat. No
    more than ``meeting`` stretches of an anchor share a key; beyond that,
    only equal strings do.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.iloc[low:low + 500]
                parts = [stretches(np.frombuffer(_bytes(text), np.uint8), length) for text in some["text"]]
                anchor, start, strings, alone = (np.concatenate(x) for x in zip(*parts))
                yield pd.DataFrame({"key": anchor.view(np.int64), "doc_id": np.repeat(some["doc_id"], [len(p[0]) for p in parts]),
                                    "start": start, "strings": strings, "alone": alone})

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, common = None, None  # rows of the last anchor, which may go on; an anchor with too many rows
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            key = rows["key"].to_numpy()
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.append(first, len(key)))
            size = np.repeat(sizes, sizes)
            many = size > meeting
            if common is not None:
                many |= key == common
            common = key[-1] if many[-1] else None
            done = len(key) if many[-1] else first[-1]
            keep = (rows["alone"].to_numpy() | many | (size > 1))[:done]
            yield rows[:done].assign(many=many[:done])[keep]
            held = rows[done:]
        if held is not None:
            yield held.assign(many=False)[held["alone"] | (len(held) > 1)]

    row = "key long, doc_id long, start int, strings int, alone boolean"
    found = (texts.mapInPandas(cut, row).repartition("key").sortWithinPartitions("key").mapInPandas(again, row + ", many boolean")
             .groupBy(F.col("doc_id").alias("owner"))
             .agg(F.collect_list(F.struct("key", "start", "strings", "alone", "many")).alias("stretches")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}  # texts of stretches and single strings with their places

        def earlier(texts: list[bytes], doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
            return np.array([seen.setdefault(text, place) < place
                             for text, place in zip(texts, zip(doc_id.tolist(), start.tolist()))], dtype=bool)

        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                some = batch.slice(low, 200)
                chosen = some["stretches"].flatten()
                doc = np.repeat(np.arange(some.num_rows), some["stretches"].value_lengths().to_numpy())
                data = [restored(text) for text in some["text"].to_pylist()]
                key, start, strings, alone, many = (chosen.field(name).to_numpy(zero_copy_only=False)
                                                    for name in ("key", "start", "strings", "alone", "many"))
                end = start + strings + length - 1
                doc_id = some["doc_id"].to_numpy()[doc]
                cuts = [data[d][i:j] for d, i, j in zip(doc.tolist(), start.tolist(), end.tolist())]
                known = earlier(cuts, doc_id, start)
                new = np.flatnonzero(~known & ~many)
                yield _stretch_rows(key[new], doc_id[new], start[new], alone[new], np.zeros(len(new)), [cuts[i] for i in new])
                done = [doc_id[known], start[known], end[known]]
                spread = np.flatnonzero(~known & many)
                if len(spread):
                    single = [cuts[i][k:k + length] for i in spread for k in range(strings[i])]
                    owner = np.repeat(doc_id[spread], strings[spread])
                    at = np.concatenate([np.arange(start[i], start[i] + strings[i]) for i in spread])
                    known = earlier(single, owner, at)
                    new = np.flatnonzero(~known)
                    yield _stretch_rows([_string_key(single[i]) for i in new], owner[new], at[new], np.zeros(len(new), bool),
                                        np.zeros(len(new)), [single[i] for i in new])
                    done = [np.concatenate(x) for x in zip(done, (owner[known], at[known], at[known] + length))]
                if len(seen) > _SEEN:
                    seen.clear()
                done = _joined(*done)
                yield _stretch_rows(done[0], done[0], done[1], np.zeros(len(done[0]), bool), done[2], [None] * len(done[0]))

    return (compressed(texts).join(found, F.col("doc_id") == F.col("owner")).select("doc_id", "text", "stretches")
            .mapInArrow(fetch, "key long, doc_id long, start int, alone boolean, high int, text binary"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, meeting: int = MEETING) -> DataFrame:
    """(doc_id, low, high): byte ranges covered by strings of ``length`` bytes that start earlier in the corpus.

    The corpus is in the order of doc_id; ranges may overlap. Documents
    without an id are left aside, and rows that repeat an id must repeat its text.
    """
    return (meeting_stretches(docs, length, meeting).repartition("key").sortWithinPartitions("key", "doc_id", "start")
            .mapInPandas(_repeats(length), "doc_id long, low long, high long"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, meeting: int = MEETING) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the bytes left) and ``removed`` (byte ranges taken out) for every row of ``docs``."""
    spans = materialize(repeated_spans(docs, length, meeting), "repeats")
    spans = spans.groupBy(F.col("doc_id").alias("owner")).agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("spans"))

    def take_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in batch.itertuples(index=False):
                data, merged, kept, at = restored(text), [], [], 0
                for span in found if found is not None else ():
                    if merged and span["low"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span["high"])
                    else:
                        merged.append([span["low"], span["high"]])
                for low, high in merged:
                    kept.append(data[at:low])
                    at = high
                kept.append(data[at:])
                rows.append((doc_id, len(data), b"".join(kept), [{"low": a, "high": b} for a, b in merged]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "kept", "removed"]).astype({"doc_id": "Int64"})

    texts = compressed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return (texts.join(spans, F.col("doc_id") == F.col("owner"), "left")
            .select("doc_id", "text", "spans")
            .mapInPandas(take_out, "doc_id long, n_bytes long, kept binary, removed array<struct<low:long,high:long>>"))
