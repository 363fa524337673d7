"""Phrases whose words stand together more often than chance has it.

A phrase is known by the ids of its words, one 64-bit hash each. Tasks count
phrases in a HAT-trie: hash tables that burst into one for each first word
once they are large, and leave as sorted runs when memory is full. Spark then
merges the runs. A phrase can only be frequent if its parts are, so words are
counted first, then pairs of frequent words, then longer phrases of frequent
pairs. The frequent parts are looked up in a bitmap of fixed size; where it
errs, a phrase is counted in vain, but none is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.bitmaps import BITS, bitmap, is_set
from comptoir.llm.shingles import mix
from comptoir.llm.words import lower_ascii
from comptoir.session import materialize

LONGEST = 5  # words in a phrase
_STOPS = ".,;:!?\n\v\f\r"
#: ASCII letters in lower case and every end of a piece as a full stop.
_PLAIN = bytes(ord(".") if chr(b) in _STOPS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_ID = 8  # bytes of a word id
_SEED = 42  # of Spark's xxhash64
_STOP = np.uint64(xxhash.xxh64_intdigest(b".", _SEED))  # stands between pieces
HELD = 1_000_000  # phrases a task counts in memory, about 200 MB


class PhraseTrie:
    """Counts phrases, given as the ids of their words in a row, below one node of the trie.

    A node is a hash table until it holds more than ``burst`` phrases; then
    each first word gets a node of its own for what follows it.
    """

    def __init__(self, burst: int = 20_000, depth: int = 2) -> None:
        self._burst, self._depth = burst, depth  # levels that may still burst
        self._counts: Counter[bytes] = Counter()
        self._nodes: dict[bytes, PhraseTrie] | None = None

    def add(self, phrases: list[bytes]) -> int:
        """Count phrases; returns how many of them are new."""
        if self._nodes is None:
            before = len(self._counts)
            self._counts.update(phrases)
            added = len(self._counts) - before
            if self._depth and len(self._counts) > self._burst:
                self._split()
            return added
        following: dict[bytes, list[bytes]] = {}
        for phrase in phrases:
            following.setdefault(phrase[:_ID], []).append(phrase[_ID:])
        return sum(self._node(word).add(rest) for word, rest in following.items())

    def _node(self, word: bytes) -> PhraseTrie:
        if word not in self._nodes:
            self._nodes[word] = PhraseTrie(self._burst, self._depth - 1)
        return self._nodes[word]

    def _split(self) -> None:
        counts, self._counts, self._nodes = self._counts, Counter(), {}
        for phrase, count in counts.items():
            self._node(phrase[:_ID])._counts[phrase[_ID:]] = count

    def spill(self) -> Iterator[tuple[bytes, int]]:
        """Take out every phrase with its count, subtree by subtree and sorted."""
        if self._nodes is None:
            yield from sorted(self._counts.items())
            self._counts = Counter()
            return
        for word in sorted(self._nodes):
            for rest, count in self._nodes.pop(word).spill():
                yield word + rest, count
        self._nodes = None


def _places(language: np.uint64, ids: np.ndarray) -> np.ndarray:
    """Bits of the sieve for phrases of one length, given as rows of word ids."""
    total = np.full(len(ids), language, dtype=np.uint64)
    for column in ids.T:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total % np.uint64(BITS)


def _language_key(language: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(language.encode()))


def sieve(phrases: DataFrame) -> np.ndarray:
    """Bitmap of the (lang, phrase) rows; it has the same size for any number of them."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for (language, _), some in rows.groupby(["lang", rows["phrase"].str.len()])["phrase"]:
                ids = np.frombuffer(b"".join(some), ">u8").reshape(len(some), -1).astype(np.uint64)
                yield pa.RecordBatch.from_pydict({"bit": _places(_language_key(language), ids).astype(np.int64)})

    return bitmap(phrases.select("lang", "phrase").mapInArrow(place, "bit long"))


def _phrases(text: bytes, language: np.uint64, known: np.ndarray, base: int, widths: range) -> Iterator[list[bytes]]:
    """Phrases of a text, one list for each width, of which every part of ``base`` words is known."""
    words = text.translate(_PLAIN).replace(b".", b" . ").split()
    ids = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(_SEED)), np.uint64, len(words))
    if len(ids) < base:
        return
    part = np.lib.stride_tricks.sliding_window_view(ids, base)
    good = is_set(known, _places(language, part)) & (part != _STOP).all(axis=1)
    for width in widths:
        parts = width - base + 1
        if len(good) >= parts:
            at = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(good, parts).all(axis=1))
            rows = np.stack([ids[at + k] for k in range(width)], axis=1).astype(">u8")
            yield rows.view(f"V{_ID * width}").ravel().tolist()


def count_phrases(texts: DataFrame, known: np.ndarray, base: int, widths: range, in_memory: int) -> DataFrame:
    """(lang, phrase, times) for the phrases of (lang, text) rows whose parts of ``base`` words are in the bitmap ``known``."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        counted = 0

        def runs() -> Iterator[pa.RecordBatch]:
            for language, trie in tries.items():
                run = trie.spill()
                while some := list(islice(run, 10_000)):
                    phrases, times = zip(*some)
                    yield pa.RecordBatch.from_pydict({"lang": [language] * len(some), "phrase": phrases, "times": times})

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                by_language: dict[str, list[bytes]] = {}
                for language, text in zip(*(batch[name].slice(start, 500).to_pylist() for name in ("lang", "text"))):
                    by_language.setdefault(language, []).append(text)
                for language, some in by_language.items():
                    trie = tries.setdefault(language, PhraseTrie())
                    for phrases in _phrases(b".".join(some), _language_key(language), shared.value, base, widths):
                        counted += trie.add(phrases)
                        if counted > in_memory:
                            yield from runs()
                            tries, counted = {language: (trie := PhraseTrie())}, 0
        yield from runs()

    return (texts.mapInArrow(count, "lang string, phrase binary, times long")
            .groupBy("lang", "phrase").agg(F.sum("times").alias("times")))


def _part(first: Column | int, words: Column | int) -> Column:
    """``words`` words of a phrase from word ``first`` on, counted from 0."""
    return F.col("phrase").substr(F.lit(first) * _ID + 1, F.lit(words) * _ID)


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = LONGEST, in_memory: int = HELD) -> DataFrame:
    """Phrases of 2 to ``longest`` words of ``docs`` (text, lang), and how much their parts belong together.

    Texts are lower-cased in ASCII and end a phrase at . , ; : ! ? and line
    ends; other words stand between spaces and tabs. Each language counts for
    itself, a null one as ``und``; null and empty texts hold nothing, and
    repeated rows count each time. A phrase must occur ``least`` times and not
    always within the same longer one. ``in_memory`` bounds the phrases that a task
    counts in memory.

    Returns lang, phrase, a (its occurrences), l and r (those of its two parts,
    cut where they belong together least), n (words of the language) and
    score, which is 1000 * a * n / (l * r) rounded down. Counts are exact but
    for words that share a 64-bit hash.
    """
    language = F.coalesce("lang", F.lit("und"))
    texts = docs.select(language.alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    word = F.explode(F.split(lower_ascii(F.col("text")), r"[.,;:!?\x0A-\x0D\x20\x09]+"))
    words = docs.select(language.alias("lang"), word.alias("word")).where("word <> ''")
    words = materialize(words.groupBy("lang", "word").agg(F.count("*").alias("times")), "words")
    total = words.groupBy("lang").agg(F.sum("times").alias("n"))
    words = words.where(F.col("times") >= least).withColumn(
        "phrase", F.unhex(F.lpad(F.hex(F.xxhash64("word")), 2 * _ID, "0")))
    frequent = lambda counted, name: materialize(counted.where(F.col("times") >= least), name)
    pairs = frequent(count_phrases(texts, sieve(words), 1, range(2, 3), in_memory), "pairs")
    longer = frequent(count_phrases(texts, sieve(pairs), 2, range(3, longest + 1), in_memory), "phrases")
    counted = pairs.unionByName(longer)

    # A phrase within a longer one is also within that one's part with one more word, which is as frequent or more.
    size = (F.octet_length("phrase") / _ID).cast("int")
    within = longer.select("lang", "times", F.explode(F.array(_part(0, size - 1), _part(1, size - 1))).alias("phrase"))
    within = within.groupBy("lang", "phrase").agg(F.max("times").alias("within"))
    kept = (counted.join(within, ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (F.col("within") < F.col("times"))).select("lang", "phrase", F.col("times").alias("a")))

    parts = counted.unionByName(words.select("lang", "phrase", "times"))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("*", _part(0, F.col("k")).alias("left"), _part(F.col("k"), size - F.col("k")).alias("right"))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
            .join(total, "lang"))
    exact = lambda value: value.cast("decimal(18,0)")  # products of two fit into 38 digits
    score = F.call_function("div", exact(1000 * F.col("a")) * exact(F.col("n")), exact(F.col("l")) * exact(F.col("r")))
    scored = cuts.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spelled = scored.select("*", F.posexplode(F.transform(F.sequence(F.lit(0), size - 1), lambda k: _part(k, 1))).alias("at", "id"))
    spelled = spelled.join(words.select("lang", F.col("phrase").alias("id"), "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", F.col("phrase").alias("ids")).agg(
        F.first("a").alias("a"), F.first("cut").alias("cut"), F.first("n").alias("n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    return spelled.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language by score, then occurrences, then spelling, with their rank from 1."""
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))  # a language may hold most phrases: each part finds its own best first
    first = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
