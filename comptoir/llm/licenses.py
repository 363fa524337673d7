"""Find licences in texts by a positional index of rare words.

The index holds, for every licence template, where each of its words stands.
For a text the rarest template words in it (by document frequency over the
whole corpus) propose where a template would start; starts that several words
agree on are checked word by word, and a template's key phrase must stand in
its place. Names of licences are short templates that must stand whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of licences, which count wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of licence texts and notices: label, words, and the phrase among them that must be there.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file", "apache license"),
    ("gpl", "it under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "without fee"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
]
#: Share of a notice's words that must stand in their places.
COVERAGE = 0.8
#: Rarest words of a template that propose starts.
PROPOSERS = 3

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    key: tuple[int, int]  # where the key phrase starts and ends
    least: float          # share of words that must match
    name: bool

    @staticmethod
    def of(label: str, text: str, key: str | None = None) -> Template:
        words, phrase = text.encode().split(), (key or text).encode().split()
        start = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        return Template(label, tuple(words), (start, start + len(phrase)), COVERAGE if key else 1.0, key is None)


TEMPLATES = [Template.of(label, name) for name, label in NAMES.items()] + [Template.of(*notice) for notice in NOTICES]
VOCABULARY = frozenset(word for template in TEMPLATES for word in template.words)


def document_frequencies(docs: DataFrame) -> dict[str, int]:
    """In how many documents each template word occurs; the vocabulary bounds the result."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                found.update(VOCABULARY.intersection(split_words(text)))
        words = [word.decode() for word in found]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "documents"])

    counted = docs.select("text").mapInArrow(count, "word string, documents long").groupBy("word").agg(F.sum("documents").alias("n"))
    return {row["word"]: row["n"] for row in counted.collect()}


def find_template(words: list[bytes], places: dict[bytes, list[int]], template: Template,
                  frequency: dict[bytes, int]) -> list[tuple[int, float]]:
    """(start, share of words in place) wherever ``template`` stands in ``words``."""
    size = len(template.words)
    wanted = [(frequency.get(w, 0), at, w) for at, w in enumerate(template.words) if w in places]
    if len(wanted) < template.least * size:
        return []
    # If enough words match, one of any (1 + words that may be missing) does; the rarest give the fewest starts.
    rarest = sorted(wanted)[:max(PROPOSERS, size - int(np.ceil(template.least * size)) + 1)] if not template.name else sorted(wanted)[:1]
    starts = {place - at for _, at, w in rarest for place in places[w]}
    found = []
    for start in sorted(starts):
        first, last = template.key
        if start + first < 0 or tuple(words[start + first:start + last]) != template.words[first:last]:
            continue
        share = sum(0 <= start + k < len(words) and words[start + k] == w for k, w in enumerate(template.words)) / size
        if share >= template.least:
            found.append((start, share))
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found``: (label, start, length, share, name) of every licence place in a text.

    Starts count words from 0. Null and empty texts have no words and no
    places; every row gets its own result, repeated ids included.
    """
    frequency = {word.encode(): n for word, n in document_frequencies(docs).items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch["text"].to_pylist():
                words, places = split_words(text), defaultdict(list)
                for k, word in enumerate(words):
                    if word in VOCABULARY:
                        places[word].append(k)
                counts.append(len(words))
                found.append([{"label": t.label, "start": start, "length": len(t.words), "share": share, "name": t.name}
                              for t in TEMPLATES for start, share in find_template(words, places, t, frequency)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(found, places_type)],
                                             ["doc_id", "n_words", "found"])

    place = {"label": pa.string(), "start": pa.int64(), "length": pa.int32(), "share": pa.float64(), "name": pa.bool_()}
    places_type = pa.list_(pa.struct(list(place.items())))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_words long, found array<struct<label:string,start:long,length:int,share:double,name:boolean>>")
