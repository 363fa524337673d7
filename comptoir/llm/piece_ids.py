"""Token ids of whole texts, with each distinct piece of text encoded once.

A piece starts at a space behind any character that isn't white space. The
tokenizers used here have no token that reaches over such a place, so the ids
of the pieces put together are those of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: For each piece the first of its ids and their number, then the ids of all.
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]

_CUT = re.compile(r"(?<=\S)(?= )")
_NUL = "\0"
#: White space before a space, where a text may not be cut, or a NUL, which marks the cuts.
_ODD = _NUL + "|[\\t-\\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000] "


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in a row and the number of pieces of each; an empty text is one empty piece."""
    odd = pc.match_substring_regex(texts, _ODD)
    plain = pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(odd)), " ", _NUL + " "), _NUL)
    counts = np.empty(len(texts), dtype=np.int64)
    is_odd = odd.to_numpy(zero_copy_only=False)
    counts[~is_odd] = plain.value_lengths().to_numpy()
    if not is_odd.any():
        return plain.flatten(), counts
    cut = [_CUT.split(text) for text in texts.filter(odd).to_pylist()]
    counts[is_odd] = list(map(len, cut))
    behind = np.argsort(np.repeat(is_odd, counts), kind="stable")  # the pieces of plain texts stand before those of odd ones
    places = np.empty(len(behind), dtype=np.int64)
    places[behind] = np.arange(len(behind))
    both = pa.concat_arrays([plain.flatten(), pa.array(list(chain.from_iterable(cut)), texts.type)])
    return both.take(pa.array(places)), counts


def spans(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts take up about ``size`` bytes together, or hold one longer text."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return zip(cuts, cuts[1:])


def _joined(ids: list, counts: list) -> Encoded:
    lengths = np.array(counts, dtype=np.int64)
    return np.cumsum(lengths) - lengths, lengths, np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum())


def byte_bpe(vocabulary: str, special: bool = True) -> Callable[[list[str]], Encoded]:
    """Encodes pieces with a byte-level BPE tokenizer, given as the text of its file.

    With ``special``, strings of special tokens in a text get their own ids,
    as the library has it by default; without it they are ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = not special
    size = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)  # one character stands for each byte
    for token, number in tokenizer.get_vocab().items():
        size[number] = len(token)

    def encode(new: list[str]) -> Encoded:
        """Words are encoded in one long text, which is faster, and cut apart by their bytes."""
        is_word = np.fromiter((w[:1] == " " and w.isprintable() and w.rfind(" ") == 0 for w in new), bool, len(new))
        words = list(compress(new, is_word))
        rest = [one.ids for one in tokenizer.encode_batch_fast(list(compress(new, ~is_word)), add_special_tokens=False)]
        texts = ["".join(words[low:low + 2000]) for low in range(0, len(words), 2000)]
        found = [np.array(one.ids, dtype=np.uint32) for one in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        sizes = pc.binary_length(pa.array(words, pa.large_string())).to_numpy()
        ends = np.searchsorted(np.cumsum(size[ids]), np.cumsum(sizes)) + 1
        starts, lengths, others = _joined(rest, list(map(len, rest)))
        first, count = np.empty(len(new), np.int64), np.empty(len(new), np.int64)
        first[is_word], count[is_word] = np.concatenate([[0], ends])[:-1], np.diff(ends, prepend=0)
        first[~is_word], count[~is_word] = starts + len(ids), lengths
        return first, count, np.concatenate([ids, others])

    return encode


def sentence_pieces(model: bytes) -> Callable[[list[str]], Encoded]:
    """Encodes pieces that start with a space with a sentencepiece model, which adds that space itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    space = [processor.piece_to_id("\u2581")]  # an empty text doesn't get the space

    def encode(new: list[str]) -> Encoded:
        ids = processor.encode([piece[1:] for piece in new], num_threads=1) if new else []
        ids = [one or space if piece else one for piece, one in zip(new, ids)]
        return _joined(ids, list(map(len, ids)))

    return encode


class _Numbers(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __init__(self, known=()) -> None:
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes texts with one or more encoders of pieces and keeps what it has encoded, within ``held`` bytes or so."""

    def __init__(self, *encoders: Callable[[list[str]], Encoded], held: int = 128 << 20) -> None:
        self._encoders, self._held = encoders, held
        self._numbers, self._bytes = _Numbers(), 0
        self._first = [np.zeros(0, np.int64) for _ in encoders]
        self._count = [np.zeros(0, np.int64) for _ in encoders]
        self._ids = [np.zeros(0, np.uint32) for _ in encoders]

    def encode(self, texts: list[str] | pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each encoder the ids of all texts in a row and the number of ids of each text."""
        flat, cuts = cut_texts(texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string()))
        distinct = flat.dictionary_encode()
        numbers = np.fromiter(map(self._numbers.__getitem__, distinct.dictionary.to_pylist()), np.int64, len(distinct.dictionary))
        found = numbers[distinct.indices.to_numpy()]
        if self._numbers.new:
            self._add(self._numbers.new)
            self._numbers.new = []
        last = np.cumsum(cuts)
        result = []
        for first, count, ids in zip(self._first, self._count, self._ids):
            lengths = count[found]
            ends = np.cumsum(lengths)
            places = np.repeat(first[found] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
            result.append((ids[places], np.diff(ends[last - 1], prepend=0)))
        if self._bytes > self._held:
            self._forget()
        return result

    def _add(self, new: list[str]) -> None:
        self._bytes += 200 * len(new) + sum(map(len, new))  # a piece, its number and its ids
        for k, encode in enumerate(self._encoders):
            first, count, ids = encode(new)
            self._first[k] = np.concatenate([self._first[k], first + len(self._ids[k])])
            self._count[k] = np.concatenate([self._count[k], count])
            self._ids[k] = np.concatenate([self._ids[k], ids])

    def _forget(self) -> None:
        """Keep the earlier half of the pieces, since common words turn up early, or none if long ones fill it."""
        kept = list(islice(self._numbers, len(self._numbers) // 2))
        self._bytes = 200 * len(kept) + sum(map(len, kept))
        if 3 * self._bytes > 2 * self._held:
            kept, self._bytes = [], 0
        self._numbers = _Numbers(zip(kept, range(len(kept))))
        for k in range(len(self._encoders)):
            first, count = self._first[k][:len(kept)].copy(), self._count[k][:len(kept)].copy()
            self._first[k], self._count[k] = first, count
            self._ids[k] = self._ids[k][:(first + count).max(initial=0)].copy()
