"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near ones end up far apart."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words of a text or its UTF-8 bytes, with A-Z in lower case.

    Words stand between ASCII white space. A text of fewer words is one
    shingle; a text without words, or a null, has none.
    """
    data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "replace")
    words = data.translate(_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(hashes))
    if width == 0:
        return hashes
    total = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - width + 1 + k])
    return np.unique(total)
