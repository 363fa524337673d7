"""Sets of hashed keys as bitmaps of one fixed size, small enough to send to every task.

A bitmap may hold keys that aren't in the set, more of them the fuller it is,
but never lacks one that is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB


def bitmap(places: DataFrame) -> np.ndarray:
    """Bitmap of the places, from 0 to BITS - 1, in the column ``bit``."""
    bit = F.col("bit") + 1  # the bitmap functions count from 1
    parts = places.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
    whole = np.zeros(BITS // 8, dtype=np.uint8)
    for part, some in parts.toLocalIterator():
        whole[(part - 1) * len(some):part * len(some)] = np.frombuffer(some, np.uint8)
    return whole


def is_set(whole: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each of the places is set."""
    places = places.astype(np.int64)
    return (whole[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
