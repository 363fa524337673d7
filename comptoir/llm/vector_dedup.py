"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it holds the vectors whose cosine with it exceeds a
threshold. The directions are a product code: after a random rotation the
dimensions are cut into blocks, and every combination of one codeword for each
block is a direction. A vector's filters are thus listed by adding up block
scores and dropping what can't reach the threshold, without trying each
direction. Similar vectors share many filters; those that share one are
measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.components import components
from comptoir.session import materialize

BLOCKS, CODEWORDS = 2, 16
#: Independent codes. With 10 of them, 99.7 % of the pairs at a cosine of 0.93 share a filter, in 64 dimensions.
CODES = 10
#: Least cosine with a filter's direction, in standard deviations of a random vector's.
CAP = 3.1
#: Members of one filter that are measured at once; larger filters are cut up and the parts meet in pairs.
PART = 2_000


class ProductCode:
    """The filter directions for vectors of one length."""

    def __init__(self, length: int, seed: int = 0) -> None:
        draw = np.random.default_rng([seed, length])
        self._rotation = np.linalg.qr(draw.normal(size=(length, length)))[0]
        self._cuts = np.array_split(np.arange(length), min(BLOCKS, length))
        self._words = [draw.normal(size=(CODEWORDS, len(cut))) for cut in self._cuts]
        self._words = [w / np.linalg.norm(w, axis=1, keepdims=True) for w in self._words]
        # Each direction has one unit codeword per block, so its length is the root of the number of blocks.
        self._least = CAP * np.sqrt(len(self._cuts) / length)

    def filters(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of every cap that a unit vector lies in, and of its nearest direction in any case."""
        turned = units @ self._rotation
        scores = [turned[:, cut] @ words.T for cut, words in zip(self._cuts, self._words)]
        best = [s.max(axis=1) for s in scores]
        least = np.minimum(self._least, sum(best) - 1e-9)
        row, code, total = np.arange(len(units)), np.zeros(len(units), dtype=np.int64), np.zeros(len(units))
        for k, score in enumerate(scores):
            within = total[:, None] + score[row] + sum(best[k + 1:], np.zeros(len(units)))[row, None] >= least[row, None]
            at, word = np.nonzero(within)
            total = total[at] + score[row[at], word]
            row, code = row[at], code[at] * CODEWORDS + word
        return row, code


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: np.ndarray) -> np.ndarray:
    found = vectors.astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _codes(length: int) -> list[ProductCode]:
    return [ProductCode(length, seed) for seed in range(CODES)]


def _in_filters(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Some vectors of one length, then (row, filter) of all filters that they lie in, in order."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            slice_ = batch.iloc[start:start + 500]
            for length, some in slice_.groupby(slice_["embedding"].str.len()):
                vectors = np.stack(some["embedding"].to_numpy())
                units = _units(vectors)
                placed = [code.filters(units) for code in _codes(length)]
                row = np.concatenate([row for row, _ in placed])
                found = np.concatenate([found + number * CODEWORDS**BLOCKS for number, (_, found) in enumerate(placed)])
                order = np.lexsort([found, row])
                yield some, vectors, row[order], found[order]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of vectors in each filter, for some of them at a time."""
    for some, vectors, row, found in _in_filters(batches):
        cells = pd.DataFrame({"label": some["label"].to_numpy()[row], "length": vectors.shape[1], "filter": found})
        yield cells.groupby(["label", "length", "filter"]).size().reset_index(name="members")


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each vector and filter; the vector and all its filters are packed, since this is most of what is shuffled."""
    for some, vectors, row, found in _in_filters(batches):
        own = [part.astype("<i4").tobytes() for part in np.split(found, np.searchsorted(row, np.arange(1, len(some))))]
        yield pd.DataFrame({"label": some["label"], "vec_id": some["vec_id"], "copies": some["copies"], "length": vectors.shape[1],
                            "vector": [v.tobytes() for v in vectors], "filters": own}).iloc[row].assign(filter=found)


def _smallest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``count`` numbers that each one reaches along the links from ``a`` to ``b``."""
    least = np.arange(count)
    while len(a):
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, np.maximum(least[a], least[b]), low)
        while (least[least] < least).any():
            least = least[least]
        apart = least[a] != least[b]
        a, b = a[apart], b[apart]
    return least


def _linked(group: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """(vec_id, linked, least) of the members of one filter, or of two parts of one.

    A pair counts only in the smallest filter that both of its vectors lie in.
    ``least`` is the smallest id reached along these pairs, so that no link is lost.
    """
    vectors = np.frombuffer(b"".join(group["vector"]), f"<f{len(group['vector'].iat[0]) // group['length'].iat[0]}")
    units, ids, part = _units(vectors.reshape(len(group), -1)), group["vec_id"].to_numpy(), group["own"].to_numpy()
    near = units @ units.T >= least_cosine
    np.fill_diagonal(near, False)
    if group["low"].iat[0] != group["high"].iat[0]:
        near &= part[:, None] != part[None, :]
    if near.any():
        earlier = [own[own < group["filter"].iat[0]] for own in (np.frombuffer(f, "<i4") for f in group["filters"])]
        value, which = np.unique(np.concatenate(earlier), return_inverse=True)
        held = np.zeros((len(ids), len(value)), dtype=np.float32)
        held[np.repeat(np.arange(len(ids)), [len(e) for e in earlier]), which] = 1
        near &= held @ held.T == 0
    order = np.argsort(ids)
    least = np.empty_like(ids)
    least[order] = ids[order][_smallest_linked(len(ids), *np.nonzero(np.triu(near[np.ix_(order, order)])))]
    return pd.DataFrame({"vec_id": ids, "linked": near @ group["copies"].to_numpy(), "least": least})[near.any(axis=1)]


def _joined(found: pd.DataFrame) -> pd.DataFrame:
    """One row for each vec_id of several filters, with the smallest id reached along the links of all."""
    ids, at = np.unique(found[["vec_id", "least"]].to_numpy(), return_inverse=True)
    own, least = at.reshape(-1, 2).T
    return (found.assign(least=ids[_smallest_linked(len(ids), own, least)[own]])
            .groupby("vec_id", as_index=False).agg({"linked": "sum", "least": "first"}))


def _measure(least_cosine: float):
    """Goes through rows sorted by filter and measures each filter's members once all are there."""
    keys = ["label", "length", "filter", "low", "high"]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            number = (held[keys] != held[keys].shift()).any(axis=1).cumsum()
            last = number == number.iat[-1]
            yield from settle(held[~last], number[~last])
            held = held[last]
        if held is not None:
            yield from settle(held, pd.Series(0, index=held.index))

    def settle(rows: pd.DataFrame, number: pd.Series) -> Iterator[pd.DataFrame]:
        several = number.duplicated(keep=False)
        found = [_linked(group, least_cosine) for _, group in rows[several].groupby(number[several])]
        found = [f for f in found if len(f)]
        if found:
            yield _joined(pd.concat(found))
    return measure


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every (vec_id, embedding, label) row.

    Vectors of the same label are linked when their cosine, in double
    precision, is at least ``least_cosine``. Vectors without a label or a
    direction link with nothing. Equal vectors are measured once and count as
    often as they occur. Filters find nearly all pairs, not provably all;
    nothing below the threshold is linked.
    """
    numbers = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast(numbers).alias("embedding"),
                          F.col("label").cast("string").alias("label"))
    usable = _usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = materialize(rows.where(usable).groupBy("label", "embedding")
                           .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    cell = ["label", "length", "filter"]
    placed = distinct.mapInPandas(_place, "label string, vec_id long, copies long, length int, vector binary, filters binary, filter int")
    large = (distinct.mapInPandas(_count, "label string, length int, filter int, members long")
             .groupBy(*cell).agg(F.ceil(F.sum("members") / PART).alias("parts")).where("parts > 1"))
    own = F.pmod(F.xxhash64("vec_id"), F.coalesce("parts", F.lit(1)))
    met = (placed.join(large, cell, "left").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
           .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("parts", "other"))
    keys = [*cell, "low", "high"]
    found = materialize(met.repartition(*keys).sortWithinPartitions(*keys)
                        .mapInPandas(_measure(least_cosine), "vec_id long, linked long, least long"), "near-vectors")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "vec_id")
    measured = (distinct.join(found.groupBy("vec_id").agg(F.sum("linked").alias("linked")), "vec_id", "left")
                .join(groups, "vec_id", "left")
                .select(F.col("label").alias("own_label"), F.col("embedding").alias("own_embedding"),
                        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("linked"),
                        F.coalesce("component", "vec_id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (rows.join(measured, usable & (F.col("label") == F.col("own_label")) & (F.col("embedding") == F.col("own_embedding")), "left")
            .select("vec_id", F.coalesce("linked", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))
