"""Near-duplicate documents: an exact join of word-shingle sets by Jaccard similarity.

1. Small parts. Each set is cut by hash into so many subsets of a few shingles
   that two sets above the threshold must share one of them whole. Documents
   that share a subset (or their whole set) are drawn together into clusters.
   A subset of several shingles is rare, so a passage that many documents hold
   does not draw them together.
2. Inverted lists. Within a cluster every pair is measured exactly. Shingles
   of few documents are counted along their lists, those of many documents by
   a matrix product, whichever is cheaper. Large clusters are cut into blocks
   that meet pairwise in tasks of bounded size.
3. The links found make up the components.

Copies are folded first and unfolded last. Within one task a subset that
repeats becomes a link at once, so that even a subset of a third of all
documents sends only a few rows for each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.bitmaps import BITS, bitmap, is_set
from comptoir.llm.components import components
from comptoir.llm.rows import packed, unpacked
from comptoir.llm.shingles import mix, shingle_set
from comptoir.llm.small_texts import compressed, restored
from comptoir.session import materialize

WIDTH = 5
SIMILARITY = (80, 100)
#: Shingles in one block of a large cluster.
BLOCK = 1_000_000


@lru_cache(maxsize=8)
def _size_classes(similar: tuple[int, int], up_to: int) -> np.ndarray:
    """Smallest size of each class: similar sets are in the same class or in adjoining ones."""
    starts = [1]
    while starts[-1] <= up_to:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * similar[1] // similar[0])))
    return np.array(starts)


def subset_keys(shingles: np.ndarray, similar: tuple[int, int]) -> np.ndarray:
    """Keys of the subsets of one set; two sets as similar as ``similar`` have one in common.

    At most d shingles are in one set only, and each spoils one of the parts
    that both sets are cut into by hash; so with more than d parts some are
    equal. Parts of few shingles are left out while enough others remain.
    """
    p, q = similar
    size = len(shingles)
    starts = _size_classes(similar, 2 << max(10, size.bit_length()))
    own = int(np.searchsorted(starts, size, side="right")) - 1
    keys = []
    for group in (own, own + 1):  # with sets of its own class and the one below, then with the one above
        largest = int(starts[group + 1]) - 1
        parts = (q - p) * 2 * largest // (q + p) + 1 + largest // 20
        spoilt = (q - p) * (size + min(largest, size * q // p)) // (q + p)
        part = (shingles % np.uint64(parts)).astype(np.int64)
        held = np.bincount(part, minlength=parts)
        least = next((n for n in (3, 2, 1) if parts - spoilt > np.count_nonzero(held < n)), 0)
        order = np.argsort(part, kind="stable")
        used = np.flatnonzero(held)
        content = np.zeros(parts, dtype=np.uint64)
        content[used] = np.add.reduceat(mix(shingles[order]), np.concatenate([[0], np.cumsum(held[used])[:-1]]))
        chosen = np.flatnonzero(held >= least).astype(np.uint64)
        keys.append(mix(mix(content[chosen.astype(np.int64)] + chosen) + np.uint64(group)))
    return np.concatenate(keys)


#: Kinds of entries between the steps: a subset of a document, a finished link, a document, one without an id.
_SUBSET, _LINK, _DOCUMENT, _NAMELESS = range(4)
#: Entries travel in packs: one row holds those of some documents whose keys begin with the same bits.
_PACK = "bucket long, kind int, keys binary, docs binary, others binary"
_BUCKET_SHIFT = np.uint64(52)


def _planes(values: np.ndarray) -> bytes:
    """The bytes of 64-bit values, all lowest ones first: those of small numbers are mostly zeros and take little room."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: list[bytes]) -> np.ndarray:
    together = np.concatenate([np.frombuffer(p, np.uint8).reshape(8, -1) for p in planes], axis=1)
    return np.ascontiguousarray(together.T).view(np.uint64)[:, 0]


def _packs(key, kind: int, doc_id, other=None) -> pa.RecordBatch:
    key, doc_id = np.asarray(key, dtype=np.uint64), np.asarray(doc_id, dtype=np.int64)
    bucket = key >> _BUCKET_SHIFT
    order = np.lexsort((doc_id, bucket))
    key, doc_id, bucket = key[order], doc_id[order], bucket[order]
    if kind == _SUBSET:  # the bucket and 48 bits tell subsets apart well enough, as what they draw together is measured
        key = key & np.uint64((1 << 48) - 1)
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])[:len(bucket)])
    step = np.diff(doc_id, prepend=0)
    step[starts] = doc_id[starts]
    cuts = list(zip(starts, np.append(starts[1:], len(bucket))))
    others = [None] * len(cuts)
    if other is not None:
        other = np.asarray(other, dtype=np.int64)[order]
        others = [_planes(other[i:j]) for i, j in cuts]
    return pa.RecordBatch.from_pydict({
        "bucket": bucket[starts].astype(np.int64), "kind": np.full(len(cuts), kind, dtype=np.int32),
        "keys": pa.array([_planes(key[i:j]) for i, j in cuts], pa.binary()),
        "docs": pa.array([_planes(step[i:j]) for i, j in cuts], pa.binary()), "others": pa.array(others, pa.binary())})


def _describe(width: int, similar: tuple[int, int], originals: Broadcast[np.ndarray] | None = None):
    """Packs with an entry for each document, keyed by its whole set, with the set's size, and one for each subset.

    With a bitmap of ``originals``, only these send subsets: a copy meets its
    original by the whole set. A subset seen before among the same documents
    becomes a finished link at once.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                sends = is_set(originals.value, np.mod(some["doc_id"].fill_null(0).to_numpy(), BITS)) if originals else repeat(True)
                named, nameless, seen, keys, owners = [], [], set(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for doc_id, text, sent in zip(some["doc_id"].to_pylist(), some["text"].to_pylist(), sends):
                    shingles = shingle_set(text, width)
                    if doc_id is None:
                        nameless.append(len(shingles))
                        continue
                    whole = int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True))[0]) if len(shingles) else \
                        int(mix(np.array([doc_id]).astype(np.uint64))[0])  # empty texts are like no other
                    named.append((whole, doc_id, len(shingles)))
                    if len(shingles) and sent and whole not in seen:
                        seen.add(whole)
                        keys.append(subset_keys(shingles, similar))
                        owners.append(np.full(len(keys[-1]), doc_id))
                if nameless:
                    yield _packs(mix(np.arange(len(nameless), dtype=np.uint64)), _NAMELESS, [0] * len(nameless), nameless)
                if named:
                    whole, ids, sizes = zip(*named)
                    yield _packs(whole, _DOCUMENT, ids, sizes)
                owner = np.concatenate(owners)
                key, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
                yield _packs(key, _SUBSET, owner[first])
                links = np.column_stack([owner, owner[first][which]])
                links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
                yield _packs(mix(links[:, 0].astype(np.uint64)), _LINK, links[:, 0], links[:, 1])
    return describe


def _meet_packs(packs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Links each document in the packs of whole buckets to the smallest one with the same key."""
    kinds = packs["kind"].to_numpy()
    for kind in np.unique(kinds):
        some = packs.filter(pa.array(kinds == kind))
        keys = some["keys"].to_pylist()
        counts = np.array([len(k) // 8 for k in keys])
        key = _values(keys) | np.repeat(some["bucket"].to_numpy().astype(np.uint64) << _BUCKET_SHIFT, counts)
        steps = np.cumsum(_values(some["docs"].to_pylist()).view(np.int64))
        doc_id = steps - np.repeat(np.concatenate([[0], steps[np.cumsum(counts)[:-1] - 1]]), counts)  # each pack begins anew
        size = np.zeros(len(key), dtype=np.int64)
        if kind == _LINK:
            first = _values(some["others"].to_pylist()).view(np.int64)
        else:
            order = np.lexsort((doc_id, key))
            key, doc_id = key[order], doc_id[order]
            starts = np.concatenate([[True], key[1:] != key[:-1]])
            first = doc_id[starts][np.cumsum(starts) - 1]
            if kind != _SUBSET:
                size = _values(some["others"].to_pylist()).view(np.int64)[order]
        out = pd.DataFrame({"kind": np.int32(max(kind, _LINK)), "doc_id": doc_id, "first_id": first, "size": size})
        if kind <= _LINK:
            out = out[first != doc_id].drop_duplicates()
        yield pa.RecordBatch.from_pandas(out.astype({"kind": "int32"}), preserve_index=False)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, doc_id, first_id, size) from packs sorted by bucket; subsets that are nobody else's are left out."""
    held, last = [], None  # the packs of the last bucket so far
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch["bucket"].to_numpy()
        whole = int(np.searchsorted(bucket, bucket[-1]))
        if held and (whole or bucket[0] != last):
            yield from _meet_packs(pa.Table.from_batches([*held, batch.slice(0, whole)]))
            held = []
        elif whole:
            yield from _meet_packs(pa.Table.from_batches([batch.slice(0, whole)]))
        held.append(batch.slice(whole))
        last = bucket[-1]
    if held:
        yield from _meet_packs(pa.Table.from_batches(held))


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``counts`` of them, in one array."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def similar_pairs(sets: list[np.ndarray], similar: tuple[int, int]) -> Iterator[tuple[int, np.ndarray]]:
    """(i, the j before i whose sets are as similar as asked) for every set."""
    p, q = similar
    sizes = np.array([len(s) for s in sets])
    n = len(sets)
    owner = np.repeat(np.arange(n), sizes)
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > max(16, n // 16)  # counting along such lists costs more than a matrix product
    column = np.cumsum(common) - 1
    wide = common[value]
    matrix = np.zeros((n, int(common.sum())), dtype=np.float32)
    matrix[owner[wide], column[value[wide]]] = 1
    narrow = ~wide & (count[value] > 1)
    value, owner = value[narrow], owner[narrow]
    order = np.argsort(value, kind="stable")
    lists, begin = owner[order], np.concatenate([[0], np.cumsum(np.bincount(value, minlength=len(count)))])
    bounds = np.searchsorted(owner, np.arange(n + 1))
    for top in range(0, n, 256):
        shared = matrix[top:top + 256] @ matrix[:top + 256].T
        for i in range(top, min(n, top + 256)):
            values = value[bounds[i]:bounds[i + 1]]
            along = lists[_gather(begin[values], begin[values + 1] - begin[values])]
            both = shared[i - top, :i].astype(np.int64) + np.bincount(along, minlength=n)[:i]
            yield i, np.flatnonzero(q * both >= p * (sizes[i] + sizes[:i] - both))


def _link_blocks(width: int, similar: tuple[int, int]):
    """Measures the sets of one block, or of two, and links each to the smallest id that it is joined with."""
    def link(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        group = np.arange(len(ids))
        sets = [shingle_set(restored(text.as_py()), width) for text in block["text"]]
        for i, others in similar_pairs(sets, similar):
            if len(others):
                group[np.isin(group, np.unique(group[others]))] = i
        least = pd.Series(ids).groupby(group).transform("min").to_numpy()
        joined = least != ids
        return pa.table({"a": pa.array(ids[joined], pa.int64()), "b": pa.array(least[joined], pa.int64())})
    return link


def near_duplicates(docs: DataFrame, width: int = WIDTH, similar: tuple[int, int] = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``similar`` (a fraction); component_id is
    the smallest id reachable by links. Null and empty texts link with nothing.
    Rows that repeat an id share its component; a row without an id has none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Subsets of copies would all meet those of the original, so that a group of copies made rows with each of its subsets.
    firsts = texts.groupBy(F.xxhash64("text")).agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    originals = docs.sparkSession.sparkContext.broadcast(bitmap(firsts.select(F.pmod("doc_id", F.lit(BITS)).alias("bit"))))
    met = materialize(texts.mapInArrow(_describe(width, similar, originals), _PACK)
                      .repartition("bucket").sortWithinPartitions("bucket")
                      .mapInArrow(_meet, "kind int, doc_id long, first_id long, size long"), "shingle-subsets")
    described = met.where(F.col("kind") >= _DOCUMENT)
    drawn = met.where((F.col("kind") == _LINK) | (F.col("doc_id") != F.col("first_id")))
    clusters = components(drawn.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))

    # One document of each set goes on, if its cluster holds another set.
    firsts = described.where((F.col("kind") == _DOCUMENT) & (F.col("doc_id") == F.col("first_id")))
    members = materialize(firsts.select(F.col("doc_id").alias("node"), "size").distinct().join(clusters, "node"), "clusters")
    blocks = (members.groupBy("component").agg(F.count("*").alias("sets"), F.ceil(F.sum("size") / BLOCK).alias("blocks"))
              .where("sets > 1"))
    members = members.join(blocks, "component").select("node", "component", "blocks")

    # Most documents are like no other; their texts needn't be shuffled for the join.
    clustered = docs.sparkSession.sparkContext.broadcast(bitmap(members.select(F.pmod("node", F.lit(BITS)).alias("bit"))))
    some = compressed(texts.where("doc_id is not null"), lambda ids: is_set(clustered.value, np.mod(ids, BITS)))
    sets = (some.join(members, F.col("doc_id") == F.col("node"))
            .select("doc_id", "component", "blocks", "text"))  # a compressed text is smaller than its set
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    pairs = (sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .groupBy("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    links = materialize(pairs.applyInArrow(_link_blocks(width, similar), "a long, b long"), "similar")
    found = components(links).withColumnRenamed("node", "found_id")
    nameless = F.col("kind") == _NAMELESS
    return (described.join(found, F.col("first_id") == F.col("found_id"), "left")
            .select(F.when(~nameless, F.col("doc_id")).alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.when(~nameless, F.coalesce("component", "first_id")).alias("component_id")))


def keep_first(docs: DataFrame, width: int = WIDTH, similar: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id. Rows without an id stay."""
    later = (near_duplicates(docs, width, similar).where("doc_id <> component_id")
             .select(F.col("doc_id").alias("later_id")).distinct())
    return unpacked(packed(docs).join(later, F.col("doc.doc_id") == F.col("later_id"), "left_anti"))
