"""Document quality: boosted trees over statistics of the whole text.

The trees are fitted on a bounded, repeatable sample of labelled documents
and then score every document where it lies, without a shuffle. Only the text
is looked at: labels, language, source and ids never enter a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from comptoir.llm import boosted_trees

#: Most labelled documents that the trees are fitted on; the sample is drawn by a hash of the id.
TRAINING_ROWS = 20_000

_KIND = np.full(256, 5)  # of a byte: 0 lower case, 1 upper case, 2 digit, 3 blank, 4 line end, 5 sign, 6 beyond ASCII
_KIND[ord("a"):ord("z") + 1] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[[9, 11, 12, 13, 32]] = 3
_KIND[10] = 4
_KIND[128:] = 6


def _repeated(items: list) -> tuple[float, float]:
    """Share of items that repeat an earlier one, and share of the most common one."""
    counts = Counter(items)
    n = max(1, len(items))
    return 1 - len(counts) / n, max(counts.values(), default=0) / n


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe one whole text; a null counts as empty."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=7) / max(1, len(raw))
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    same_as_next = sum(a == b for a, b in zip(words, words[1:]))
    return [
        float(np.log1p(len(words))), float(np.log1p(len(lines))), *kinds,
        float(lengths.mean()) if len(words) else 0.0, float(lengths.std()) if len(words) else 0.0,
        float((lengths == 1).sum()) / n, float((lengths > 12).sum()) / n,
        *_repeated(words), *_repeated(lines), same_as_next / n,
        sum(w[-1] in ".,;:" for w in words) / n, sum(w[0].isupper() for w in words) / n,
        sum(w.isupper() for w in words) / n, sum(not w[-1].isalnum() for w in words) / n,
    ]


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=float).reshape(len(texts), -1)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality",
        rows: int = TRAINING_ROWS) -> boosted_trees.Trees:
    """Fit the trees on at most ``rows`` labelled documents.

    ``labels`` holds doc_id and a 0/1 column; rows with a null in either are
    left out, as are labels without a document. The labelled ids with the
    smallest hashes are taken, so that a rerun fits the same trees. A document
    that occurs several times counts once for each of its labels.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("double").alias("target"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "target").limit(rows)
              .groupBy("labelled_id", "target").agg(F.count("*").alias("times")))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"labelled_id": batch["labelled_id"], "target": batch["target"], "times": batch["times"],
                                "statistics": list(_statistics(batch["text"]))})

    # At most ``rows`` ids are broadcast, and at most that many short rows come back.
    found = (docs.select("doc_id", "text")
             .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
             .select("labelled_id", "target", "times", "text")
             .mapInPandas(described, "labelled_id long, target double, times long, statistics array<double>")
             .groupBy("labelled_id", "target", "times").agg(F.min("statistics").alias("statistics"))
             .toPandas().sort_values(["labelled_id", "target"], kind="stable"))
    if found.empty:
        return boosted_trees.train(np.zeros((0, 1)), np.zeros(0))
    found = found.loc[found.index.repeat(found["times"])]
    return boosted_trees.train(np.stack(found["statistics"].to_numpy()), found["target"].to_numpy())


def quality_score(text: Column, trees: boosted_trees.Trees) -> Column:
    """Probability between 0 and 1 that a text is good; null and empty texts get a score as well."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.score(_statistics(texts)), dtype=float)

    return F.pandas_udf(score, DoubleType())(text)
