import glob

import numpy as np
import pytest
from comptoir.plans import segmentation


def test_k_sweep_and_best_k(spark, sf001):
    sweep = segmentation.k_sweep(spark, sf001, n_init=2).collect()
    assert [r["k"] for r in sweep] == list(range(2, 9))
    assert all(r["inertia"] >= 0 and -1 <= r["silhouette"] <= 1 for r in sweep)
    best = segmentation.best_k(spark, sf001, n_init=2).first()
    assert best["silhouette"] == pytest.approx(max(r["silhouette"] for r in sweep))
