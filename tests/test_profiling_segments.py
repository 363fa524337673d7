import pytest

from comptoir.plans import profiling


def test_approx_quartiles_within_rank_error(spark, sf01):
    from tests.oracle import duckdb_rows
    from comptoir.plans.profiling_sql import _LONG
    from comptoir.plans.star_sql import with_star
    _, rows = duckdb_rows(sf01, with_star(_LONG + "\nSELECT feature, value FROM feature_values"))
    values = {}
    for f, v in rows:
        values.setdefault(f, []).append(v)
    for r in profiling.describe_features_approx(spark, sf01).collect():
        vs = sorted(values[r["feature"]])
        n = len(vs)
        assert r["count"] == n
        assert r["mean"] == pytest.approx(sum(vs) / n, rel=1e-9)
        for p, q in [(0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])]:
            assert q in vs
            lo = sum(1 for v in vs if v < q)
            hi = sum(1 for v in vs if v <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
