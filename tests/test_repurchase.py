import datetime as dt

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from comptoir.operators.repurchase import purchase_habits
from comptoir.plans.repurchase import predict_repurchase
from comptoir.plans.star import build_star


def test_habits_look_back_only(spark):
    day = dt.date(2025, 6, 1)
    rows = [(1, dt.date(2025, 5, 31)), (1, dt.date(2024, 1, 1)), (1, day), (2, dt.date(2025, 5, 1)), (2, dt.date(2025, 9, 1)),
            (3, dt.date(2025, 7, 1)), (None, dt.date(2025, 1, 1)), (4, None)]
    purchases = spark.createDataFrame(rows, "customer_key long, order_date date")
    found = {r["customer_key"]: r for r in purchase_habits(purchases, [F.lit(day)]).collect()}
    assert set(found) == {1, 2}  # 3 buys later only
    assert [found[c]["bought_again"] for c in (1, 2)] == [1.0, 0.0]  # three months end before September
    counts = [round(float(np.expm1(found[1][c]))) for c in ("orders", "orders_year", "orders_quarter", "days_since_last")]
    assert counts == [2, 1, 1, 1]
    assert purchase_habits(purchases.limit(0), [F.lit(day)]).isEmpty()


def test_prediction_against_what_customers_did(spark, sf01, tmp_path):
    saved = str(tmp_path / "model")
    scores = {r["customer_key"]: r["probability"] for r in predict_repurchase(spark, sf01, model_dir=saved).collect()}
    facts = build_star(spark, sf01).fact_orders.where("status_key = 1 and customer_key is not null and date_key is not null")
    dated = facts.select("customer_key", "date_key").collect()
    assert set(scores) == {r["customer_key"] for r in dated if r["date_key"] < 20251001}
    later = {r["customer_key"] for r in dated if 20251001 <= r["date_key"] < 20260101}
    p = np.array(list(scores.values()))
    bought = np.array([key in later for key in scores])
    pairs = np.sign(p[bought][:, None] - p[~bought][None, :])
    assert ((pairs + 1) / 2).mean() >= 0.8
    assert ((p - bought) ** 2).mean() < bought.mean() * (1 - bought.mean())
    assert p.min() >= 0 and p.max() <= 1
    assert len(PipelineModel.load(saved).stages) == 2
