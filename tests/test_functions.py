"""Boundary cases of the column expressions, on rows built here."""

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comptoir.functions import customers, dates, money
from comptoir.functions.email import is_well_formed_email
from comptoir.functions.orders import status_key


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_price_tier_edges(spark):
    got = _one(spark, money.price_tier(F.col("p")), "p decimal(10,2)",
               [(Decimal("50.00"),), (Decimal("50.01"),), (Decimal("199.99"),), (Decimal("200.00"),)])
    assert got == ["entrée de gamme", "milieu de gamme", "milieu de gamme", "haut de gamme"]


def test_margin_rate_nulls_zero_price_and_rounding(spark):
    rows = [(Decimal("10.00"), None), (Decimal("0.00"), None), (Decimal("29.99"), Decimal("8.50")),
            (Decimal("0.00"), Decimal("2.50"))]
    got = _one(spark, money.margin_rate(F.col("p"), F.col("c")), "p decimal(10,2), c decimal(10,2)", rows)
    assert got == [None, Decimal("0.00"), Decimal("71.66"), Decimal("0.00")]


def test_margin_rate_overflow_is_an_error(spark):
    with pytest.raises(Exception):
        _one(spark, money.margin_rate(F.col("p"), F.col("c")), "p decimal(10,2), c decimal(10,2)",
             [(Decimal("1.00"), Decimal("20.00"))])


def test_amounts_under_both_null_policies(spark):
    schema = "q int, p decimal(10,2), d decimal(5,2), c decimal(10,2)"
    rows = [(2, Decimal("10.00"), None, Decimal("4.00")), (1, Decimal("0.05"), Decimal("50.00"), Decimal("0.05")),
            (3, Decimal("29.99"), Decimal("10.00"), Decimal("8.50")), (None, Decimal("1999.99"), Decimal("0"), None)]
    df = spark.createDataFrame(rows, schema)
    for policy, expected in [
        ("per_operand", [(Decimal("20.00"), Decimal("12.00")), (Decimal("0.03"), Decimal("-0.03")),
                         (Decimal("80.97"), Decimal("55.47")), (Decimal("0.00"), Decimal("0.00"))]),
        ("whole", [(Decimal("0.00"), Decimal("-8.00")), (Decimal("0.03"), Decimal("-0.03")),
                   (Decimal("80.97"), Decimal("55.47")), (Decimal("0.00"), Decimal("0.00"))]),
    ]:
        net, margin = money.order_amounts(F.col("q"), F.col("p"), F.col("d"), F.col("c"), policy)
        assert [tuple(r) for r in df.select(net, margin).collect()] == expected


def test_tenure_months_and_segments(spark):
    as_of = F.lit(dt.date(2024, 3, 1))
    rows = [(dt.date(2023, 1, 15),), (dt.date(2023, 3, 22),), (dt.date(2024, 5, 10),), (None,),
            (dt.date(2023, 1, 31),)]
    total = _one(spark, customers.tenure_months(F.col("s"), as_of), "s date", rows)
    component = _one(spark, customers.tenure_months(F.col("s"), as_of, "component"), "s date", rows)
    assert total == [13, 11, -3, None, 13]
    assert component == [1, 11, -3, None, 1]
    feb = _one(spark, dates.whole_months(F.col("s"), F.lit(dt.date(2023, 2, 28))), "s date",
               [(dt.date(2023, 1, 31),)])
    assert feb == [0]
    seg = _one(spark, customers.tenure_segment(F.col("m")), "m int", [(2,), (3,), (12,), (13,), (None,), (-13,)])
    assert seg == ["Nouveau", "Régulier", "Régulier", "Fidèle", "Régulier", "Nouveau"]


def test_region_email_flag_and_status(spark):
    assert _one(spark, customers.sales_region(F.col("c")), "c string",
                [("Paris",), ("paris",), (" Paris",), (None,)]) == \
        ["île-de-france", "autre_regions", "autre_regions", "autre_regions"]
    assert _one(spark, customers.has_email(F.col("e")), "e string", [("",), (None,), ("x",)]) == [True, False, True]
    decomposed = unicodedata.normalize("NFD", "Confirmée")
    assert _one(spark, status_key(F.col("s")), "s string",
                [("Confirmée",), ("Annulée",), ("En attente",), ("confirmée",), ("Confirmée ",), (decomposed,),
                 (None,)]) == [1, 2, 3, None, None, None, None]


def test_calendar_fields(spark):
    rows = [(dt.date(2023, 1, 1),), (dt.date(2024, 12, 30),), (dt.date(2024, 2, 29),)]
    schema = "d date"
    d = F.col("d")
    assert _one(spark, dates.date_key(d), schema, rows) == [20230101, 20241230, 20240229]
    assert _one(spark, dates.iso_weekday(d), schema, rows) == [7, 1, 4]
    assert _one(spark, dates.iso_week(d), schema, rows) == [52, 1, 9]
    assert _one(spark, dates.is_weekend(d), schema, rows) == [True, False, False]
    assert _one(spark, dates.day_name(d, "fr"), schema, rows) == ["dimanche", "lundi", "jeudi"]
    assert _one(spark, dates.month_name(d), schema, rows) == ["Jan", "Dec", "Feb"]


def test_email_rule(spark):
    # Addresses made up for the test.
    rows = [(None,), ("a@shop.com",), ("",), ("a@b",), ("a..b@shop.com",), ("élodie.martin@shop.fr",),
            (" a@shop.com",), ("a@shop.com\n",), ("a@sh-op.co",), ("a@-shop.com",), ("a@shop.c0m",),
            ("a@@shop.com",), ("A.B+tag@Shop.COM",), ("x" * 250 + "@a.fr",)]
    got = _one(spark, is_well_formed_email(F.col("e")), "e string", rows)
    assert got == [None, True, False, False, False, True, False, False, True, False, False, False, True, False]


def test_csv_export_round_trip_keeps_quotes_spaces_and_accents(spark, tmp_path):
    from comptoir.sources.io import export_csv
    # Names made up for the test, with the awkward characters a register holds.
    rows = [(1, ' Élodie "Lou" Martin ', "👑 Champions"), (2, "a,b", "⚠️ À risque"), (3, "", None),
            (4, "line\\back", "📈 Fidèles")]
    df = spark.createDataFrame(rows, "customer_key long, name string, segment_name string")
    path = str(tmp_path / "export.csv")
    export_csv(df.orderBy("customer_key"), path)
    back = (spark.read.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema("customer_key long, name string, segment_name string").csv(path))
    got = sorted(tuple(r) for r in back.collect())
    assert [g[0] for g in got] == [1, 2, 3, 4]
    assert got[0][1] == ' Élodie "Lou" Martin ' and got[1][1] == "a,b" and got[3][1] == "line\\back"
    assert got[0][2] == "👑 Champions" and got[2][2] is None
