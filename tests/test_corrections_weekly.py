import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from comptoir.functions.email import is_well_formed_email

WEEK = dt.datetime(2025, 12, 25, tzinfo=dt.timezone.utc)


def test_a_very_long_address_is_not_well_formed(spark):
    # Addresses made up for the test.
    rows = [("a." * 10_000 + "a@example.org",), ("a@example.org",), (None,)]
    found = spark.createDataFrame(rows, "email string").select(is_well_formed_email(F.col("email"))).collect()
    assert [r[0] for r in found] == [False, True, None]
