"""Calendar expressions: date keys, ISO weekday and week, names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short month names and full day names in French, for locale="fr".
FRENCH_MONTHS = ["janv.", "févr.", "mars", "avr.", "mai", "juin",
                 "juil.", "août", "sept.", "oct.", "nov.", "déc."]
FRENCH_DAYS = ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"]


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an integer; NULL for a NULL date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.make_date((key / 10000).cast("int"), ((key / 100).cast("int") % 100), key % 100)


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.weekday(d) >= 5


def iso_week(d: Column) -> Column:
    """ISO 8601 week number (1 to 53)."""
    return F.weekofyear(d).cast("int")


def month_name(d: Column, locale: str = "en") -> Column:
    """Short month name: ``Jan`` in English, ``janv.`` in French."""
    if locale == "fr":
        return F.get(F.array(*[F.lit(m) for m in FRENCH_MONTHS]), F.month(d) - 1)
    return F.date_format(d, "MMM")


def day_name(d: Column, locale: str = "en") -> Column:
    """Full day name: ``Monday`` in English, ``lundi`` in French."""
    if locale == "fr":
        return F.get(F.array(*[F.lit(x) for x in FRENCH_DAYS]), F.weekday(d))
    return F.date_format(d, "EEEE")


def whole_months(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end``.

    ``12 * year difference + month difference``, less one when the end's day
    of month is before the start's. Negative when ``start`` is after ``end``;
    NULL when either is NULL.
    """
    return (12 * (F.year(end) - F.year(start)) + (F.month(end) - F.month(start))
            - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)).cast("int")


def as_date(value) -> dt.date:
    """Accept a ``date`` or ISO text for the ``as_of`` style parameters."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
