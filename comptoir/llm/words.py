"""Column expressions for words and for values that an array function reads again and again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What stands between words in lower-cased text: ASCII other than letters and digits.
BETWEEN_LOWER_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A character of a word in text as written, and any other.
IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """Lower-cased words of a text in order; none for a null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_LOWER_WORDS), "")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once.

    A column named inside an array function may be put in place of its name
    by the optimizer and then be computed again for every element.
    """
    return F.transform(F.array(value), use)[0]
