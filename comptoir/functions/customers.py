"""Customer attributes: tenure, tenure segment, e-mail flag and sales region."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.dates import whole_months

NEW, LOYAL, REGULAR = "Nouveau", "Fidèle", "Régulier"
PARIS_REGION, OTHER_REGIONS = "île-de-france", "autre_regions"


def tenure_months(signup: Column, as_of: Column, mode: str = "total") -> Column:
    """Months since sign-up.

    ``total`` counts every whole month. ``component`` keeps only the months
    part of the elapsed years and months (truncating toward zero), so it never
    exceeds 11 (the months field of an elapsed years-and-months interval).
    """
    months = whole_months(signup, as_of)
    if mode == "total":
        return months
    if mode == "component":
        return (months % 12).cast("int")
    raise ValueError(f"unknown tenure mode {mode!r}")


def tenure_segment(months: Column, new_below: int = 3, loyal_above: int = 12) -> Column:
    """``Nouveau`` under 3 months, ``Fidèle`` over 12, otherwise (NULL too) ``Régulier``."""
    return (F.when(months < new_below, NEW)
            .when(months > loyal_above, LOYAL)
            .otherwise(REGULAR))


def has_email(email: Column) -> Column:
    """An address is present when not NULL, even if empty or malformed."""
    return email.isNotNull()


def sales_region(city: Column, mapping: dict[str, str] | None = None,
                 default: str = OTHER_REGIONS) -> Column:
    """Region by exact city text (case, spaces and Unicode form matter)."""
    mapping = mapping or {"Paris": PARIS_REGION}
    expr = None
    for name, region in mapping.items():
        expr = (F.when(city == name, region) if expr is None
                else expr.when(city == name, region))
    return expr.otherwise(default)
