"""Order status codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status codes of the landing log and their keys in the status dimension.
CONFIRMED, CANCELLED, PENDING = "Confirmée", "Annulée", "En attente"
STATUS_KEYS = {CONFIRMED: 1, CANCELLED: 2, PENDING: 3}

# Status dimension rows as the first warehouse load seeds them: key, code, label.
STATUS_ROWS = [
    (1, "Confirmée", "Commande confirmée"),
    (2, "Annulée", "Commande annulée"),
    (3, "En attente", "Commande en attente"),
]
# The same statuses as a refresh adds them where they are missing.
REFRESH_STATUS_ROWS = [
    (1, "CONFIRMEE", "Confirmée"),
    (2, "ANNULEE", "Annulée"),
    (3, "EN_ATTENTE", "En attente"),
]


def status_key(status: Column) -> Column:
    """1, 2 or 3 for the exact known codes, otherwise NULL (variants included)."""
    expr = None
    for code, key in STATUS_KEYS.items():
        expr = F.when(status == code, F.lit(key)) if expr is None else expr.when(status == code, F.lit(key))
    return expr.cast("int")


def column_defaults(df, defaults: dict):
    """Add columns that are absent from ``df`` with their default value.

    Only omitted columns are filled: an explicit NULL in a present column
    stays NULL, as with SQL column defaults on insert.
    """
    missing = {name: F.lit(value) for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


# Defaults of the landing log and catalogue columns when a feed omits them.
ORDER_DEFAULTS = {"status": CONFIRMED, "discount_pct": 0}
PRODUCT_DEFAULTS = {"is_active": True}
