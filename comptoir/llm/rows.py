"""Keep the columns of a table apart from those that an operation adds or needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(table: DataFrame) -> DataFrame:
    """``table`` with each row in one column ``doc``, so that no name can clash."""
    return table.select(F.struct(*[table[c] for c in table.columns]).alias("doc"))


def unpacked(rows: DataFrame, *added: str) -> DataFrame:
    """The columns in ``doc``, then the ``added`` ones, which replace columns of the same name."""
    kept = [name for name in rows.schema["doc"].dataType.names if name not in added]
    return rows.select(*[F.col("doc")[name].alias(name) for name in kept], *added)
