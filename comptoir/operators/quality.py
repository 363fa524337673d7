"""Row contracts and whole-table audits.

A contract lists fields with a type, whether they are required, and value
rules. Auditing turns the contract into one column expression per field and
evaluates them all in a single projection: no shuffle, no Python, every
row checked. Each row keeps the names of its failing fields (at most one
entry per field), and summaries count a row once however many fields fail.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.functions.email import is_well_formed_email


@dataclass(frozen=True)
class Field:
    """One contract field.

    kind: ``int``, ``float``, ``str``, ``date`` or ``email``. ``gt``/``ge``
    are lower bounds (strict / inclusive), ``le`` an inclusive upper bound,
    ``min_length`` a minimum untrimmed length.
    """

    name: str
    kind: str
    required: bool = True
    gt: float | None = None
    ge: float | None = None
    le: float | None = None
    min_length: int | None = None


@dataclass(frozen=True)
class Contract:
    """A named list of fields; columns not listed are ignored."""

    name: str
    key: str
    fields: list[Field] = field(default_factory=list)


DIM_CUSTOMER_CONTRACT = Contract("dim_customer", "customer_key", [
    Field("customer_id", "int", gt=0),
    Field("email", "email", required=False),
    Field("signup_date", "date"),
    Field("city", "str"),
])

DIM_PRODUCT_CONTRACT = Contract("dim_product", "product_key", [
    Field("product_id", "int", gt=0),
    Field("price", "float", gt=0),
    Field("unit_cost", "float", ge=0),
])

FACT_ORDERS_CONTRACT = Contract("fact_orders", "order_id", [
    Field("customer_key", "int", gt=0),
    Field("product_key", "int", gt=0),
    Field("quantity", "int", gt=0),
    Field("unit_price", "float", ge=0),
    Field("net_amount", "float", ge=0),
])

RFM_SEGMENTS_CONTRACT = Contract("rfm_segments", "customer_key", [
    Field("customer_key", "int", gt=0),
    Field("name", "str", min_length=1),
    Field("segment", "int", ge=0, le=3),
    Field("segment_name", "str"),
    Field("recency", "int", ge=0),
    Field("frequency", "int", ge=0),
    Field("monetary", "float", ge=0),
])


def _type_ok(c: Column, dtype: T.DataType, kind: str) -> Column:
    """Lax type coercion: whole numbers pass as int, numeric text as numbers, text rejects numbers."""
    numeric = isinstance(dtype, T.NumericType)
    if kind == "int":
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return F.lit(True)
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            return ~F.isnan(c) & (F.abs(c) != float("inf")) & (c == F.floor(c))
        if isinstance(dtype, T.DecimalType):
            return c == F.floor(c)
        if isinstance(dtype, T.StringType):
            return F.trim(c).rlike(r"^[+-]?[0-9]+$")
        if isinstance(dtype, T.BooleanType):
            return F.lit(True)
        return F.lit(False)
    if kind == "float":
        if numeric or isinstance(dtype, T.BooleanType):
            return F.lit(True)
        if isinstance(dtype, T.StringType):
            return F.try_cast(F.trim(c), "double").isNotNull()
        return F.lit(False)
    if kind in ("str", "email"):
        return F.lit(isinstance(dtype, T.StringType))
    if kind == "date":
        if isinstance(dtype, T.DateType):
            return F.lit(True)
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return c == F.date_trunc("day", c)
        if isinstance(dtype, T.StringType):
            return F.try_to_date(c, "yyyy-MM-dd").isNotNull()
        return F.lit(False)
    raise ValueError(f"unknown field kind {kind!r}")


def field_ok(df: DataFrame, f: Field) -> Column:
    """True when the field passes: present, not NULL (if required), right type, within bounds.

    The checks run in this order so a NULL or NaN never slips through a
    comparison that would be NULL or true.
    """
    if f.name not in df.columns:
        return F.lit(not f.required)
    dtype = df.schema[f.name].dataType
    c = F.col(f.name)
    if f.kind == "email":
        value_ok = is_well_formed_email(c)
    else:
        value_ok = _type_ok(c, dtype, f.kind)
        if any(b is not None for b in (f.gt, f.ge, f.le)):
            x = c.cast("double") if not isinstance(dtype, T.StringType) else F.try_cast(F.trim(c), "double")
            bound_ok = ~F.isnan(x)
            if f.gt is not None:
                bound_ok = bound_ok & (x > F.lit(float(f.gt)))
            if f.ge is not None:
                bound_ok = bound_ok & (x >= F.lit(float(f.ge)))
            if f.le is not None:
                bound_ok = bound_ok & (x <= F.lit(float(f.le)))
            value_ok = value_ok & bound_ok
        if f.min_length is not None:
            value_ok = value_ok & (F.char_length(c.cast("string")) >= f.min_length)
    return F.when(c.isNull(), F.lit(not f.required)).otherwise(F.coalesce(value_ok, F.lit(False)))


def failed_fields(df: DataFrame, contract: Contract) -> Column:
    """Sorted array of the contract fields that fail on the row."""
    names = sorted(f.name for f in contract.fields)
    by_name = {f.name: f for f in contract.fields}
    return F.filter(F.array(*[F.when(~field_ok(df, by_name[n]), F.lit(n)) for n in names]),
                    lambda x: x.isNotNull())


def audit(df: DataFrame, contract: Contract) -> DataFrame:
    """Every row of ``df`` with a ``failed`` array column (empty when the row passes)."""
    return df.withColumn("failed", failed_fields(df, contract))


def failures(df: DataFrame, contract: Contract, keys: list[str] | None = None) -> DataFrame:
    """Failing rows only: their key columns and the failed fields."""
    keys = keys or [contract.key]
    return audit(df, contract).filter(F.size("failed") > 0).select(*keys, "failed")


def summary(df: DataFrame, contract: Contract, table_name: str | None = None) -> DataFrame:
    """One row: table_name, valid, invalid, total (a row counts once however many fields fail)."""
    audited = audit(df, contract)
    return audited.agg(
        F.count_if(F.size("failed") == 0).cast("long").alias("valid"),
        F.count_if(F.size("failed") > 0).cast("long").alias("invalid"),
        F.count(F.lit(1)).cast("long").alias("total"),
    ).select(F.lit(table_name or contract.name).alias("table_name"), "valid", "invalid", "total")


def first_failures(df: DataFrame, contract: Contract, n: int = 5, order_by: str | None = None,
                   keys: list[str] | None = None) -> DataFrame:
    """The ``n`` failing rows with the smallest key, numbered ``pos`` 1..n (distributed top-n)."""
    from pyspark.sql import Window
    order_by = order_by or contract.key
    top = failures(df, contract, keys).orderBy(order_by).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(order_by)).cast("int"))
