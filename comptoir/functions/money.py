"""Money expressions: price tier, margins and order amounts.

Amounts are exact decimals. A percentage is scaled by the decimal literal
0.01 (not divided by 100.0, which would turn the amount into a double), and
each amount is rounded once, half away from zero, when it is stored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.sources.schemas import MONEY, PERCENT

HIGH_TIER, MID_TIER, LOW_TIER = "haut de gamme", "milieu de gamme", "entrée de gamme"
TIERS = (HIGH_TIER, MID_TIER, LOW_TIER)


def one_percent() -> Column:
    """The decimal literal 0.01."""
    return F.lit(Decimal("0.01"))


def zero_money() -> Column:
    """The money literal 0.00."""
    return F.lit(Decimal("0.00"))


def price_tier(price: Column, low=Decimal("50"), high=Decimal("200")) -> Column:
    """``haut de gamme`` from ``high`` up, ``entrée de gamme`` up to ``low``, else ``milieu de gamme``."""
    return (F.when(price >= F.lit(high), HIGH_TIER)
            .when(price <= F.lit(low), LOW_TIER)
            .otherwise(MID_TIER))


def margin_rate(price: Column, cost: Column) -> Column:
    """``100 * (price - cost) / price`` to two decimals; 0.00 when price is not positive.

    NULL cost gives NULL only for a positive price. A value outside
    decimal(5,2) raises under ANSI mode instead of silently becoming NULL.
    """
    rate = F.round((price - cost) * 100 / price, 2)
    return F.when(price > 0, rate).otherwise(zero_money()).cast(PERCENT)


def unit_margin(price: Column, cost: Column) -> Column:
    """``price - cost``; negative for items sold at a loss, NULL without a cost."""
    return (price - cost).cast(MONEY)


def gross_amount(qty: Column, price: Column, discount_pct: Column) -> Column:
    """Unrounded ``qty * price * (1 - discount_pct / 100)`` as an exact decimal."""
    return qty.cast("decimal(10,0)") * price * (F.lit(Decimal("1")) - discount_pct * one_percent())


def order_amounts(qty: Column, price: Column, discount_pct: Column, cost: Column,
                  null_policy: str = "per_operand") -> tuple[Column, Column]:
    """Net amount and margin of one order line, each rounded once to cents.

    ``per_operand`` takes each NULL operand as 0 (the incremental load's rule).
    ``whole`` zeroes the amount when any of quantity, price or discount is NULL
    and zeroes the cost term when quantity or cost is NULL (the first load's rule).
    The margin subtracts ``qty * cost`` from the unrounded amount.
    """
    if null_policy == "per_operand":
        q, p, d, c = (F.coalesce(qty, F.lit(0)), F.coalesce(price, zero_money()),
                      F.coalesce(discount_pct, zero_money()), F.coalesce(cost, zero_money()))
        amount = gross_amount(q, p, d)
        cost_term = q.cast("decimal(10,0)") * c
    elif null_policy == "whole":
        amount = F.coalesce(gross_amount(qty, price, discount_pct), F.lit(Decimal("0")))
        cost_term = F.coalesce(qty.cast("decimal(10,0)") * cost, F.lit(Decimal("0")))
    else:
        raise ValueError(f"unknown null_policy {null_policy!r}")
    net = F.round(amount, 2).cast(MONEY)
    margin = F.round(amount - cost_term, 2).cast(MONEY)
    return net, margin
