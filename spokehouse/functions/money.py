"""Exact money arithmetic on decimal columns.

A line's price is the order line's own ``list_price``; ``discount`` is a rate. Amounts are
exact decimals; rounding is half up to cents, either per line or after summing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENTS = T.DecimalType(20, 2)
RATE_ONE = T.DecimalType(3, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross(price: Column | str = "list_price", quantity: Column | str = "quantity") -> Column:
    """price x quantity, exact."""
    return _col(price) * _col(quantity)


def net(price: Column | str = "list_price", quantity: Column | str = "quantity",
        discount: Column | str = "discount") -> Column:
    """Unrounded net: price x quantity x (1 - discount); NULL when the discount is NULL."""
    return gross(price, quantity) * (F.lit(1).cast(RATE_ONE) - _col(discount))


def round_cents(amount: Column, dtype: T.DecimalType = CENTS) -> Column:
    """Round half up to 0.01 and cast to a cents type."""
    return F.round(amount, 2).cast(dtype)


def sum_cents(amount: Column, zero_if_empty: bool = True) -> Column:
    """Sum unrounded amounts, then round half up to cents; 0.00 for no values if asked."""
    total = round_cents(F.sum(amount))
    return F.coalesce(total, F.lit(0).cast(CENTS)) if zero_if_empty else total


def line_amounts(price: Column | str = "list_price", quantity: Column | str = "quantity",
                 discount: Column | str = "discount") -> dict[str, Column]:
    """Per-line gross, discount amount and net, each rounded to cents on its own.

    gross - discount_amount may differ from net by 0.01, as each is rounded separately.
    """
    g = gross(price, quantity)
    rate = _col(discount)
    return {
        "gross": g,
        "discount_amount": F.round(rate * g, 2),
        "net": F.round(g - rate * g, 2),
    }


def mean_rate_cents(rate_sum: Column, rate_count: Column) -> Column:
    """Mean of non-negative rates from their sum and count, rounded half up to 0.01.

    Works in whole hundredths with integer division, so no intermediate rounding occurs.
    """
    hundredths = (rate_sum * 100).cast("long")
    count = rate_count.cast("long")
    num = hundredths * 2 + count
    den = count * 2
    quotient = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(count > 0, (quotient.cast("decimal(20,0)") / 100).cast(T.DecimalType(4, 2)))
