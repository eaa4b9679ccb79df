"""Exact money arithmetic and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_MONEY = "decimal(38,4)"

# Default net-to-gross pay ratio, used when the source provides no net pay.
NET_PAY_SHARE = "0.92"


def format_money_sql(amount: str) -> str:
    """Return the SQL for `format_money`, rounding first because format_number uses HALF_EVEN."""
    return f"concat('$', format_number(round({amount}, 2), 2))"


def format_money(amount: str) -> Column:
    """Format an amount as a string like '$9,750.00' or '$-0.50', rounding half away from zero."""
    return F.expr(format_money_sql(amount))


def calculate_amount(quantity: str, price: str) -> Column:
    """Return quantity times price, without rounding."""
    return F.expr(f"CAST({quantity} * {price} AS {WIDE_MONEY})")


def line_total() -> Column:
    """Return an order line's stored total, falling back to quantity times unit price."""
    return F.expr(f"CAST(coalesce(line_total, quantity * unit_price) AS {WIDE_MONEY})")


def net_pay() -> Column:
    """Return a payroll line's stored net pay, falling back to gross pay times NET_PAY_SHARE."""
    return F.expr(
        f"coalesce(net_pay, CAST(gross_pay * {NET_PAY_SHARE} AS decimal(18,4)))"
    )
