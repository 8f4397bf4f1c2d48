"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_mod

TOTAL_DECIMAL_TYPE = "decimal(38,2)"


def avg_rounded_to_cents(amount_col: str, count: Column | None = None) -> Column:
    """Aggregate the non-null amounts to their mean, rounded half away from zero to cents.

    Pass an aggregate ``count`` expression if the amounts are subtotals. ``avg`` rounds to six
    decimal places first, which can make a mean just under half a cent round up. Truncating to
    three places avoids this double rounding.
    """
    total = F.sum(amount_col).cast("decimal(34,2)")
    count = F.count(amount_col) if count is None else count
    truncated_total = total - try_mod(total, count * lit(Decimal("0.001")))
    return try_divide(truncated_total, count).cast(TOTAL_DECIMAL_TYPE)
