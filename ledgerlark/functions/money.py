"""Money expressions: parsing, base-currency conversion and cent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
BASE_CURRENCY = "CAD"


def parse_amount(cell: Column) -> Column:
    """Sheet amount text to ``decimal(18,2)``: commas removed, trimmed; null when it fails."""
    return F.trim(F.regexp_replace(cell, ",", "")).try_cast(MONEY)


def to_base(amount: Column, currency: Column, rate: Column, base: str = BASE_CURRENCY) -> Column:
    """Convert to the base currency as a double.

    ``rate`` is units of ``currency`` per one base unit, so foreign amounts are
    divided by it.  A null currency or a missing rate gives null, which sums skip.
    """
    x = amount.cast("double")
    return F.when(currency == F.lit(base), x).when(currency.isNotNull(), x / rate)


def round_cents(x: Column) -> Column:
    """Round a double to cents half-to-even on the binary value (scale, ``rint``, unscale)."""
    return F.rint(x.cast("double") * 100.0) / 100.0
