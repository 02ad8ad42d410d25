"""Money expressions, kept in exact decimals."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from procura.functions.text import _col, ColumnOrName


def rescale_currency(amount: ColumnOrName, currency: ColumnOrName,
                     decimals: Mapping[str, int], precision: int = 21, scale: int = 3) -> Column:
    """Rescale an amount stored with two decimals to the currency's real decimals.

    ``amount × 10^(2 − d)`` for a listed currency with ``d`` decimals, unchanged
    otherwise. The factor is an exact decimal, so 1.15 JPY gives exactly 115.
    """
    amount, currency = _col(amount), _col(currency)
    result = None
    for code, d in sorted(decimals.items()):
        factor = F.lit(Decimal(10) ** (2 - d))
        branch = (currency == code, amount * factor)
        result = F.when(*branch) if result is None else result.when(*branch)
    out = amount if result is None else result.otherwise(amount)
    return out.cast(DecimalType(precision, scale))


def convert_amount(amount: ColumnOrName, currency: ColumnOrName, rate: ColumnOrName,
                   target: str = "EUR") -> Column:
    """The amount itself in the target currency, else rate × amount rounded half-up
    to cents; null without a rate."""
    amount = _col(amount)
    converted = F.round(_col(rate) * amount, 2)
    return F.when(_col(currency) == target, amount).otherwise(converted).cast(DecimalType(18, 2))


def unit_price(net_price: ColumnOrName = "net_price", price_unit: ColumnOrName = "price_unit") -> Column:
    """Price per unit as a double; null unless the price unit is above zero."""
    pu = _col(price_unit)
    return F.when(pu > 0, _col(net_price).cast("double") / pu.cast("double"))
