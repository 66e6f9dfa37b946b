"""Exact price comparisons.

Floating-point error can put a constant price below its own mean, or make a drop from 3.00 to 2.85
miss a 5% threshold. Prices are therefore compared in *ticks* of 1/120,000. A price with up to four
decimal places is an integer number of ticks, as is the mean of one to four such prices. Doubles
represent these integers exactly for all prices below 10^10, and their ratio is rounded only once.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, rint, try_divide, when

from shelfcast.schemas import ADJUSTED_PRICE

TICKS_PER_UNIT = 120_000
DEEP_DISCOUNT_THRESHOLD = 0.05


def to_ticks(price: Column) -> Column:
    """Convert a price, or a mean of up to four prices, to an integer number of ticks."""
    return rint(price.cast("double") * TICKS_PER_UNIT)


def relative_change(price: Column, base_price: Column) -> Column:
    """Compute ``(price - base_price) / base_price``.

    The result is negative for a price drop, and null if either input is null or the base is 0.
    """
    return try_divide(to_ticks(price) - to_ticks(base_price), to_ticks(base_price))


def price_change_features(
    price: Column, previous_price: Column, base_price: Column
) -> dict[str, Column]:
    """Build features comparing a price with the previous price and rolling mean (``base_price``).

    A change is 0 if its reference price is null or 0, and null if only ``price`` is missing. Any
    price below a non-zero base price is flagged as a promotion and has a positive discount.
    """
    is_promo = (base_price != 0) & (to_ticks(price) < to_ticks(base_price))
    change_vs_base = relative_change(price, base_price)
    change_vs_previous = relative_change(price, previous_price)
    return {
        "price_change_pct_1w": when(previous_price != 0, change_vs_previous).otherwise(
            0.0
        ),
        "price_vs_rolling_4w_pct": when(base_price != 0, change_vs_base).otherwise(0.0),
        "promo_flag": when(is_promo, 1).otherwise(0),
        "discount_pct": when(is_promo, -change_vs_base).otherwise(0.0),
    }


def adjust_price(price: Column, change_pct: Column | int) -> Column:
    """Adjust a decimal price by an integer percentage without rounding."""
    return (price * (lit(100) + change_pct) * lit(Decimal("0.01"))).cast(ADJUSTED_PRICE)
