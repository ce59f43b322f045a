"""Number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this size the steps of fixed_decimals are exact for up to six decimals.
_EXACT_BELOW = 1e9


def fixed_decimals(c: Column, digits: int = 4) -> Column:
    """A double as text with exactly ``digits`` decimals (at most 6), null for null.

    The text is the one nearest to the double's exact binary value: 0.00015,
    stored slightly below, gives '0.0001'.  Only a double exactly halfway is a
    tie, and takes the even last digit.
    """
    if digits > 6:
        raise ValueError("at most six decimals can be rounded exactly")
    unit = 10**digits
    size = F.abs(c)
    # The distance to halfway between two texts, free of rounding errors: the
    # leading 24 bits and the rest are multiplied by themselves.
    head = size.cast("float").cast("double")
    below = F.floor(size * unit).cast("bigint")
    past_half = (head * (2 * unit) - (below * 2 + 1)) + (size - head) * (2 * unit)
    nearest = below + F.when((past_half > 0) | ((past_half == 0) & (below % 2 == 1)), 1).otherwise(0)
    sign = F.when((c < 0) & (nearest > 0), "-").otherwise("")
    if digits:
        text = F.format_string(f"%s%d.%0{digits}d", sign, F.floor(nearest / unit), nearest % unit)
    else:
        text = F.format_string("%s%d", sign, nearest)
    return F.when(size < _EXACT_BELOW, text).when(c.isNotNull(), F.format_string(f"%.{digits}f", c))
