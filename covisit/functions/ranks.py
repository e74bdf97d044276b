"""Values compared at a fixed number of significant digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scores and cosines are sums of products whose order of addition depends on the data layout; compared at this many
#: digits, values that are mathematically equal tie on any layout.
RANK_DIGITS = 12


def rounded(value: str | Column, digits: int = RANK_DIGITS) -> Column:
    """Column ``value`` rounded to ``digits`` significant digits, for ordering by it."""
    value = F.col(value) if isinstance(value, str) else value
    size = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(F.nullif(value, F.lit(0.0))))))
    return F.coalesce(F.round(value / size, digits - 1) * size, value)
