"""Reproducible uniform draws for sampling.

``rand()`` depends on how rows are split into partitions, so a rerun after a
lost executor or on another cluster would sample differently.  A draw is
instead a hash of the seed and the row's key: the same seed and input give
the same sample on any layout.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def uniform_draw(seed, *keys: Column) -> Column:
    """A value in [0, 1) determined by ``seed`` (an int or a column) and ``keys`` only."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    hashed = F.xxhash64(seed_col.cast("long"), *keys)
    return F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(_TWO_POW_53)
