"""SKU cleanup: strip the variant suffix (size, colour) from a product SKU.

A raw SKU with exactly one or three hyphens carries a variant suffix.  The
base SKU is everything before the last hyphen that is directly followed by an
ASCII digit or upper-case letter (``a-55`` -> ``a``, ``A-B-C-40`` ->
``A-B-C``, ``A-B-C-xl`` -> ``A-B``).  When no hyphen is followed that way the
SKU cannot be cleaned and the result is NULL, so downstream scoring drops it
instead of merging it with an unrelated product.  SKUs with any other number
of hyphens are product codes that contain hyphens and pass unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of a variant suffix: a hyphen followed by an ASCII digit or capital.
VARIANT_START = "-[0-9A-Z]"
# Greedy prefix up to the last variant start.
BASE_BEFORE_VARIANT = "(?s)^(.*)-[0-9A-Z]"
# Hyphen counts that mark a SKU as carrying a variant suffix.
VARIANT_HYPHEN_COUNTS = (1, 3)


def hyphen_count(sku: Column) -> Column:
    """Number of '-' characters in ``sku`` (NULL for NULL)."""
    return (F.length(sku) - F.length(F.replace(sku, F.lit("-"), F.lit("")))).cast("int")


def normalize_sku(sku: Column) -> Column:
    """Base SKU of ``sku`` as described in the module docstring."""
    cut = F.when(sku.rlike(VARIANT_START), F.regexp_extract(sku, BASE_BEFORE_VARIANT, 1))
    return F.when(hyphen_count(sku).isin(*VARIANT_HYPHEN_COUNTS), cut).otherwise(sku)
