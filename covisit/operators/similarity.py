"""Item-item cosine similarity, exact or DIMSUM-sampled.

Input is the long-form matrix ``(key, item, score)`` where ``key`` names a
matrix row (a user, a user-day, an order, ...).  Profiles must already be
size-filtered: pairs are generated inside each row, so the size cap is what
bounds the work per row (at most ``L(L-1)/2`` pairs for ``L`` items).

Plan shape (one shuffle per arrow, small tables broadcast by AQE once their
size is measured)::

    entries --agg by item--> stats (norm, p, q)
    entries --join stats on item--> [sample by p] --group by key--> stripes
    stripes --deal by first item--> pairs --agg by the pair key--> dot / (q_a * q_b)

A stripe is an item of a profile with all items after it.  Pairs outnumber
entries many times and most are rare, so they are made after the exchange and
never written.  The pair key is the two item strings, with ``q`` carried through
the aggregation so that no join follows it.  Products are summed first and divided
once; with action weights that are multiples of 0.5 the sums are exact in any
order.

Sampling follows DIMSUM (Zadeh & Carlsson, arXiv:1304.1467): with ``n``
items and threshold ``t``, ``gamma = sqrt(10 ln(n) / t)``; entry (u, i) is
kept with probability ``min(1, gamma / norm(i))`` and a kept pair adds
``a_ui a_uj / (q_i q_j)`` with ``q = min(gamma, norm)``.  The estimate is
unbiased; a threshold of None or <= 1e-6 means exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.functions.sampling import uniform_draw
from covisit.operators import profiles as pf
from covisit.session import spread

EXACT_THRESHOLD = 1e-6


def is_exact(threshold: float | None) -> bool:
    """Whether ``threshold`` asks for exact similarity (None or at most 1e-6)."""
    return threshold is None or threshold <= EXACT_THRESHOLD


def item_norms(entries: DataFrame) -> DataFrame:
    """Euclidean norm of every item column and how many rows hold it."""
    return entries.groupBy("item").agg(
        F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("norm"),
        F.count(F.lit(1)).alias("users"))


def sampling_gamma(norms: DataFrame, threshold: float | None) -> Column:
    """``gamma`` as a column; the item count is a scalar subquery, not a join."""
    if is_exact(threshold):
        return F.lit(float("inf"))
    n_items = norms.select(F.count(F.lit(1)).cast("double")).scalar()
    return F.sqrt(F.lit(10.0) * F.log(n_items) / F.lit(float(threshold)))


def sampling_parameters(norms: DataFrame, threshold: float | None) -> DataFrame:
    """Per item: norm, gamma, keep probability ``p = gamma/norm`` (unclamped), ``q = min(gamma, norm)``."""
    with_gamma = norms.withColumn("gamma", sampling_gamma(norms, threshold))
    return with_gamma.select(
        "item", "norm", "gamma",
        (F.col("gamma") / F.col("norm")).alias("p"),
        F.least(F.col("gamma"), F.col("norm")).alias("q"))


def scale_scores(entries: DataFrame, norms: DataFrame) -> DataFrame:
    """Each entry's score divided by its item's norm (columns then have unit length)."""
    return (entries.join(norms.select("item", "norm"), "item")
            .select(*[c for c in entries.columns], (F.col("score") / F.col("norm")).alias("scaled")))


def kept_by_draw(seed, keys: list[str]) -> Column:
    """True for entries kept by the DIMSUM draw: ``p >= 1`` or ``draw(seed, keys, item) < p``."""
    draw = uniform_draw(seed, *[F.col(k) for k in keys], F.col("item"))
    return (F.col("p") >= 1.0) | (draw < F.col("p"))


def sample_entries(entries: DataFrame, params: DataFrame, seed: int = 0, key: str | list[str] = "user") -> DataFrame:
    """Keep entry (key, item) with probability ``min(1, p(item))``; add ``q`` and ``scaled = score/q``.

    The draw hashes the seed with the row key and item, so the kept set is
    the same on every rerun and partition layout.
    """
    keys = [key] if isinstance(key, str) else list(key)
    joined = entries.join(params.select("item", "p", "q"), "item")
    kept = joined.where(kept_by_draw(seed, keys))
    return kept.select(*entries.columns, "q", (F.col("score") / F.col("q")).alias("scaled"))


def item_pairs(entries: DataFrame, key: str | list[str] = "user", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row key and unordered item pair, with the score product.

    Entries must be size-filtered, which bounds each gathered row.  Each
    row's entries are sorted by item; entry ``k`` is paired with the slice
    after it, so ``item_a < item_b`` holds in string order.  Both steps are
    generators (``posexplode``, ``explode``), which stay inside whole-stage
    code generation.  Each column named in ``carry`` travels with the pair
    as ``<name>_a`` and ``<name>_b``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = ["item", "score", *carry]
    rows = entries.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in fields]))).alias("xs"))
    firsts = rows.select(*keys, "xs", F.posexplode("xs").alias("k", "x"))
    later = F.slice("xs", F.col("k") + 2, F.greatest(F.size("xs"), F.lit(1)))
    pairs = firsts.select(*keys, "x", F.explode(later).alias("y"))
    cols = [F.col("x.item").alias("item_a"), F.col("y.item").alias("item_b"),
            (F.col("x.score") * F.col("y.score")).alias("product")]
    for c in carry:
        cols += [F.col(f"x.{c}").alias(f"{c}_a"), F.col(f"y.{c}").alias(f"{c}_b")]
    return pairs.select(*keys, *cols)


def stripes(entries: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Each entry (``<field>_a``) with the array ``ys`` of the entries after it in its row, in the order of ``fields``."""
    rows = entries.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("xs"))
    firsts = rows.select("xs", F.posexplode("xs").alias("k", "x")).where(F.col("k") + 1 < F.size("xs"))
    return firsts.select(*[F.col(f"x.{f}").alias(f"{f}_a") for f in fields], F.slice("xs", F.col("k") + 2, F.size("xs")).alias("ys"))


def pair_count(sizes: DataFrame) -> int:
    """The number of item pairs in profiles of ``n_items`` items."""
    n = F.col("n_items").cast("long")
    return sizes.agg(F.coalesce(F.sum(n * (n - 1)), F.lit(0))).first()[0] // 2


def dealt_pairs(found: DataFrame, n_pairs: int) -> DataFrame:
    """The pairs of ``stripes`` (``<field>_a``, ``<field>_b``), dealt by ``item_a``, so that sums by pair need no other exchange."""
    first = [c for c in found.columns if c != "ys"]
    pairs = spread(found, n_pairs, "item_a").select(*first, F.explode("ys").alias("y"))
    return pairs.select(*first, *[F.col(f"y.{c[:-2]}").alias(f"{c[:-2]}_b") for c in first])


def pair_dot_products(pairs: DataFrame) -> DataFrame:
    """Off-diagonal dot products: summed pair products and how many rows add to each."""
    return pairs.groupBy("item_a", "item_b").agg(
        F.sum("product").alias("dot"), F.count(F.lit(1)).alias("users"))


def item_cosine(entries: DataFrame, key: str | list[str] = "user", threshold: float | None = None,
                seed: int = 0, floor: float | None = None) -> DataFrame:
    """Cosine between item columns of size-filtered ``entries`` (one triangle, ``item_a < item_b``).

    ``threshold`` None or <= 1e-6 is exact; otherwise DIMSUM sampling with
    ``seed``.  ``floor`` keeps only similarities strictly above it.
    Estimates are never clamped, so a sampled value may exceed 1.  Each
    item's ``q`` rides through the pair aggregation, so no join follows it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    norms = item_norms(entries).where(F.col("norm") > 0)
    if is_exact(threshold):
        stats = norms.select("item", F.col("norm").alias("q"))
    else:
        stats = sampling_parameters(norms, threshold).select("item", "q", "p")
    scored = entries.select(*keys, "item", "score").join(stats, "item")
    if not is_exact(threshold):
        scored = scored.where(kept_by_draw(seed, keys))
    pairs = dealt_pairs(stripes(scored, keys, ["item", "score", "q"]), pair_count(pf.profile_sizes(entries, keys)))
    sims = pairs.groupBy("item_a", "item_b", "q_a", "q_b").agg(F.sum(F.col("score_a") * F.col("score_b")).alias("dot"))
    sims = sims.select("item_a", "item_b", (F.col("dot") / (F.col("q_a") * F.col("q_b"))).alias("similarity"))
    if floor is not None:
        sims = sims.where(F.col("similarity") > floor)
    return sims


def prune_similarities(sims: DataFrame, floor: float) -> DataFrame:
    """Pairs whose similarity is strictly above ``floor``."""
    return sims.where(F.col("similarity") > floor)
