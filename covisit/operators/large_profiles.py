"""Item cosine without a cap on the size of profiles.

The pairs of a profile grow with the square of its size, so a reseller's
thousands of items must not be paired in one task.  A large profile is cut into
blocks of items by a hash, and each pair of blocks is a group of its own, like
the tiles of a blocked matrix product.  A group holds two blocks at most,
however large the profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.operators import profiles as pf
from covisit.operators import similarity as sim

#: Items in a block, on average.
BLOCK = 200


def blocked_stripes(entries: DataFrame, block: int = BLOCK) -> DataFrame:
    """The stripes (see ``sim.stripes``) of every user's profile, none longer than a block.

    ``entries`` has ``user``, ``item`` (once per user), ``score``, ``q`` and the user's ``n_items``.
    Items stand in the order of a hash, and blocks are ranges of it.  So all
    users pair two items the same way round, however many blocks they have.
    """
    fields = ["at", "item", "score", "q"]
    placed = (entries.withColumn("at", F.xxhash64("item").bitwiseAND((1 << 31) - 1)).withColumn("blocks", F.ceil(F.col("n_items") / block))
              .withColumn("own", F.shiftright(F.col("at") * F.col("blocks"), 31)))
    inside = sim.stripes(placed, ["user", "own"], fields)
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = placed.where("blocks > 1").select("user", "own", F.struct(*fields).alias("entry"), others).where("own != other")
    tiles = met.groupBy("user", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list(F.when(F.col("own") < F.col("other"), F.col("entry"))).alias("xs"),
        F.collect_list(F.when(F.col("own") > F.col("other"), F.col("entry"))).alias("ys")).where(F.size("ys") > 0)
    across = tiles.select("ys", F.explode("xs").alias("x")).select(
        *[F.col(f"x.{f}").alias(f"{f}_a") for f in fields], "ys")
    return inside.unionByName(across).drop("at_a")


def cosine_of_all(scores: DataFrame, min_items: int = 2, block: int = BLOCK) -> DataFrame:
    """Exact cosine of item pairs over all users with at least ``min_items`` items, however many they have.

    ``scores`` has one row of ``user``, ``item`` and ``score`` per user and item.
    """
    kept = pf.filter_profile_size(scores, min_items, None)
    norms = sim.item_norms(kept).select("item", F.col("norm").alias("q"))
    pairs = sim.dealt_pairs(blocked_stripes(kept.join(norms, "item"), block), sim.pair_count(pf.profile_sizes(kept)))
    return pairs.groupBy("item_a", "item_b", "q_a", "q_b").agg(F.sum(F.col("score_a") * F.col("score_b")).alias("dot")).select(
        F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"), (F.col("dot") / (F.col("q_a") * F.col("q_b"))).alias("similarity"))
