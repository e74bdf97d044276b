"""Similarity queries over the stored daily profiles.

Every query starts from the profile store, merges each user's days into one
profile (summing scores per item) and keeps users whose merged profile has
``min_items`` to ``max_items`` items.  The caps matter twice: they are the
model's definition of a useful co-occurrence row, and they bound the pairs
generated per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import neighbors as nb
from covisit.operators import profiles as pf
from covisit.operators import similarity as sim
from covisit.operators.large_profiles import cosine_of_all
from covisit.plans import defaults as D
from covisit.session import materialize, work_dir
from covisit.sources.buckets import bucketed_by_user
from covisit.sources.stores import read_neighbor_matrix, write_neighbor_matrix
from covisit.sources.tables import read_table


def stored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form (user, day, item, score) of the profile store."""
    return pf.explode_profiles(read_table(spark, data_dir, "profile_store"))


def merged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's stored days merged: summed score and day count per item."""
    return pf.merge_profiles(stored_entries(spark, data_dir))


def kept_profiles(spark: SparkSession, data_dir: str, min_items: int = D.MIN_ITEMS,
                  max_items: int = D.SAMPLED_MAX_ITEMS) -> DataFrame:
    """Merged (user, item, score, n_items) of users with min..max items.

    The merged scores feed both the size count and the kept rows, and the
    kept rows feed norms and pairs, so they are materialised once.
    """
    merged = materialize(merged_profiles(spark, data_dir).select("user", "item", "score"))
    return pf.filter_profile_size(merged, min_items, max_items)


def merge_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged profiles of the profile store with no size filter."""
    return merged_profiles(spark, data_dir).select("user", "item", "score", "days")


def filter_profile_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged profiles of users with 2 to 20 items, with their size."""
    return kept_profiles(spark, data_dir).select("user", "item", "score", "n_items")


def item_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item norms over the merged profiles of users with 2 to 20 items."""
    return sim.item_norms(kept_profiles(spark, data_dir))


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item pair of every kept user (2 to 20 items) with the score product."""
    return sim.item_pairs(kept_profiles(spark, data_dir).select("user", "item", "score"))


def pair_dot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-diagonal dot products over users with 2 to 100 items."""
    kept = kept_profiles(spark, data_dir, max_items=D.EXACT_MAX_ITEMS).select("user", "item", "score")
    return sim.pair_dot_products(sim.item_pairs(kept))


def scale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept users' scores divided by the item norm."""
    kept = kept_profiles(spark, data_dir).select("user", "item", "score")
    return sim.scale_scores(kept, sim.item_norms(kept))


def sampling_parameters(spark: SparkSession, data_dir: str, threshold: float | None = D.THRESHOLD) -> DataFrame:
    """Per-item keep probability and scale of the sampled cosine at ``threshold``."""
    return sim.sampling_parameters(sim.item_norms(kept_profiles(spark, data_dir)), threshold)


def sample_entries(spark: SparkSession, data_dir: str, threshold: float | None = D.THRESHOLD,
                   seed: int = D.SEED) -> DataFrame:
    """The entries kept by the sampled cosine's draws, with their scaled score."""
    kept = kept_profiles(spark, data_dir).select("user", "item", "score")
    params = sim.sampling_parameters(sim.item_norms(kept), threshold)
    return sim.sample_entries(kept, params, seed).select("user", "item", "score", "scaled")


def cosine_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact item cosine over merged profiles of users with 2 to 100 items."""
    kept = kept_profiles(spark, data_dir, max_items=D.EXACT_MAX_ITEMS).select("user", "item", "score")
    return sim.item_cosine(kept)


def cosine_bucketed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same as ``cosine_exact``, over merged profiles that are stored in buckets of users."""
    return cosine_from_scores(bucketed_by_user(merged_profiles(spark, data_dir).select("user", "item", "score"), "bucketed_profiles"))


def cosine_all_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact item cosine over the merged profiles of all users with two items or more, the largest included."""
    entries = stored_entries(spark, data_dir).where("score > 0")
    return cosine_of_all(materialize(pf.merge_profiles(entries).select("user", "item", "score")))


def cosine_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact item cosine where each stored user-day profile of 2 to 20 items is a row."""
    rows = materialize(stored_entries(spark, data_dir).select("user", "day", "item", "score"))
    kept = pf.filter_profile_size(rows, D.MIN_ITEMS, D.SAMPLED_MAX_ITEMS, key=["user", "day"])
    return sim.item_cosine(kept.select("user", "day", "item", "score"), key=["user", "day"])


def cosine_dimsum(spark: SparkSession, data_dir: str, threshold: float | None = D.THRESHOLD,
                  seed: int = D.SEED) -> DataFrame:
    """Sampled item cosine over merged profiles of 2 to 20 items, above the 0.01 floor."""
    kept = kept_profiles(spark, data_dir).select("user", "item", "score")
    return sim.item_cosine(kept, threshold=threshold, seed=seed, floor=D.FLOOR)


def prune_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosines over merged profiles of 2 to 20 items strictly above the 0.01 floor."""
    kept = kept_profiles(spark, data_dir).select("user", "item", "score")
    return sim.prune_similarities(sim.item_cosine(kept), D.FLOOR)


def neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact neighbour lists, written as the neighbour matrix files and read back."""
    path = work_dir(spark, "neighbor_lists") + "/neighbors"
    write_neighbor_matrix(nb.neighbor_lists(nb.mirror_pairs(cosine_exact(spark, data_dir))), path)
    return read_neighbor_matrix(spark, path)


def exact_cosine_from_interactions(interactions: DataFrame, key: str = "user", min_items: int = D.MIN_ITEMS,
                                   max_items: int | None = D.EXACT_MAX_ITEMS) -> DataFrame:
    """Exact cosine from raw weighted interactions ``(key, item, weight)``.

    Weights are summed per (key, item) (repeats count), profiles outside
    ``min_items..max_items`` are dropped whole, and one triangle of the
    similarity matrix is returned.
    """
    scores = materialize(interactions.groupBy(key, "item").agg(F.sum("weight").alias("score")))
    return cosine_from_scores(scores, key, min_items, max_items)


def cosine_from_scores(scores: DataFrame, key: str = "user", min_items: int = D.MIN_ITEMS,
                       max_items: int | None = D.EXACT_MAX_ITEMS) -> DataFrame:
    """Exact cosine from summed scores ``(key, item, score)`` of profiles with min..max items."""
    kept = pf.filter_profile_size(scores, min_items, max_items, key=key)
    return sim.item_cosine(kept.select(key, "item", "score"), key=key)
