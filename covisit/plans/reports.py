"""Accuracy reports for the sampled similarity, used to choose its threshold.

Sampling trades shuffle volume against error.  These reports compare
sampled estimates with exact cosines over the same profiles:

* ``accuracy_report``   one row: how many exact pairs reach the threshold,
                        their total versus the estimated total, the share
                        within ``eps`` relative error and the mean error
* ``threshold_sweep``   the report plus the sampled pair count for a series
                        of thresholds
* ``seed_average``      estimates averaged over many seeds next to the
                        exact value, showing that the estimator is unbiased
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import profiles as pf
from covisit.operators import similarity as sim
from covisit.plans import defaults as D
from covisit.plans.similarity import kept_profiles

SWEEP_THRESHOLDS = (0.05, 0.1, 0.2, 0.5, 1.0)
SEED_COUNT = 32


def accuracy_report(exact: DataFrame, estimate: DataFrame, threshold: float, eps: float = 0.2) -> DataFrame:
    """One row comparing estimates with exact values for pairs whose exact cosine >= threshold.

    A missing estimate counts as 0.  With no such pairs the shares are NULL.
    """
    wanted = exact.where(F.col("similarity") >= threshold).select(
        "item_a", "item_b", F.col("similarity").alias("exact"))
    joined = wanted.join(estimate.select("item_a", "item_b", F.col("similarity").alias("estimate")),
                         ["item_a", "item_b"], "left").fillna(0.0, subset=["estimate"])
    rel = F.abs(F.col("estimate") - F.col("exact")) / F.col("exact")
    return joined.agg(
        F.count(F.lit(1)).alias("exact_pairs"),
        F.sum("exact").alias("exact_total"),
        F.sum("estimate").alias("estimate_total"),
        F.avg((rel < eps).cast("double")).alias("within_eps"),
        F.avg(rel).alias("mean_rel_error"),
    ).select(F.lit(float(threshold)).alias("threshold"), "exact_pairs",
             F.coalesce("exact_total", F.lit(0.0)).alias("exact_total"),
             F.coalesce("estimate_total", F.lit(0.0)).alias("estimate_total"),
             "within_eps", "mean_rel_error")


def similarity_accuracy(spark: SparkSession, data_dir: str, threshold: float = D.THRESHOLD,
                        eps: float = 0.2, seed: int = D.SEED) -> DataFrame:
    """Sampled against exact cosine over merged profiles of 2 to 20 items, as one report row."""
    kept = kept_profiles(spark, data_dir).select("user", "item", "score")
    exact = sim.item_cosine(kept)
    estimate = sim.item_cosine(kept, threshold=threshold, seed=seed, floor=D.FLOOR)
    return accuracy_report(exact, estimate, threshold, eps)


def dimsum_threshold_sweep(spark: SparkSession, data_dir: str, thresholds=SWEEP_THRESHOLDS,
                           eps: float = 0.2, seed: int = D.SEED) -> DataFrame:
    """Accuracy and sampled volume (kept entries, estimated pairs) per threshold."""
    kept = kept_profiles(spark, data_dir).select("user", "item", "score")
    exact = sim.item_cosine(kept)
    norms = sim.item_norms(kept)
    reports = []
    for t in thresholds:
        estimate = sim.item_cosine(kept, threshold=t, seed=seed, floor=D.FLOOR)
        params = sim.sampling_parameters(norms, t)
        kept_entries = sim.sample_entries(kept, params, seed).select(F.count(F.lit(1))).scalar()
        estimated_pairs = estimate.select(F.count(F.lit(1))).scalar()
        reports.append(accuracy_report(exact, estimate, t, eps)
                       .withColumn("kept_entries", kept_entries)
                       .withColumn("estimated_pairs", estimated_pairs))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def seed_average(kept: DataFrame, threshold: float = D.THRESHOLD, seeds: int = SEED_COUNT) -> DataFrame:
    """Per exact pair: exact cosine and the mean of unfloored estimates over ``seeds`` seeds.

    ``kept`` is the size-filtered long form (user, item, score).  Every entry
    carries one bit for each seed that keeps it.  A user's pair then counts
    as often as both entries share a bit, so all seeds and the exact cosine
    need the pairs only once.
    """
    norms = sim.item_norms(kept)
    joined = kept.select("user", "item", "score").join(sim.sampling_parameters(norms, threshold).where("norm > 0").select("item", "norm", "p"), "item")

    def drawn(first: int) -> Column:
        def with_bit(bits: Column, seed: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), seed - first)
            return F.when(sim.kept_by_draw(seed, ["user"]), bits.bitwiseOR(bit)).otherwise(bits)
        return F.aggregate(F.sequence(F.lit(first), F.lit(min(first + 64, seeds) - 1)), F.lit(0).cast("long"), with_bit)

    bits = {f"bits{first}": drawn(first) for first in range(0, seeds, 64)}
    found = sim.stripes(joined.withColumns(bits), ["user"], ["item", "score", "norm", *bits])
    pairs = sim.dealt_pairs(found, sim.pair_count(pf.profile_sizes(kept)))
    product, shared = F.col("score_a") * F.col("score_b"), sum(F.bit_count(F.col(f"{b}_a").bitwiseAND(F.col(f"{b}_b"))) for b in bits)
    summed = pairs.groupBy("item_a", "item_b", "norm_a", "norm_b").agg(F.sum(product).alias("dot"), F.sum(product * shared).alias("sampled"))
    gamma = sim.sampling_gamma(norms, threshold)
    scale = F.least(gamma, "norm_a") * F.least(gamma, "norm_b")
    return summed.select("item_a", "item_b", (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("exact"),
                         (F.col("sampled") / scale / F.lit(seeds)).alias("mean_estimate"), F.lit(seeds).alias("seeds"))


def dimsum_seed_average(spark: SparkSession, data_dir: str, threshold: float = D.THRESHOLD,
                        seeds: int = SEED_COUNT) -> DataFrame:
    """Exact cosine next to the mean sampled estimate over many seeds, per pair."""
    return seed_average(kept_profiles(spark, data_dir).select("user", "item", "score"), threshold, seeds)
