"""Recommendation queries: requests and stored users scored against a serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import neighbors as nb
from covisit.operators import recommend as rc
from covisit.plans import defaults as D
from covisit.plans.similarity import cosine_exact, cosine_from_scores, merged_profiles
from covisit.session import materialize
from covisit.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reco_requests")


def _serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_store")


def explode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty request token and the list it came from."""
    return rc.explode_requests(_requests(spark, data_dir))


def request_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight per request and token: occurrences times the action weight."""
    return rc.request_weights(rc.explode_requests(_requests(spark, data_dir)))


def lookup_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving neighbours of every weighted request item, one row per position."""
    weighted = rc.request_weights(rc.explode_requests(_requests(spark, data_dir)))
    return rc.lookup_neighbors(weighted, _serving(spark, data_dir))


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of every request with its summed weight x similarity."""
    return rc.score_candidates(lookup_neighbors(spark, data_dir))


def recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-n recommendations of every request against the serving table."""
    return rc.recommend_requests(_requests(spark, data_dir), _serving(spark, data_dir))


def recommendation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested, best-first result per request, empty when nothing is found."""
    requests = _requests(spark, data_dir)
    return rc.recommendation_documents(requests, rc.recommend_requests(requests, _serving(spark, data_dir)))


def unmatched_request_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request tokens that name no serving item, with request and occurrence counts."""
    return rc.unmatched_request_items(rc.explode_requests(_requests(spark, data_dir)), _serving(spark, data_dir))


def recommend_for_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 10 for every stored user, with merged profile scores as the request."""
    merged = materialize(merged_profiles(spark, data_dir).select("user", "item", "score"))
    return rc.recommend_for_profiles(merged, _serving(spark, data_dir), rc.DEFAULT_N)


def exact_serving_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows built straight from exact cosine over the profile store, top 20 per item."""
    return nb.serving_rows(nb.mirror_pairs(cosine_exact(spark, data_dir)), D.SERVING_CAP)


def user_top10_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end on stored profiles: exact neighbours (top 20) -> each user's top 10."""
    merged = materialize(merged_profiles(spark, data_dir).select("user", "item", "score"))
    model = nb.rank_neighbors(nb.mirror_pairs(cosine_from_scores(merged, "user")), D.SERVING_CAP)
    return rc.recommend_from_edges(merged, model, rc.DEFAULT_N)


def recommend_from_interactions(interactions: DataFrame, key: str = "user", k: int = D.SERVING_CAP,
                                n: int = rc.DEFAULT_N, min_items: int = D.MIN_ITEMS,
                                max_items: int | None = D.EXACT_MAX_ITEMS) -> DataFrame:
    """End to end from weighted interactions ``(key, item, weight)``.

    Exact cosine over profiles of ``min_items..max_items`` items, each
    item's ``k`` best neighbours as the model, then every profile (with no
    size filter) scored against the model and cut to its top ``n``.
    """
    scores = materialize(interactions.groupBy(key, "item").agg(F.sum("weight").alias("score")))
    sims = cosine_from_scores(scores, key, min_items, max_items)
    model = nb.rank_neighbors(nb.mirror_pairs(sims), k)
    return rc.recommend_from_edges(scores, model, n, key)
