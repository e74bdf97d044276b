"""Small builders for test input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from covisit.sources import schemas


def entries(spark, rows, key="user"):
    """Long-form (key, item, score) rows."""
    return spark.createDataFrame(rows, T.StructType([
        T.StructField(key, T.StringType()), T.StructField("item", T.StringType()),
        T.StructField("score", T.DoubleType())]))


def matrix_4x4(spark):
    """The 4-user x 4-item score matrix of the similarity fixtures (zeros omitted)."""
    rows = []
    table = {"u0": [0, 6, 0, 0.5], "u1": [0.5, 0.5, 1, 0.5], "u2": [7, 0, 2.5, 6.5], "u3": [7, 0, 6, 6]}
    for user, scores in table.items():
        for j, s in enumerate(scores):
            if s:
                rows.append((user, f"sku{j}", float(s)))
    return entries(spark, rows)


def session(visitor, hits, suffix="sessions_20240301", session_id=1):
    """A web_sessions row; ``hits`` is [(action_type, [sku, ...]), ...]."""
    hit_rows = []
    for n, (action, skus) in enumerate(hits, start=1):
        products = None if skus is None else [(s, None) for s in skus]
        hit_rows.append((n, dt.datetime(2024, 3, 1, 12, 0, n), (action,), products))
    return (session_id, visitor, 1, dt.datetime(2024, 3, 1, 12, 0), suffix, hit_rows)


def sessions_df(spark, rows):
    return spark.createDataFrame(rows, schemas.WEB_SESSIONS)


def serving_df(spark, rows):
    """Serving rows from {item: [(neighbor, score), ...]}."""
    data = [(item, "item_neighbors", [n for n, _ in ns], [float(s) for _, s in ns],
             dt.datetime(2024, 3, 1)) for item, ns in rows.items()]
    return spark.createDataFrame(data, schemas.SERVING_STORE)


def requests_df(spark, rows):
    """Requests from [(request_id, browsed, basket, purchased, n), ...]."""
    data = [(rid, dt.datetime(2024, 3, 1), None, b, k, p, n) for rid, b, k, p, n in rows]
    return spark.createDataFrame(data, schemas.RECO_REQUESTS)
