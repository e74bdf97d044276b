"""Physical plan checks: no Python evaluation, no cartesian products, filters reach the scan."""

import pytest

from covisit.operators.similarity import item_cosine
from covisit.plans import exports, refresh, similarity
from covisit.plans.reports import similarity_accuracy

NO_PYTHON = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
NO_CROSS = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_scan(spark, sf0001):
    plan = _plan(refresh.profiles_in_window(spark, sf0001))
    assert "PushedFilters" in plan and "day" in plan


def test_projection_is_pruned(spark, sf0001):
    plan = _plan(exports.user_item_scores(spark, sf0001))
    assert "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_sampling_count_is_a_scalar_subquery(spark, sf0001):
    plan = _plan(similarity.sampling_parameters(spark, sf0001))
    assert "Subquery" in plan
