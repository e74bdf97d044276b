"""What visitors did after a recommendation.

Finding the next action after a moment needs neither a join of every request
with every action nor a visitor's whole history in one task.  Requests and
actions of one visitor and item are put in one table and sorted by time, in
pieces of one period each.  Every action also stands in the piece before its
own, as requests of that period can still lead to it.  One running minimum then
gives each request its next action.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.functions.skus import normalize_sku
from covisit.operators.sessions import COMMERCE_CODES

#: Session action code of each kind of outcome.
OUTCOMES = {"viewed_at": "2", "basketed_at": "3", "purchased_at": "6"}


def visitor_actions(sessions: DataFrame) -> DataFrame:
    """``visitor``, ``item`` (base SKU), ``code`` and ``time`` of every product viewed, basketed or bought."""
    hits = sessions.select(F.col("fullvisitorid").alias("visitor"), F.explode("hits").alias("hit")).where(
        F.col("hit.ecommerceAction.action_type").isin(*COMMERCE_CODES))
    products = hits.select("visitor", F.col("hit.ecommerceAction.action_type").alias("code"), F.col("hit.hit_time").alias("time"), F.explode("hit.product").alias("product"))
    return products.select("visitor", normalize_sku(F.col("product.productSKU")).alias("item"), "code", "time").where("visitor is not null and item is not null and time is not null")


def follow_up(recommended: DataFrame, actions: DataFrame, within: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """``recommended`` with the visitor's next view, basket add and purchase of the item.

    ``recommended`` has ``visitor``, ``item`` and ``received_at`` among its
    columns, ``actions`` those of ``visitor_actions``.  An action counts when it
    comes after ``received_at`` and at most ``within`` later.  Adds
    ``viewed_at``, ``basketed_at`` and ``purchased_at``, null without such an
    action.  Repeated actions change nothing.  Rows without a visitor, item or
    time have no outcomes.
    """
    period = int(within / dt.timedelta(microseconds=1))
    micros = F.unix_micros("time")
    asked = recommended.select("visitor", "item", F.col("received_at").alias("time"), F.struct(*recommended.columns).alias("request"))
    asked = asked.withColumn("period", F.floor(micros / period))
    own = F.floor(micros / period)
    done = actions.select("visitor", "item", "time", "code", F.explode(F.array(own - 1, own)).alias("period"))
    rows = asked.unionByName(done, allowMissingColumns=True).withColumn("at", -micros)
    later = Window.partitionBy("visitor", "item", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    following = {name: F.min(F.when(F.col("code") == code, F.col("time"))).over(later) for name, code in OUTCOMES.items()}
    near = {name: F.when(F.unix_micros(name) - micros <= period, F.col(name)) for name in OUTCOMES}
    return rows.withColumns(following).where("request is not null").withColumns(near).select("request.*", *OUTCOMES)
