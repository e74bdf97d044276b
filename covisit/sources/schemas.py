"""Explicit schemas for every table the jobs read or write.

Readers always pass one of these to Spark, so a job never infers a schema
from the data it happens to find.
"""

from pyspark.sql import types as T

PRODUCT = T.StructType([
    T.StructField("productSKU", T.StringType()),
    T.StructField("productQuantity", T.IntegerType()),
])

HIT = T.StructType([
    T.StructField("hit_number", T.IntegerType()),
    T.StructField("hit_time", T.TimestampType()),
    T.StructField("ecommerceAction", T.StructType([T.StructField("action_type", T.StringType())])),
    T.StructField("product", T.ArrayType(PRODUCT)),
])

WEB_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("fullvisitorid", T.StringType()),
    T.StructField("visit_number", T.IntegerType()),
    T.StructField("visit_start", T.TimestampType()),
    T.StructField("table_suffix", T.StringType()),
    T.StructField("hits", T.ArrayType(HIT)),
])

INTERACTION_EXPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("productSku", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("export_day", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Header-less positional layout of one exported CSV file.
INTERACTION_CSV = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("productSku", T.StringType()),
    T.StructField("type", T.StringType()),
])

PROFILE_ENTRY = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("score", T.FloatType()),
])

PROFILE_STORE = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("interactions", T.ArrayType(PROFILE_ENTRY)),
    T.StructField("day", T.DateType()),
])

NEIGHBOR_ENTRY = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("similarity", T.FloatType()),
])

SIMILARITY_FILES = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("similarity_items", T.ArrayType(NEIGHBOR_ENTRY)),
    T.StructField("file_name", T.StringType()),
])

# Neighbour matrix as the training jobs write it (one row per item).
NEIGHBOR_MATRIX = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("similarity_items", T.ArrayType(T.StructType([
        T.StructField("item", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
    ]))),
])

SERVING_STORE = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("updated_at", T.TimestampType()),
])

RECO_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("fullvisitorid", T.StringType()),
    T.StructField("browsed", T.StringType()),
    T.StructField("basket", T.StringType()),
    T.StructField("purchased", T.StringType()),
    T.StructField("n", T.IntegerType()),
])

JOB_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("date_param", T.StringType()),
    T.StructField("force", T.StringType()),
    T.StructField("days_init", T.IntegerType()),
    T.StructField("days_end", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("algorithm", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
])

# Long form of the user x item score matrix that every similarity job consumes.
USER_ITEM_SCORES = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

EXTRACTED_INTERACTIONS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("user", T.StringType()),
    T.StructField("productSku", T.StringType()), T.StructField("type", T.IntegerType())])

SERVING_SNAPSHOTS = T.StructType([T.StructField("snapshot_day", T.DateType()), *SERVING_STORE.fields])

TABLES = {
    "serving_snapshots": SERVING_SNAPSHOTS,
    "extracted_interactions": EXTRACTED_INTERACTIONS,
    "web_sessions": WEB_SESSIONS,
    "interaction_exports": INTERACTION_EXPORTS,
    "profile_store": PROFILE_STORE,
    "similarity_files": SIMILARITY_FILES,
    "serving_store": SERVING_STORE,
    "reco_requests": RECO_REQUESTS,
    "job_calls": JOB_CALLS,
    "events": EVENTS,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}
