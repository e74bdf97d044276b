"""The nightly chain: extract -> refresh profiles -> sampled training -> publish.

1. Extract yesterday's session shards into the interactions table and its
   dated CSV export.
2. Refresh the 30-day profile window from the export lines, where the new
   export replaces the lines already listed for that day; that day's
   profiles are built again even if they are stored.
3. Train sampled (DIMSUM) similarities and overwrite the neighbour matrix.
4. Publish the matrix as capped serving entries, upserted into a new
   serving snapshot.

Every stage writes its output and the next stage reads it back, so a lost
executor only recomputes the stage it was working on.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import neighbors as nb
from covisit.plans import defaults as D
from covisit.plans.extract import extract_day
from covisit.plans.refresh import seeded_store
from covisit.plans.serving import upsert_serving
from covisit.plans.training import train
from covisit.session import work_dir
from covisit.sources.stores import ProfileStore, read_export_csv, read_neighbor_matrix, write_snapshot
from covisit.sources.tables import read_table


def nightly_build(spark: SparkSession, sessions: DataFrame, exports: DataFrame, store: ProfileStore,
                  serving: DataFrame, root: str, as_of=D.AS_OF, threshold: float | None = D.THRESHOLD,
                  seed: int = D.SEED, k: int | None = D.SERVING_CAP,
                  run_time: dt.datetime | None = None) -> DataFrame:
    """Run the chain for ``as_of`` and return the new serving snapshot."""
    day = as_of - dt.timedelta(days=1)
    extract_day(spark, sessions, day, root + "/extract")
    fresh = read_export_csv(spark, f"{root}/extract/exports/{day.isoformat()}", day)
    lines = exports.where(F.col("export_day") != F.lit(day)).unionByName(fresh)
    train(spark, lines, store, root + "/neighbors", "dimsum", as_of, 30, 1, False, threshold, seed, rebuild=[day])
    matrix = read_neighbor_matrix(spark, root + "/neighbors")
    entries = nb.serving_rows(nb.explode_neighbor_rows(matrix), k, matrix.select("item").distinct())
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    path = write_snapshot(upsert_serving(serving, entries, run_time), root + "/serving", uuid.uuid4().hex)
    return spark.read.parquet(path)


def nightly_serving_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly chain over a data folder, returning the new serving snapshot."""
    root = work_dir(spark, "nightly_serving_build")
    store = seeded_store(spark, data_dir, "nightly_serving_build")
    return nightly_build(spark, read_table(spark, data_dir, "web_sessions"),
                         read_table(spark, data_dir, "interaction_exports"), store,
                         read_table(spark, data_dir, "serving_store"), root,
                         run_time=dt.datetime.combine(D.AS_OF, dt.time(), tzinfo=dt.timezone.utc))
