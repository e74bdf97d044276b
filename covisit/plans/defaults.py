"""Documented defaults of the daily jobs."""

import datetime as dt

# Day the daily jobs run for; the look-back window ends the day before.
AS_OF = dt.date(2024, 3, 31)
# Folder prefix of the newest neighbour-matrix files.
LATEST_MATRIX_FOLDER = "neighbors/2024-03-31/"
# Production sampling threshold and the floor applied to sampled estimates.
THRESHOLD = 0.1
FLOOR = 0.01
# Profile size caps: the sampled job keeps 2-20 items, the exact job 2-100.
SAMPLED_MAX_ITEMS = 20
EXACT_MAX_ITEMS = 100
MIN_ITEMS = 2
# Neighbours kept per item in the serving table.
SERVING_CAP = 20
# Seed of the reproducible sampling draws.
SEED = 42
