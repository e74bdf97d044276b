"""Structured Streaming versions of the incremental jobs.

Every job reads a table as a file stream, keeps its progress (and any
running state) in a checkpoint folder, and writes output that is exactly
once across restarts:

* the Parquet file sink commits each batch in its metadata log, or
* ``foreachBatch`` writes each batch to a folder named by its batch id with
  overwrite, so a batch replayed after a failure replaces its own output.

Upserts use a merge-on-read log (``covisit.streaming.upsert``): each batch
writes the new versions of the keys it touched, and readers take the latest
version per key.  Writing costs only the batch's rows, never the table.
"""
