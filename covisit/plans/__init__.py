"""End-to-end jobs and the table-level runs behind each named query.

Every ``run``-style function here takes ``(spark, data_dir)``: it reads the
tables it needs from ``data_dir`` with fixed schemas, applies the operators
with the job's documented defaults and returns a DataFrame.  Jobs that write
put their output under the session's shared working folder
(``covisit.session.work_dir``) and return what they wrote, read back.
"""
