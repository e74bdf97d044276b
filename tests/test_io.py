"""Writers and readers round-trip their tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T
from covisit.sources.tables import read_if_present


def test_only_a_missing_path_counts_as_empty(spark):
    root = tempfile.mkdtemp(prefix="present-")
    schema = T.StructType([T.StructField("id", T.LongType())])
    assert read_if_present(spark, root + "/missing", schema) is None
    spark.range(3).write.parquet(root + "/rows")
    assert read_if_present(spark, root + "/rows", schema).count() == 3
    with pytest.raises(AnalysisException):
        read_if_present(spark, root + "/rows", T.StructType(schema.fields * 2)).count()
