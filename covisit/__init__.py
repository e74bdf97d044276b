"""covisit: an item-to-item recommender built as Spark DataFrame jobs.

The package turns e-commerce clickstreams into item neighbour tables and
recommendations:

* ``sources``    fixed-schema readers and writers for every stored table
* ``functions``  column expressions (SKU cleanup, day keys, action weights,
                 reproducible sampling draws) and SQL function registration
* ``operators``  DataFrame -> DataFrame building blocks (extract, profiles,
                 similarity, neighbours, recommendation)
* ``plans``      end-to-end batch jobs composed from the operators
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
