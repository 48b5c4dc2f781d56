"""snapwright: turn nested JSON order snapshots into analysis-ready tables on Spark.

The library is a set of DataFrame -> DataFrame functions shared by batch and
streaming jobs:

* ``sources``   read landing files, stored tables and state
* ``functions`` column expressions (instants, versions, stable keys)
* ``operators`` generic snapshot operators (latest per key, upsert, unnest,
  change feeds, graph components)
* ``plans``     the order model and the reports built on it
* ``streaming`` Structured Streaming jobs over landing directories
"""

__all__ = ["schema"]
