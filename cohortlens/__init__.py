"""cohortlens: cohort retention and table profiling as lazy Spark DataFrame transformations.

Subpackages:

- ``sources``: declared table schemas, strict readers, views and table writers.
- ``functions``: column expressions (calendar arithmetic, value cleaning).
- ``operators``: reusable DataFrame-to-DataFrame building blocks (anchoring, year-end
  expansion, retention curves, interval sweeps, profiling, sketches, graph components).
- ``plans``: the named jobs over the legislators, terms and evictions tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame.
- ``streaming``: Structured Streaming jobs over the evictions feed and term batches.
"""

__version__ = "0.1.0"
