"""riskgrid: spatial crime-risk analytics on Spark.

The package turns yearly per-station crime counts or a raw incident feed into a
scored, tiered risk grid; matches points to that grid; trains and tunes tree
models with Spark MLlib; scores points and requests in bulk; and explains the
models. Every job is a DataFrame plan that Spark partitions and shuffles.

Layout:

* ``sources``    -- typed readers for the five input tables.
* ``functions``  -- column expressions (categories, snapping, hours, display).
* ``operators``  -- reusable DataFrame -> DataFrame building blocks.
* ``plans``      -- the jobs, one function ``(spark, data_dir)`` per query.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.5.0"
