"""dwellwise: engagement analytics and personalisation jobs for a news app, on Spark.

The package turns event logs, content and user tables into interaction tables, affinity
segments, time-bucket features, user and item vectors, similarity scores, notification
allocations, daily exports and engagement models.

Layout:

* ``functions``  -- column expressions (ids, epochs, local time, labels, filters).
* ``sources``    -- declared-schema table readers, raw log parsers and sinks.
* ``operators``  -- DataFrame -> DataFrame building blocks, grouped by domain.
* ``plans``      -- runnable queries and jobs taking ``(spark, root)``: they read the
  tables under ``root`` and compose operators.
* ``streaming``  -- Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"
