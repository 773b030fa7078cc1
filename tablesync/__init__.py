"""tablesync: turn landed JSON from web APIs into typed, current tables with Spark.

Subpackages:

* ``sources``   -- readers for landed payloads, paged extraction, a user-defined source
* ``functions`` -- Column-expression helpers: lenient coercion, names, geometry, scores
* ``operators`` -- DataFrame operators: change application, cursors, reshaping, spatial joins, audits
* ``plans``     -- per-API jobs that compose the operators into current, history and analytic tables
* ``streaming`` -- Structured Streaming jobs that keep those tables current across restarts
"""

__version__ = "0.1.0"
