"""tidemark: retail and activity analytics as composable Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers for the raw inputs: ``#``-delimited transaction and
  catalogue lines, JSON event archives, allowlists and plain text folders.
* ``functions`` -- Column-level building blocks: strict number parsing and the
  promotion rules.
* ``operators`` -- DataFrame -> DataFrame operators: keyed aggregates, ranking
  and row positions, partition layout, approximate sketches.
* ``plans``     -- whole jobs over a folder of tables (retail, activity, loads,
  reports).
* ``streaming`` -- Structured Streaming versions of the running aggregates.
"""

__version__ = "0.1.0"
