"""wxframe: weather-station observations as composable Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (lenient numbers, strict times, names and addresses).
- ``operators``: DataFrame-to-DataFrame steps (readings, aggregates, map layers, links,
  downloads, archives, quality reports).
- ``sources``: reading and writing stored tables, station CSV text, zip archives and HTTP.
- ``plans``: jobs of (session, tables folder) that compose the operators end to end.
- ``streaming``: the same jobs as Structured Streaming queries with checkpoints.
"""
