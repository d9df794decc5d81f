"""sylvan: forest-inventory analytics on Spark.

Individual detected trees are rolled up to 400 m² hexagons, hexagons are scored
with published linear models, modelled and observed estimates are reconciled
into one inventory row per hexagon, tree lists are summarised by height class,
crown closure comes from a 1 m canopy raster and zone codes from polygon
overlays.  Every step is a DataFrame transformation, so a tile is a column and
never a loop.

Layout:

- ``functions``  column expressions: rounding, species domain, height classes,
  geometry predicates written with Spark SQL higher-order functions.
- ``sources``    table reads, tile ids, schema conformance and sinks.
- ``operators``  DataFrame -> DataFrame building blocks.
- ``plans``      jobs of ``(spark, root)`` that read the input tables under
  ``root`` and compose operators into a result.
- ``streaming``  incremental scoring of tiles as their inputs arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
