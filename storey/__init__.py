"""storey: floor-aware indoor map data on Spark.

The package turns OpenStreetMap-style indoor data (rooms, corridors, walls,
stairs and points of interest) into feature tables, per-floor map layers and
vector tiles, and keeps them current from change files.  Every step is a
DataFrame function; heavy lifting stays inside Spark's JVM operators, and the
few geometric steps that Spark cannot express run as Arrow-batched Python over
partitions or bounded groups.

Sub-packages:

* ``functions``  column expressions: floors, ids, names, taxonomy, projection
* ``operators``  DataFrame operators: mapping, geometry, POIs, layers, tiles
* ``sources``    readers and writers for extracts, change files, tile lists
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  Structured Streaming application of change files
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
