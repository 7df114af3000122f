"""seatrack: vessel position (AIS) analytics on Apache Spark.

The package cleans raw position-report feeds, packs each vessel's track into
fixed-size trajectory segments stored by month, flags reporting gaps, detects
routes and voyages, matches them to ports, resamples tracks and answers area,
speed and distance questions. Every operator is a function from DataFrames to
DataFrames, so Catalyst plans the whole job and Spark distributes it.

Sub-packages:

- ``functions``: column expressions (geometry, time parsing, status rules).
- ``sources``: readers and writers (CSV feeds, map layers, stored tables).
- ``operators``: the DataFrame operators themselves.
- ``plans``: whole jobs and ready-made queries over a folder of tables.
- ``streaming``: incremental ingest with Structured Streaming.
"""

__version__ = "0.1.0"
