"""Readers and writers.

* ``tables``  -- source tables of a folder, the edition manifest and the column map
* ``csv``     -- CSV exports (header, multi-line quoted fields, doubled quotes)
* ``parquet`` -- table sinks and scans, partitioned by edition
* ``catalog`` -- named catalog tables over written locations, SQL views
"""
