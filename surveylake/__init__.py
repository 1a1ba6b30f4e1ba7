"""surveylake: ingest, harmonise and analyse repeated survey editions on Spark.

The package is organised by what a piece of code works on:

* ``functions``  -- Column expressions (blank tests, markers, choice splitting, labels).
* ``operators``  -- DataFrame -> DataFrame building blocks (header cleaning, schema
  conformance, counts, dense shares, top-k, raking, sampling).
* ``sources``    -- readers and writers (CSV, Parquet, partitioned tables, catalog).
* ``plans``      -- end-to-end jobs and the report analyses built from the above.
* ``streaming``  -- Structured Streaming ingestion of the live answer log.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
