"""tidewater: small-area population back-casting and coastal flood exposure on Spark.

The library is a set of DataFrame -> DataFrame functions:

* ``sources``   - readers with explicit schemas and writers for the published tables.
* ``functions`` - column expressions (safe division, code padding, key checks).
* ``operators`` - reusable relational building blocks (strict sums, reshaping, quantiles,
  the tiled minimax solver behind sea reach).
* ``plans``     - the jobs: county list, controls, extract ingest, the back-cast and its
  audits, projections, and the flood-exposure typology.
* ``streaming`` - Structured Streaming versions of the extract and cell ingests.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
