"""cinecat: title-catalog and account analytics on Spark.

Every job is a pure DataFrame plan built from Spark's own expressions, so the
same code runs in a notebook on a laptop or on a cluster over a large catalog.
The package is organised by layer:

* ``functions`` - column expressions (digests, year and rating readings, text rules)
* ``operators`` - reusable DataFrame operators (top-k, components, set similarity, versions)
* ``sources``   - readers, writers and catalog-table operations
* ``plans``     - the analytics jobs over the catalog, deliveries, accounts and logins
* ``streaming`` - Structured Streaming versions of the ingest and login jobs
"""

__version__ = "0.1.0"
