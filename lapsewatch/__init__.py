"""Churn analytics for web publishers, built on Spark DataFrames.

The package turns nested web-session exports into per-client behaviour
features, labels churn from a data-driven inactivity threshold, fits
feature scaling and a logistic churn model across the cluster, scores
clients in batch and answers lookups from the published score tables.

Layout:

* ``sources``   -- reading session shards and tables, the versioned table store.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs and named queries over a table folder.
* ``streaming`` -- Structured Streaming versions of the ingest and log jobs.
"""

__version__ = "0.1.0"
