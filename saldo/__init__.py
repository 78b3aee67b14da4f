"""saldo: Spark-native sales reporting and job-repository upkeep.

The package turns a small batch ETL job (join sales to customers, keep the
sales above a threshold, write a CSV report with row-count audits) and the
table logic of its deployment scripts (job-definition files, job listings,
run polls, driver logs) into lazy DataFrame and Structured Streaming
functions that run unchanged from a laptop to a large cluster.

Layout:

* ``sources``   – readers for headed CSV, JSON-array files, JSON documents.
* ``functions`` – Column-level helpers (amount rules, text normalisation,
  log-line parsing).
* ``operators`` – DataFrame-to-DataFrame building blocks (joins, filters,
  last-wins deduplication, keyed upserts, interval joins, sketches, graph
  components).
* ``sinks``     – report and audit writers.
* ``plans``     – the queries, each a function of DataFrames plus a
  ``*_query(spark, data_dir)`` binding to a folder of Parquet tables.
* ``streaming`` – incremental ingestion and continuously maintained results.
"""

__version__ = "0.1.0"
