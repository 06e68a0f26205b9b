"""marketlens: market price time series on Spark.

Ingests landed price-history and quote API responses and CSV price
snapshots, validates, de-duplicates and audits them into layered Parquet
tables, and computes per-asset returns, rolling risk indicators, labels and
performance summaries as composable DataFrame transformations.

Layout:

* ``functions`` - Column expressions (normalisation, labels, parsing).
* ``sources`` - readers for landed tables, payload bodies and snapshot lines.
* ``operators`` - DataFrame -> DataFrame transformations.
* ``plans`` - jobs that read a data folder and return a result DataFrame,
  writing the layer tables they own.
* ``streaming`` - Structured Streaming versions of the ingest and
  transform jobs, restartable from their checkpoints.
"""

__version__ = "0.1.0"
