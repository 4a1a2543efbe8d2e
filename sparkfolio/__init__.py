"""sparkfolio: analytics on Spark, from raw tables to findings.

The library is organised by kind of work:

- ``sources``    reading tables with declared schemas, typed ingest, writing tables and CSV.
- ``functions``  column expressions (text, dates, numbers, categories) and the small
                 probability helpers that finish statistical tests on aggregated rows.
- ``operators``  reusable ``DataFrame -> DataFrame`` building blocks: exact quantiles,
                 shares, windows, top-k with ties, reshaping, imputation, inference,
                 sampling, text, geometry, models and their evaluation.
- ``plans``      the analyses themselves, one function per question, each taking
                 ``(spark, base_dir)`` and returning a DataFrame.
- ``streaming``  Structured Streaming versions of the event-time counts.
"""

__version__ = "0.1.0"
