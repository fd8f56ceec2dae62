"""contrail: airline on-time analytics as Spark DataFrame jobs.

The package turns raw on-time flight records, aircraft registry data, airline
profiles and delay-prediction traffic into the rollups, lookups, searches,
features, models and streams that an airline-delay web application serves.

Layout:

* ``contrail.sources``   readers with declared schemas, and the sinks that
  publish, export and append tables.
* ``contrail.functions`` column expressions shared by batch and streaming
  code (strict number parsing, ISO dates, routes, day parts, labels, tokens).
* ``contrail.operators`` ``DataFrame -> DataFrame`` building blocks: rollups,
  lookups, search, registry extraction, request handling, stored results.
* ``contrail.ml``        feature engineering and Spark ML models.
* ``contrail.streaming`` Structured Streaming scorers and status answering.
* ``contrail.plans``     end-to-end jobs ``job(spark, data_dir)`` that read the
  input tables from ``data_dir``, run operators and publish their results.
"""

__version__ = "0.1.0"
