"""Spark-native analytics for container-image vulnerability data.

The package turns an image catalog export and raw scanner reports into a star
schema (images, vulnerabilities, packages, findings, per-scan summaries) and
answers fleet-wide questions over it. Every operator is a DataFrame
transformation built from Spark's own functions so that Catalyst plans it and
the work is spread over the cluster.

Layout:

* ``sources``   -- declared schemas, table readers and versioned writers,
                   scanner-report decoding.
* ``functions`` -- small column expressions shared by operators.
* ``operators`` -- DataFrame -> DataFrame operators (catalog, backlog, ingest,
                   reports, trends, statistics, integrity).
* ``plans``     -- jobs over a warehouse folder: load tables, run operators,
                   write results. Each takes ``(spark, warehouse_dir)``.
* ``streaming`` -- Structured Streaming jobs over arriving scan attempts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
