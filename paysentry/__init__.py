"""paysentry: vendor payment risk analytics as Spark DataFrame jobs.

From tables of vendors, purchase orders, invoices and payments the package
validates the data, builds payment and vendor statistics, screens payments
with rules and an isolation forest, scores vendors with a random forest,
explains high-risk scores with tree Shapley values, and produces the rankings,
KPIs and text briefs a finance team reviews.

Layout:

* ``sources``   -- reading and writing tables (Parquet, CSV, snapshots, logs)
* ``functions`` -- column expressions (lateness, exact rounding, rule points)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``models``    -- isolation forest, risk forest and tree Shapley values
* ``streaming`` -- Structured Streaming ingest of landed payment files
* ``plans``     -- named jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
