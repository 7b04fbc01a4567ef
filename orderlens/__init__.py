"""orderlens: sales, customer and logistics analytics for order data on Apache Spark.

The package turns raw order tables (order lines, order headers as a change feed,
customer account versions, products, suppliers, categories, staff and carriers)
into a clean current model and a set of reports, all as lazy Spark DataFrames.

Layout:

* ``sources``   -- table schemas and readers, dump-text loading, JDBC reads, table publishing.
* ``functions`` -- column expressions: money measures, exact rounding, calendar helpers, labels.
* ``operators`` -- reusable DataFrame operators: current-model builders, ranking, graph walks,
  data-quality checks, profiling, sketches and learned segments.
* ``plans``     -- the analyses and reports composed from operators, plus one job per report
  that reads a folder of tables (``plans.jobs``).
* ``streaming`` -- Structured Streaming ingest, upsert and running aggregates.
"""

__version__ = "0.1.0"
