"""cumulo: hourly city weather readings, loaded and analysed with PySpark.

The package is organised by role:

* ``cumulo.sources``   - table locations, explicit schemas, readers and writers
* ``cumulo.functions`` - column expressions (JSON payloads, rounding, time, text folding)
* ``cumulo.operators`` - DataFrame-to-DataFrame building blocks (filters, joins,
  aggregates, rankings, id assignment, data-quality checks)
* ``cumulo.plans``     - end-to-end queries: period questions, dashboard series,
  integrity reports, analytics, ingest and forecasts
* ``cumulo.streaming`` - Structured Streaming versions of the ingest and running aggregates
* ``cumulo.jobs``      - one runnable entry point per query, taking (spark, folder)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
