"""Factory machine telemetry on PySpark: ingest, medallion tables, KPIs and condition monitoring."""
