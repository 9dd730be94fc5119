"""Job-market analytics on Spark: ingest postings, geocode them to cities and build reports."""

__version__ = "0.1.0"
