"""meteoflow: hourly weather ingestion, cleaning and reporting as Spark DataFrame jobs.

The package turns landed geocoding and hourly-forecast API responses (or flat raw
records) into an append-only table of enriched hourly observations, and reports on
that table: daily digests, hottest hours, comfort/wind/condition distributions,
rainfall rankings and data-quality checks. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
