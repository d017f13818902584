"""gridlens: batch and streaming analytics for hourly electricity readings on Spark.

Readings are rows of (time, country, carbon intensity, carbon-free energy share).
The library lands and reads them as CSV, Avro or Parquet, normalises every
delivery to one schema, summarises them per year and month, ranks the highest
and lowest periods, shapes chart series, audits what landed, and publishes the
results as CSV folders or document collections.  Every function takes and
returns Spark DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
