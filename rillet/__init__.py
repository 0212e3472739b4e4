"""rillet: event-stream analytics as Spark DataFrame operators.

The library turns raw event tables (click streams, ad impressions and clicks,
change-data-capture feeds, JSON message topics, socket text lines) into keyed
aggregates, windows, top-N tables, deduplicated and versioned tables, stream
joins, enrichments and event patterns.  Every operator is a function from
DataFrames to a DataFrame built with Spark's own operators, so the same plan
runs on a laptop and on a cluster; the ``streaming`` package holds the
Structured Streaming forms.
"""

__version__ = "0.1.0"
