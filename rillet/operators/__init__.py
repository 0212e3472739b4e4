"""DataFrame -> DataFrame operators: dedup, scans, windows, joins, enrichment."""
