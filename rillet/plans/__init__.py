"""Named jobs over the event tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the tables
it needs from ``base_dir`` and composes operators from ``rillet.operators``.
Where a job's result can be stated in plain SQL, a DuckDB query with the same
result sits beside it as a module constant ending in ``_SQL``; the tests run
both and compare.
"""
