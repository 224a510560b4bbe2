"""End-to-end jobs and reports.  Each public job takes ``(spark, data_dir)``
plus keyword parameters and returns a DataFrame."""
