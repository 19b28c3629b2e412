"""Complete jobs.  Each job takes a Spark session and the folder holding the
monitor's tables, and returns a DataFrame; jobs that keep state write it under
the session's ``spark.checkpoint.dir``.  Where a job's answer can be stated in
SQL, the module holds that SQL as a constant, written for DuckDB over the same
tables, so tests can compare the two."""
