"""Jobs: read the stored and uploaded tables under a root folder and run operators.

Each job takes ``(spark, root)`` plus optional parameters and returns one DataFrame.
Where a result can be stated in SQL, the module keeps that statement beside the job
as a top-level constant (DuckDB dialect, tables as views under their own names); the
test suite compares the two.
"""
