"""Whole jobs and report queries over landed tables.

Every public function here takes ``(spark, root)``, where ``root`` is a folder of landed
Parquet tables, and returns a DataFrame. The ``sql`` folder holds DuckDB statements that
state, for the queries whose result can be written as plain SQL, what they must return;
the test-suite runs both and compares.
"""
