"""Jobs and reports for each domain, composed from the operators.

A ``run_*`` function is a job: it takes an input DataFrame and publishes tables and reports to an
output folder. A function taking ``(spark, folder)`` runs one query over the Parquet tables in a
data folder; if the query requires a job, that job writes to the shared scratch folder.

The ``*_sql`` modules provide DuckDB reference queries that the tests use to verify exact results.
"""
