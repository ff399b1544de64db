"""Composite plans and the registered jobs.

Each job is a function of ``(spark, folder)`` that reads the parcel, sales,
centre and search-space tables from ``folder`` and returns a DataFrame. Where
SQL can state a job's result, the SQL sits beside the job as a constant named
for what it computes; it runs on DuckDB over views named like the tables.
"""
