"""Predefined queries. Each takes a Spark session and the path to a folder of input tables.

Queries that write accept a new `output` folder, defaulting to a generated one under `spark.checkpoint.dir`. Queries
that modify the store use a store in that folder, seeded from the input tables. The input tables are never modified.

Where a query can be expressed in plain SQL, `sql/<query>.sql` holds a DuckDB equivalent that the tests compare it to.
"""
