"""Reports on the star schema and the audit tables.

Each report takes a SparkSession and a data directory, which may be a warehouse, and returns a
DataFrame. Grouping on strings is case- and whitespace-sensitive, and nulls form a separate group.
The ``*_sql`` modules provide equivalent SQL reference queries for the tests.
"""
