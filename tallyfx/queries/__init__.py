"""Built-in queries, each a function that takes a SparkSession and the directory containing the input tables.

Queries that persist tables write them to a new directory under ``spark.checkpoint.dir``. If a query's result can be
expressed in SQL, a ``.sql`` file of the same name sits next to its module. Tests run it in DuckDB and compare results.
"""
