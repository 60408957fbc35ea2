"""Built-in jobs for the databases of a film rental chain.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write tables also take an ``output`` directory, which defaults to a new scratch directory. Each
module has a companion ``<module>_sql.py`` with DuckDB reference queries used by the tests.
"""
