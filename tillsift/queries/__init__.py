"""Predefined queries over a folder of `<table>.parquet` inputs.

Every public function takes a SparkSession and that folder, and returns a DataFrame. Queries that
publish tables write to a new warehouse in the shared scratch folder, so runs are isolated.

Where a result can be expressed in SQL, the matching `_sql` module defines a DuckDB reference query
under the same name in upper case. The tests compare each query against its reference.
"""
