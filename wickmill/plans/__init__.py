"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables in ``wickmill.schemas.TABLE_SCHEMAS`` and is read-only: plans that need
an output location create one in scratch space. The ``*_sql`` modules provide straightforward DuckDB SQL
reference implementations that the tests compare against.
"""
