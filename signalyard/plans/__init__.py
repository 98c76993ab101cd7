"""Jobs and reports built from the operators.

Each module offers pure functions over DataFrames, and for every named
query a function ``(spark, data_dir)`` that reads the input tables from
``data_dir`` and returns the result.
"""
