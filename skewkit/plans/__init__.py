"""Table-level jobs: each reads a folder of Parquet tables and composes the operators.

Every job takes ``(spark, data_dir, ...)`` with the data folder as an argument and returns a
DataFrame; jobs that publish files take the output folder as an argument too, defaulting to a
fresh folder under the session's checkpoint root.
"""
