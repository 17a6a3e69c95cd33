"""Predefined queries over a directory of Parquet tables, each taking (spark, data_dir).

Queries run the operators and jobs with the default settings in `dataset`. Jobs write to a new
directory under `spark.checkpoint.dir`. Each module has a matching `<module>_sql` with independent
DuckDB SQL implementations, which the tests use as a reference.
"""
