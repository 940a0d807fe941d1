"""Predefined reports and jobs, each with the signature `(spark, data_dir) -> DataFrame`.

The input tables in `data_dir` are never modified. A query that runs a job writes its layers to a
new location in the shared directory and reads its result back from there.

Each module has a `*_sql` companion with independent reference implementations in DuckDB SQL;
the tests compare their results.
"""
