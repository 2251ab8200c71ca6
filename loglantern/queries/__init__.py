"""Named queries over a data folder, each a function of `(spark, folder)` that returns a DataFrame.

The folder contains five Parquet tables: `api_logs`, `log_records`, `log_messages`, `raw_objects`
and `snapshot_objects`, each stored as `<name>.parquet`. Queries that run a job create new zones in
shared scratch space and return the job's output from there. The input is never modified.

Queries expressible in SQL have a DuckDB reference version in `sql/<name>.sql`; see `definitions`.
"""
