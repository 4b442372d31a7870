"""wharf: warehouse loading and product analytics on Spark.

The package reads landed CSV lines, JSON forecast payloads and production
tables; loads them by append, full refresh, latest-wins upsert or backfill,
in batch or with Structured Streaming; publishes rebuilt tables only after
their checks pass; and reports monthly active users and Net Promoter Score.

Layout:

- ``sources``: readers for landed CSV lines, JSON payloads, CSV stages,
  Parquet tables and JDBC databases.
- ``functions``: column expressions (date labels, record text, NPS classes,
  payload schema and status).
- ``operators``: DataFrame-to-DataFrame building blocks (latest row per key,
  session joins, active users, NPS aggregates, forecast flattening) and the
  load strategies with their guarded publish step.
- ``plans``: end-to-end jobs over a folder of raw tables, one function per
  job, each taking ``(spark, tables_dir)``.
- ``streaming``: the same jobs fed by Structured Streaming with checkpoints.
- ``storage``: the shared root, run folders and version folder names.

``python -m wharf JOB TABLES_DIR OUTPUT_DIR`` runs one job and writes its result.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
