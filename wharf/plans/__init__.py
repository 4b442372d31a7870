"""End-to-end jobs over a folder of raw tables, one function per job.

- ``sessions``: active users (monthly, weekly, daily; per channel, null-safe,
  approximate), retention, sessions per channel, session joins, the fit
  report, date labels and a preview.
- ``nps``: survey counts, summary, daily and monthly trends, score profile,
  one-day extract, newest version per id, replication drift, row-count gate.
- ``replication``: appends, full refreshes, upserts and backfills of the
  warehouse survey table, CSV stage round trips, table from query, clone,
  and the guarded summary rebuild.
- ``forecast``: payload validation, flattening, text records, conforming,
  snapshot refresh, history upsert, revision spread and accuracy.
- ``name_gender``: landed CSV parsing, per-file report, refresh and the
  all-or-nothing rebuild.
- ``workspace``: where loading jobs keep their tables, stages and quarantines.
"""
