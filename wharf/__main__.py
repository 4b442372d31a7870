"""Run one job from the command line and write its result as Parquet.

    python -m wharf JOB TABLES_DIR OUTPUT_DIR
    spark-submit --py-files wharf.zip wharf/__main__.py JOB TABLES_DIR OUTPUT_DIR

``TABLES_DIR`` holds the raw tables as Parquet; ``OUTPUT_DIR`` must not
exist yet. Loading jobs also leave their published tables in a workspace
under ``spark.checkpoint.dir`` (or ``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wharf.plans import (active_days, forecast, forecast_archive, forecast_increments, name_gender, nps, nps_history, replication,
                         returning, session_table, sessions)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "monthly_active_users": sessions.monthly_active_users,
    "monthly_active_users_by_channel": sessions.monthly_active_users_by_channel,
    "monthly_active_users_null_safe": sessions.monthly_active_users_null_safe,
    "monthly_active_users_approx": sessions.monthly_active_users_approx,
    "monthly_active_users_by_channel_approx": sessions.monthly_active_users_by_channel_approx,
    "weekly_active_users": sessions.weekly_active_users,
    "monthly_retention": sessions.monthly_retention,
    "daily_active_users": sessions.daily_active_users,
    "sessions_by_channel_monthly": sessions.sessions_by_channel_monthly,
    "session_join": sessions.session_join,
    "session_join_null_safe": sessions.session_join_null_safe,
    "session_join_quality": sessions.session_join_quality,
    "session_channel_conflicts": sessions.session_channel_conflicts,
    "date_labels": sessions.date_labels,
    "session_preview": sessions.session_preview,
    "nps_counts": nps.nps_counts,
    "nps_summary": nps.nps_summary,
    "nps_daily_trend": nps.nps_daily_trend,
    "nps_monthly_trend": nps.nps_monthly_trend,
    "active_user_windows": active_days.active_user_windows,
    "monthly_channel_users_stored": active_days.monthly_channel_users_stored,
    "user_return_prediction": returning.user_return_prediction,
    "forecast_payload_archive": forecast_archive.forecast_payload_archive,
    "nps_by_channel": nps.nps_by_channel,
    "nps_history_refresh": nps_history.nps_history_refresh,
    "nps_as_reported": nps_history.nps_as_reported,
    "session_table_refresh": session_table.session_table_refresh,
    "user_channel_attribution": session_table.user_channel_attribution,
    "channel_cohort_retention": session_table.channel_cohort_retention,
    "nps_score_distribution": nps.nps_score_distribution,
    "filter_day": nps.filter_day,
    "latest_version_per_id": nps.latest_version_per_id,
    "nps_replication_drift": nps.nps_replication_drift,
    "count_snapshot_rows": nps.count_snapshot_rows,
    "csv_stage_roundtrip": replication.csv_stage_roundtrip,
    "load_append": replication.load_append,
    "load_full_refresh": replication.load_full_refresh,
    "load_upsert": replication.load_upsert,
    "nps_replicate_append": replication.nps_replicate_append,
    "nps_replicate_refresh": replication.nps_replicate_refresh,
    "nps_replicate_day_upsert": replication.nps_replicate_day_upsert,
    "nps_backfill_range": replication.nps_backfill_range,
    "table_from_query": replication.table_from_query,
    "table_clone": replication.table_clone,
    "nps_summary_publish": replication.nps_summary_publish,
    "json_validate": forecast.json_validate,
    "forecast_flatten": forecast.forecast_flatten,
    "delimited_roundtrip": forecast.delimited_roundtrip,
    "load_conform": forecast.load_conform,
    "forecast_snapshot_refresh": forecast.forecast_snapshot_refresh,
    "forecast_history_upsert": forecast.forecast_history_upsert,
    "forecast_incremental_upsert": forecast_increments.forecast_incremental_upsert,
    "forecast_revision_spread": forecast.forecast_revision_spread,
    "forecast_accuracy": forecast.forecast_accuracy,
    "forecast_landing_report": forecast.forecast_landing_report,
    "forecast_fetch_gaps": forecast.forecast_fetch_gaps,
    "csv_scan": name_gender.csv_scan,
    "name_gender_file_report": name_gender.name_gender_file_report,
    "name_gender_csv_refresh": name_gender.name_gender_csv_refresh,
    "load_publish": name_gender.load_publish,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wharf", description="Run one wharf job and write its result.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("tables_dir", help="folder holding the raw tables as Parquet")
    parser.add_argument("output_dir", help="new folder for the result (must not exist)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wharf-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables_dir).write.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
