"""DataFrame operators: newest row per key, session and NPS reports, forecasts, loads."""

from wharf.operators.conform import conform
from wharf.operators.forecast import (
    flatten_days,
    newest_day_per_location,
    parse_payloads,
    rejected,
    rejected_payloads,
    revision_spread,
    snapshot_days,
    usable,
    valid_payloads,
    validate_payloads,
    validation,
)
from wharf.operators.latest import latest_per_key
from wharf.operators.loads import (
    Check,
    CheckFailed,
    EmptyInput,
    append,
    clone_table,
    create_table,
    full_refresh,
    max_chars,
    merge_latest,
    non_empty,
    publish,
    require_rows,
    run_checks,
    table_from_query,
    upsert,
)
from wharf.operators.nps import nps_counts, nps_summary, nps_trend, replication_drift, score_distribution
from wharf.operators.sessions import active_users, join_quality, join_sessions, preview, sessions_by_group

__all__ = [
    "Check",
    "CheckFailed",
    "EmptyInput",
    "active_users",
    "append",
    "clone_table",
    "conform",
    "create_table",
    "flatten_days",
    "full_refresh",
    "join_quality",
    "join_sessions",
    "latest_per_key",
    "max_chars",
    "merge_latest",
    "newest_day_per_location",
    "non_empty",
    "nps_counts",
    "nps_summary",
    "nps_trend",
    "parse_payloads",
    "preview",
    "publish",
    "rejected",
    "rejected_payloads",
    "replication_drift",
    "require_rows",
    "revision_spread",
    "run_checks",
    "score_distribution",
    "sessions_by_group",
    "snapshot_days",
    "table_from_query",
    "upsert",
    "usable",
    "valid_payloads",
    "validate_payloads",
    "validation",
]
