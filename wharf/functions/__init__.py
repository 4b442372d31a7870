"""Column expressions shared by the operators and jobs."""

from wharf.functions.dates import (
    calendar_day,
    date_labels,
    day_label,
    epoch_seconds_to_local_date,
    epoch_seconds_to_ntz,
    epoch_seconds_to_utc_date,
    month_label,
    on_days,
)
from wharf.functions.nps import count_columns, in_range, is_detractor, is_promoter, nps_class, score_columns
from wharf.functions.records import join_record, split_record

__all__ = [
    "calendar_day",
    "count_columns",
    "day_label",
    "epoch_seconds_to_local_date",
    "epoch_seconds_to_ntz",
    "epoch_seconds_to_utc_date",
    "in_range",
    "is_detractor",
    "is_promoter",
    "join_record",
    "month_label",
    "nps_class",
    "on_days",
    "score_columns",
    "split_record",
]
