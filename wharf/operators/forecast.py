"""Forecast payloads: validation, flattening and the per-location and per-day merges.

A payload row is ``(payload_id, location_id, fetched_at, body)``; the body
is parsed once with the declared schema. Repeated landings of a payload are
identical rows, so merges that keep the newest row per key absorb them
without a separate de-duplication shuffle; only outputs keyed by payload
drop copies explicitly, after the body has shrunk to a few typed columns.

A payload's version is ``(fetched_at, payload_id)``: the newest fetch wins
and the greater landing id breaks ties, whatever order payloads arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.dates import epoch_seconds_to_local_date, epoch_seconds_to_utc_date
from wharf.functions.forecast import EMPTY, INCOMPLETE, OK, daily_length, parse_body, payload_status
from wharf.operators.latest import latest_per_key

PAYLOAD_COLUMNS = ("payload_id", "location_id", "fetched_at")
FORECAST_COLUMNS = ("location_id", "date", "temp", "min_temp", "max_temp")
SKIP_DAYS = 1  # each payload's first day (the fetch day) is not loaded


def newest_payload_first() -> list[Column]:
    return [F.col("fetched_at").desc(), F.col("payload_id").desc()]


def parse_payloads(payloads: DataFrame, keep_rejected_body: bool = False) -> DataFrame:
    """Payload ids with the parsed ``daily`` array, ``status`` and ``n_days``.

    With ``keep_rejected_body`` the raw ``body`` is kept too, but only for
    unusable payloads, so one parse can feed both the load and a quarantine
    without carrying every body along.
    """
    parsed = payloads.select(*PAYLOAD_COLUMNS, "body", parse_body("body").alias("_p"))
    status = payload_status(F.col("_p"), "body")
    out = parsed.select(
        *PAYLOAD_COLUMNS,
        F.col("_p")["daily"].alias("daily"),
        status.alias("status"),
        "body",
    ).withColumn("n_days", F.when(
        F.col("status").isin(EMPTY, INCOMPLETE, OK),
        F.when(F.col("daily").isNotNull(), F.size("daily")).otherwise(daily_length(F.col("body")))).cast("int"))
    if keep_rejected_body:
        return out.withColumn("body", F.when(F.col("status") != OK, F.col("body")))
    return out.drop("body")


def validation(parsed: DataFrame) -> DataFrame:
    """One row per distinct payload of parsed payloads: ids, ``status`` and ``n_days``."""
    return parsed.select(*PAYLOAD_COLUMNS, "status", "n_days").dropDuplicates(["payload_id"])


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload: ``payload_id, location_id, fetched_at, status, n_days``."""
    return validation(parse_payloads(payloads))


def rejected(parsed: DataFrame) -> DataFrame:
    """Unusable payloads of parsed payloads (kept bodies included), for a quarantine."""
    return parsed.where(F.col("status") != OK).select(*PAYLOAD_COLUMNS, "status", "body")


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """The rows of payloads that are not usable, with their status and body, for a quarantine."""
    return rejected(parse_payloads(payloads, keep_rejected_body=True))


def usable(parsed: DataFrame) -> DataFrame:
    """Usable payloads of parsed payloads, with their ``daily`` array."""
    return parsed.where(F.col("status") == OK).select(*PAYLOAD_COLUMNS, "daily")


def valid_payloads(payloads: DataFrame) -> DataFrame:
    """Usable payloads with their parsed ``daily`` array."""
    return usable(parse_payloads(payloads))


def flatten_days(valid: DataFrame, skip_days: int = SKIP_DAYS, zone: Column | str | None = None) -> DataFrame:
    """One row per daily element at array position >= ``skip_days``.

    ``date`` is the calendar date of the element's ``dt`` (epoch seconds) in
    UTC, or in ``zone`` (a zone name or a column of names) when given.
    Columns: ``payload_id, location_id, fetched_at, position, date, temp,
    min_temp, max_temp`` plus any other columns of ``valid``.
    """
    extra = [c for c in valid.columns if c not in (*PAYLOAD_COLUMNS, "daily")]
    exploded = valid.select(*PAYLOAD_COLUMNS, *extra, F.posexplode("daily").alias("position", "day"))
    dt = F.col("day.dt")
    date = epoch_seconds_to_utc_date(dt) if zone is None else epoch_seconds_to_local_date(dt, zone)
    return exploded.where(F.col("position") >= skip_days).select(
        *PAYLOAD_COLUMNS,
        *extra,
        F.col("position").cast("int").alias("position"),
        date.alias("date"),
        F.col("day.temp.day").alias("temp"),
        F.col("day.temp.min").alias("min_temp"),
        F.col("day.temp.max").alias("max_temp"),
    )


def latest_payload_per_location(valid: DataFrame) -> DataFrame:
    """Each location's newest usable payload (greatest fetched_at, then payload_id)."""
    return latest_per_key(valid, ["location_id"], newest_payload_first())


def snapshot_days(valid: DataFrame, skip_days: int = SKIP_DAYS) -> DataFrame:
    """Days of each location's newest payload: the forecast snapshot."""
    return flatten_days(latest_payload_per_location(valid), skip_days)


def newest_day_per_location(days: DataFrame) -> DataFrame:
    """Per ``(location_id, date)``, the day from the newest payload that forecast it."""
    return latest_per_key(days, ["location_id", "date"], newest_payload_first())


def revision_spread(days: DataFrame) -> DataFrame:
    """How the forecasts of each location and date changed across payloads.

    ``days`` must hold one row per (payload_id, position). Returns
    ``location_id, date, forecasts, first_fetched, last_fetched, temp_low,
    temp_high, final_temp``; ``final_temp`` comes from the newest payload.
    """
    newest = F.struct(F.col("fetched_at"), F.col("payload_id"), F.col("temp"))
    return days.groupBy("location_id", "date").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.min("temp").alias("temp_low"),
        F.max("temp").alias("temp_high"),
        F.max(newest)["temp"].alias("final_temp"),
    )


def accuracy_by_lead(days: DataFrame) -> DataFrame:
    """Forecast error against the final forecast of each date, by lead time in days.

    ``days`` must hold one row per (payload_id, position). The final
    forecast of a (location_id, date) is the newest payload's, found with
    the partial top-1 and joined back on the key; one row per key on that
    side means a busy key never multiplies rows, and AQE can split it.
    ``lead_days`` is the date minus the fetch day. Returns ``lead_days,
    forecasts, mean_abs_error, max_abs_error``.
    """
    final = newest_day_per_location(days).select("location_id", "date", F.col("temp").alias("final_temp"))
    errors = days.join(final, ["location_id", "date"]).select(
        F.datediff("date", F.to_date("fetched_at")).alias("lead_days"),
        F.abs(F.col("temp") - F.col("final_temp")).alias("abs_error"),
    )
    return errors.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.max("abs_error").alias("max_abs_error"),
    )


LATE_AFTER_SECONDS = 3600.0  # a payload landing more than an hour after its fetch is late


def landing_report(payloads: DataFrame) -> DataFrame:
    """Per location and fetch day: landed rows, payloads, usable payloads, late arrivals, worst delay.

    ``payloads`` needs ``arrived_at`` besides the payload columns and body.
    Copies of a payload collapse first in a partial aggregate per
    ``payload_id`` (so a payload landed many times is one row per partition
    before the shuffle), then the payloads are counted per location and day.
    """
    status = payload_status(parse_body("body"), "body")
    delay = F.expr("CAST(CAST(arrived_at - fetched_at AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    per_payload = payloads.select(*PAYLOAD_COLUMNS, delay.alias("delay"), (status == OK).alias("usable")).groupBy(
        "payload_id"
    ).agg(
        F.first("location_id").alias("location_id"),
        F.first("fetched_at").alias("fetched_at"),
        F.first("delay").alias("delay"),
        F.first("usable").alias("usable"),
        F.count(F.lit(1)).alias("copies"),
    )
    return per_payload.groupBy("location_id", F.to_date("fetched_at").alias("fetch_day")).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("payloads"),
        F.count_if("usable").alias("usable"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late"),
        (F.max("delay") / F.lit(60.0)).alias("max_delay_minutes"),
    )


def fetch_gaps(payloads: DataFrame) -> DataFrame:
    """Per location: hourly slots from its first to its last fetch, how many saw a fetch, how many none.

    Every landed payload counts as a fetch, usable or not; copies share their
    fetch hour. One aggregate per location (the distinct hours are counted in
    Spark's two-phase distinct aggregate, partial before each shuffle).
    """
    # Hours are numbered by calendar day, so the session's time zone plays no part.
    hour = F.unix_date(F.to_date("fetched_at")) * 24 + F.hour("fetched_at")
    per_location = payloads.groupBy("location_id").agg(
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.min(hour).alias("_first_hour"),
        F.max(hour).alias("_last_hour"),
        F.count_distinct(hour).alias("fetched_hours"),
    )
    expected = (F.col("_last_hour") - F.col("_first_hour") + F.lit(1)).cast("bigint")
    return per_location.select(
        "location_id",
        "first_fetched",
        "last_fetched",
        expected.alias("expected_hours"),
        F.col("fetched_hours").cast("bigint").alias("fetched_hours"),
        (expected - F.col("fetched_hours")).cast("bigint").alias("missing_hours"),
    )
