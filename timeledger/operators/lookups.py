"""Lookups over the stored event table: ranges, days, years, ids, categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from timeledger.functions import text as X
from timeledger.functions import times as TM
from timeledger.operators.categories import small_categories
from timeledger.operators.distribute import with_row_numbers
from timeledger.operators.timezones import overlaps_window
from timeledger.plans.reports import events_in_range
from timeledger.schemas import EVENT_LOOKUP_COLUMNS


def events_on_day(events: DataFrame, day: dt.date) -> DataFrame:
    """Events whose UTC start falls on ``day``, deleted ones included."""
    lo, hi = TM.day_bounds(day)
    return events.where(TM.in_range("start_date", lo, hi))


def events_in_year(events: DataFrame, year: int) -> DataFrame:
    lo, hi = TM.year_bounds(year)
    return events.where(TM.in_range("start_date", lo, hi))


def events_since(events: DataFrame, ts: dt.datetime) -> DataFrame:
    return events.where(F.col("start_date") >= TM.ntz(ts))


def events_by_category(events: DataFrame, categories: DataFrame, links: DataFrame, category: str,
                       user_email: str | None = None) -> DataFrame:
    """Events linked to a category named like ``category`` (case and trailing spaces ignored).

    Optionally only one mailbox (compared without case). Deleted ones included.
    """
    key = category.rstrip(" ").lower()
    matching = small_categories(categories.where(X.name_key("name") == F.lit(key)).select("category_id"))
    linked = links.join(matching, "category_id", "left_semi").select("event_id")
    hits = events.join(linked, "event_id", "left_semi")
    if user_email is not None:
        hits = hits.where(F.lower("user_email") == F.lit(user_email.lower()))
    return hits


def check_get_events_args(start: dt.date | None, end: dt.date | None, category: str | None) -> None:
    """A category needs nothing else; otherwise both dates, end not before start."""
    if category is None:
        if start is None or end is None:
            raise ValueError("Must provide either date range or category")
        if end < start:
            raise ValueError("End date must be after start date")


def get_events(events: DataFrame, categories: DataFrame, links: DataFrame,
               start: dt.date | None = None, end: dt.date | None = None,
               category: str | None = None, user_email: str | None = None) -> DataFrame:
    """Public lookup: by category when given (dates ignored), else by date range.

    Arguments are checked before any data is read.
    """
    check_get_events_args(start, end, category)
    if category is not None:
        found = events_by_category(events, categories, links, category, user_email)
    else:
        lo = dt.datetime(start.year, start.month, start.day)
        hi = dt.datetime(end.year, end.month, end.day)
        found = events_in_range(events, lo, hi)
        if user_email is not None:
            found = found.where(F.lower("user_email") == F.lit(user_email.lower()))
    return found.select(*EVENT_LOOKUP_COLUMNS).orderBy("start_date", "event_id")


def events_matching(events: DataFrame, prefix: str, owner: str) -> DataFrame:
    """Events whose id starts with ``prefix`` (case-sensitive) or that ``owner`` holds.

    match_kind is 'prefix' whenever the id matches, else 'owner'.
    """
    by_prefix = F.col("event_id").startswith(prefix)
    return events.where(by_prefix | (F.col("user_email") == owner)).select(
        "event_id", "user_email",
        F.when(by_prefix, F.lit("prefix")).otherwise(F.lit("owner")).alias("match_kind"))


def calendar_view(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Each mailbox's events overlapping its own window, ordered by mailbox and start.

    ``windows`` has one row per mailbox (user_email, window_start, window_end),
    so the join is an equi-join on user_email with an overlap condition.
    """
    w = windows.select("user_email", "window_start", "window_end")
    return (events.select("user_email", "event_id", "start_date", "end_date")
            .join(w, "user_email").where(overlaps_window())
            .orderBy("user_email", "start_date", "event_id"))


def first_event_dates(events: DataFrame, lo: dt.datetime, hi: dt.datetime, n: int = 5) -> DataFrame:
    """The first ``n`` distinct UTC start dates of events inside [lo, hi]."""
    days = events_in_range(events, lo, hi).select(F.col("start_date").cast("date").alias("start_day"))
    return days.distinct().orderBy("start_day").limit(n)


def events_by_start(events: DataFrame) -> DataFrame:
    """Every event with its 1-based position by (start_date, event_id)."""
    ranked = with_row_numbers(events.select("event_id", "start_date"),
                              [F.col("start_date").asc_nulls_first(), F.col("event_id")], "rank")
    return ranked.select("rank", "event_id", "start_date")


def upcoming_per_user(events: DataFrame, now: dt.datetime, days: int = 7, per_user: int = 5) -> DataFrame:
    """Up to ``per_user`` earliest live events per mailbox overlapping [now, now + days).

    The rank filter lets Spark keep only the first rows per mailbox in each
    task before the shuffle, so a busy mailbox moves few rows.
    """
    lo, hi = TM.ntz(now), TM.ntz(now + dt.timedelta(days=days))
    candidates = events.where(~F.col("is_deleted") & (F.col("start_date") < hi) & (F.col("end_date") > lo))
    w = Window.partitionBy("user_email").orderBy("start_date", "event_id")
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_user)
    subject = F.when(F.col("subject").isNull() | (F.col("subject") == ""), F.lit(X.NO_SUBJECT)).otherwise(F.col("subject"))
    return ranked.select("user_email", F.col("rank").cast("int"), "event_id", subject.alias("subject"),
                         "start_date", "end_date")


def to_calendar_date(events: DataFrame) -> DataFrame:
    return events.select("event_id", F.col("start_date").cast("date").alias("start_day"),
                         F.col("end_date").cast("date").alias("end_day"))


# --- reference SQL (DuckDB, over views named as the tables) used to test these lookups ---

LIVE_EVENTS_SQL = "SELECT * FROM calendar_event WHERE NOT is_deleted"

EVENTS_IN_RANGE_SQL = """
SELECT event_id, user_email, user_name, subject, description, start_date, end_date, last_modified, is_deleted
FROM calendar_event WHERE start_date >= TIMESTAMP '2026-01-15' AND end_date <= TIMESTAMP '2026-01-16'
ORDER BY start_date, event_id
"""

EVENTS_ON_DAY_SQL = """
SELECT event_id, user_email, subject, start_date, end_date, is_deleted FROM calendar_event
WHERE CAST(start_date AS DATE) = DATE '2026-01-15'
"""

EVENTS_IN_YEAR_SQL = """
SELECT event_id, user_email, start_date, end_date, is_deleted FROM calendar_event WHERE year(start_date) = 2025
"""

EVENTS_SINCE_SQL = "SELECT * FROM calendar_event WHERE start_date >= TIMESTAMP '2026-01-15'"

EVENTS_BY_CATEGORY_SQL = """
SELECT event_id, user_email, subject, start_date, end_date, is_deleted FROM calendar_event
WHERE event_id IN (SELECT l.event_id FROM calendar_event_calendar_category l JOIN calendar_category c USING (category_id)
                   WHERE lower(rtrim(c.name, ' ')) = '[activity] meetings')
"""

GET_EVENTS_SQL = """
SELECT event_id, user_email, user_name, subject, description, start_date, end_date, last_modified, is_deleted
FROM calendar_event
WHERE start_date >= TIMESTAMP '2026-01-01' AND end_date <= TIMESTAMP '2026-01-31'
  AND lower(user_email) = 'planning.board@corp.example.com'
ORDER BY start_date, event_id
"""

EVENTS_MATCHING_SQL = """
SELECT event_id, user_email, CASE WHEN starts_with(event_id, 'AAMkAGQ') THEN 'prefix' ELSE 'owner' END AS match_kind
FROM calendar_event WHERE starts_with(event_id, 'AAMkAGQ') OR user_email = 'Planning.Board@corp.example.com'
"""

FIRST_EVENT_DATES_SQL = """
SELECT DISTINCT CAST(start_date AS DATE) AS start_day FROM calendar_event
WHERE start_date >= TIMESTAMP '2025-10-01 00:00:00' AND end_date <= TIMESTAMP '2025-12-31 23:59:59'
ORDER BY start_day LIMIT 5
"""

EVENTS_BY_START_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, event_id) AS BIGINT) AS rank, event_id, start_date
FROM calendar_event
"""

UPCOMING_PER_USER_SQL = """
SELECT user_email, CAST(rank AS INT) AS rank, event_id,
       CASE WHEN subject IS NULL OR subject = '' THEN 'No Subject' ELSE subject END AS subject, start_date, end_date
FROM (SELECT *, row_number() OVER (PARTITION BY user_email ORDER BY start_date, event_id) AS rank
      FROM calendar_event
      WHERE NOT is_deleted AND start_date < TIMESTAMP '2026-01-19 07:00:00' AND end_date > TIMESTAMP '2026-01-12 07:00:00')
WHERE rank <= 5
"""

TO_CALENDAR_DATE_SQL = """
SELECT event_id, CAST(start_date AS DATE) AS start_day, CAST(end_date AS DATE) AS end_day FROM calendar_event
"""
