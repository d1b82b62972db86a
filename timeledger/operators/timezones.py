"""Mailboxes to sync, their zones and their sync windows in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from timeledger.functions import text as X
from timeledger.functions import times as TM
from timeledger.settings import DEFAULT_RUN
from timeledger.sources.landed import LANDED_CTES, scan_mailbox_settings, scan_users, valid_zone_map

# Fixed override applied before the zone map: this Windows name is read as
# Amsterdam time rather than the map's default for it.
ZONE_OVERRIDES = {"W. Europe Standard Time": "Europe/Amsterdam"}


def users_with_mail(directory_pages: DataFrame) -> DataFrame:
    """Mailboxes to sync: listed users with a non-empty mail, one row per mail.

    When a mail is listed twice, the first listing (listing_id, page_no, pos)
    wins. Columns: mail, id, display_name, label.
    """
    users = scan_users(directory_pages).where(F.col("mail").isNotNull() & (F.col("mail") != ""))
    first = users.groupBy("mail").agg(
        F.min_by(F.struct("id", "displayName"), F.struct("listing_id", "page_no", "pos")).alias("u")
    )
    display = F.coalesce(F.col("u.displayName"), F.lit(X.NO_NAME))
    return first.select(
        "mail", F.col("u.id").alias("id"), display.alias("display_name"),
        F.concat(display, F.lit(" ("), F.col("mail"), F.lit(")")).alias("label"),
    )


def _override(windows_zone: Column) -> Column:
    expr = None
    for name, zone in ZONE_OVERRIDES.items():
        expr = (F.when(windows_zone == name, F.lit(zone)) if expr is None
                else expr.when(windows_zone == name, F.lit(zone)))
    return expr


def resolve_zones(mailboxes: DataFrame, mailbox_settings: DataFrame, zone_map: DataFrame,
                  default_tz: str) -> DataFrame:
    """IANA zone per mailbox (column user_email): override, zone map, then default.

    Columns: user_email, windows_zone, iana.
    """
    current = scan_mailbox_settings(mailbox_settings).withColumnRenamed("time_zone", "windows_zone")
    zones = valid_zone_map(zone_map)
    resolved = (
        mailboxes.join(current, "user_email", "left")
        .join(zones, "windows_zone", "left")
    )
    iana = F.coalesce(_override(F.col("windows_zone")), F.col("iana"), F.lit(default_tz))
    return resolved.select("user_email", "windows_zone", iana.alias("iana"))


def resolve_user_timezone(directory_pages: DataFrame, mailbox_settings: DataFrame,
                          zone_map: DataFrame, default_tz: str) -> DataFrame:
    """IANA zone for every mailbox of ``users_with_mail``."""
    mailboxes = users_with_mail(directory_pages).select(F.col("mail").alias("user_email"))
    return resolve_zones(mailboxes, mailbox_settings, zone_map, default_tz)


def sync_window(centre: dt.date, radius_days: int) -> tuple[dt.date, dt.date]:
    """First and last local day of a sync: centre ± radius, inclusive."""
    return centre - dt.timedelta(days=radius_days), centre + dt.timedelta(days=radius_days)


def check_range(first_day: dt.date, last_day: dt.date) -> None:
    if last_day < first_day:
        raise ValueError("End date must be after start date")


def with_utc_window(zoned: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Add window_start, window_end: local midnight of the first day and of
    the day after the last, as UTC instants, in each row's ``iana`` zone."""
    check_range(first_day, last_day)
    zone = F.col("iana")
    return zoned.withColumns({
        "window_start": TM.local_midnight_utc(first_day, zone),
        "window_end": TM.local_midnight_utc(last_day + dt.timedelta(days=1), zone),
    })


def user_utc_window(resolved: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Columns: user_email, iana, window_start, window_end."""
    return with_utc_window(resolved.select("user_email", "iana"), first_day, last_day)


def format_window(windows: DataFrame) -> DataFrame:
    """Service-style text of each window bound. Columns: user_email, start_text, end_text."""
    return windows.select(
        "user_email",
        TM.service_text("window_start").alias("start_text"),
        TM.service_text("window_end").alias("end_text"),
    )


def overlaps_window(start: str = "start_date", end: str = "end_date") -> Column:
    """An event overlaps its mailbox's window (start < window end, end > window start)."""
    return (F.col(start) < F.col("window_end")) & (F.col(end) > F.col("window_start"))


# --- reference SQL (DuckDB, over views named as the tables) used to test these operators ---

def zone_ctes(first_day: dt.date, last_day: dt.date, default_tz: str = "UTC") -> str:
    """Mailboxes, their zones and their UTC windows; builds on LANDED_CTES."""
    after = last_day + dt.timedelta(days=1)
    return f"""
  mailboxes AS (
    SELECT mail, id, coalesce(displayName, 'No Name') AS display_name,
           coalesce(displayName, 'No Name') || ' (' || mail || ')' AS label
    FROM scanned_users WHERE mail IS NOT NULL AND mail <> ''
    QUALIFY row_number() OVER (PARTITION BY mail ORDER BY listing_id, page_no, pos) = 1),
  current_zone AS (
    SELECT user_email, timeZone AS time_zone FROM mailbox_settings
    QUALIFY row_number() OVER (PARTITION BY user_email ORDER BY fetched_at DESC, timeZone DESC NULLS LAST) = 1),
  zones AS (
    SELECT other AS windows_zone, split_part(type, ' ', 1) AS iana FROM zone_map WHERE territory = '001'
    QUALIFY row_number() OVER (PARTITION BY other ORDER BY pos) = 1),
  resolved AS (
    SELECT m.mail AS user_email, s.time_zone AS windows_zone,
           CASE WHEN s.time_zone = 'W. Europe Standard Time' THEN 'Europe/Amsterdam'
                ELSE coalesce(z.iana, '{default_tz}') END AS iana
    FROM mailboxes m LEFT JOIN current_zone s ON s.user_email = m.mail
    LEFT JOIN zones z ON z.windows_zone = s.time_zone),
  windows AS (
    SELECT user_email, iana,
           timezone('UTC', timezone(iana, TIMESTAMP '{first_day} 00:00:00')) AS window_start,
           timezone('UTC', timezone(iana, TIMESTAMP '{after} 00:00:00')) AS window_end
    FROM resolved)"""


def _with_zones(first_day: dt.date, last_day: dt.date, select: str) -> str:
    return f"WITH {LANDED_CTES}, {zone_ctes(first_day, last_day)} {select}"


# First and last local day of the default run's sync window.
DEFAULT_SYNC_DAYS = sync_window(DEFAULT_RUN.centre, DEFAULT_RUN.radius_days)

USERS_WITH_MAIL_SQL = _with_zones(*DEFAULT_SYNC_DAYS, "SELECT * FROM mailboxes")
SYNC_WINDOW_SQL = _with_zones(*DEFAULT_SYNC_DAYS, f"""
SELECT mail AS user_email, DATE '{DEFAULT_SYNC_DAYS[0]}' AS first_day, DATE '{DEFAULT_SYNC_DAYS[1]}' AS last_day,
       {(DEFAULT_SYNC_DAYS[1] - DEFAULT_SYNC_DAYS[0]).days + 1} AS days FROM mailboxes""")
RESOLVE_USER_TIMEZONE_SQL = _with_zones(*DEFAULT_SYNC_DAYS, "SELECT * FROM resolved")
USER_UTC_WINDOW_SQL = _with_zones(*DEFAULT_SYNC_DAYS, "SELECT * FROM windows")
FORMAT_TIMES_SQL = _with_zones(*DEFAULT_SYNC_DAYS, """
SELECT user_email, strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z') AS start_text,
       strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z') AS end_text FROM windows""")
CALENDAR_VIEW_SQL = _with_zones(dt.date(2026, 1, 15), dt.date(2026, 1, 15), """
SELECT e.user_email, e.event_id, e.start_date, e.end_date, w.window_start, w.window_end
FROM calendar_event e JOIN windows w ON e.user_email = w.user_email
WHERE e.start_date < w.window_end AND e.end_date > w.window_start
ORDER BY e.user_email, e.start_date, e.event_id""")
