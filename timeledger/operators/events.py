"""Changes to the stored event table: merge a batch, soft and hard deletes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from timeledger.functions import times as TM
from timeledger.operators.timezones import DEFAULT_SYNC_DAYS, overlaps_window, zone_ctes
from timeledger.schemas import EVENT_COLUMNS
from timeledger.sources.landed import LANDED_CTES

# Columns a batch version overwrites unconditionally.
PAYLOAD = ["user_email", "user_name", "subject", "description", "start_date", "end_date", "last_modified"]


def upsert_events(events: DataFrame, batch: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge a batch (one row per event id) into the event table on event_id.

    A batch id takes every payload column from the batch, even when null or
    older, is revived (is_deleted false), keeps its stored created_at (as_of
    when new) and gets updated_at = as_of. Other rows stay unchanged. A batch
    column ``merged_at`` takes the place of as_of row by row.
    """
    old = events.alias("o")
    clock = F.col("merged_at") if "merged_at" in batch.columns else TM.ntz(as_of)
    new = batch.select("event_id", *PAYLOAD, clock.alias("_now")).withColumn("_in_batch", F.lit(True)).alias("n")
    merged = old.join(new, "event_id", "full_outer")
    in_batch = F.col("n._in_batch").isNotNull()
    now = F.col("n._now")
    cols = [F.col("event_id")]
    cols += [F.when(in_batch, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in PAYLOAD]
    cols += [
        F.when(in_batch, F.lit(False)).otherwise(F.col("o.is_deleted")).alias("is_deleted"),
        F.when(in_batch, F.coalesce(F.col("o.created_at"), now)).otherwise(F.col("o.created_at")).alias("created_at"),
        F.when(in_batch, now).otherwise(F.col("o.updated_at")).alias("updated_at"),
    ]
    return merged.select(*cols).select(*EVENT_COLUMNS)


def mark_events_deleted(events: DataFrame, requested_ids: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Soft delete: requested rows (exact id) get is_deleted and updated_at = as_of.

    Requests for unknown ids add nothing; repeated requests count once.
    """
    hit = requested_ids.select("event_id").distinct().withColumn("_hit", F.lit(True))
    marked = events.join(hit, "event_id", "left")
    is_hit = F.col("_hit").isNotNull()
    return marked.withColumns({
        "is_deleted": F.when(is_hit, F.lit(True)).otherwise(F.col("is_deleted")),
        "updated_at": F.when(is_hit, TM.ntz(as_of)).otherwise(F.col("updated_at")),
    }).select(*EVENT_COLUMNS)


def doomed_events(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Ids of soft-deleted events that ended before the cutoff."""
    return events.where(F.col("is_deleted") & (F.col("end_date") < TM.ntz(cutoff))).select("event_id")


def purge_events_cascade(events: DataFrame, links: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Hard delete: remove doomed events and, with them, their links.

    Categories are never removed. Returns (events, links).
    """
    doomed = doomed_events(events, cutoff)
    return events.join(doomed, "event_id", "left_anti"), links.join(doomed, "event_id", "left_anti")


def detect_deleted_events(events: DataFrame, latest_fetches: DataFrame, returned_ids: DataFrame) -> DataFrame:
    """Live events inside a mailbox's window that its latest complete fetch no longer returns.

    latest_fetches: user_email, fetch_seq, window_start, window_end (one row
    per mailbox). returned_ids: user_email, event_id of every raw event of
    that fetch, rejected ones included. Columns: event_id, user_email, fetch_seq.
    """
    live = events.where(~F.col("is_deleted")).select("event_id", "user_email", "start_date", "end_date")
    in_window = live.join(latest_fetches, "user_email").where(overlaps_window())
    gone = in_window.join(returned_ids, ["user_email", "event_id"], "left_anti")
    return gone.select("event_id", "user_email", "fetch_seq")


# --- reference SQL (DuckDB, over views named as the tables) used to test these operators ---

MARK_EVENTS_DELETED_SQL = """
SELECT e.event_id, e.user_email, e.user_name, e.subject, e.description, e.start_date, e.end_date, e.last_modified,
       e.is_deleted OR r.event_id IS NOT NULL AS is_deleted, e.created_at,
       CASE WHEN r.event_id IS NULL THEN e.updated_at ELSE TIMESTAMP '2026-01-12 07:00:00' END AS updated_at
FROM calendar_event e LEFT JOIN (SELECT DISTINCT event_id FROM deletion_requests) r ON r.event_id = e.event_id
"""

PURGE_EVENTS_CASCADE_SQL = """
SELECT * FROM calendar_event_calendar_category
WHERE event_id NOT IN (SELECT event_id FROM calendar_event WHERE is_deleted AND end_date < TIMESTAMP '2025-07-01')
"""


def _detect_deleted_events_sql() -> str:
    first, last = DEFAULT_SYNC_DAYS
    return f"""
WITH {LANDED_CTES}, {zone_ctes(first, last)},
  ends AS (
    SELECT user_email, fetch_seq, min(page_no) FILTER (WHERE len(responses[1].body.value) = 0) AS last_page
    FROM kept GROUP BY user_email, fetch_seq),
  complete AS (
    SELECT k.user_email, k.fetch_seq FROM ends k
    WHERE k.last_page IS NOT NULL
      AND (SELECT count(*) FROM kept p WHERE p.user_email = k.user_email AND p.fetch_seq = k.fetch_seq
                                         AND p.page_no <= k.last_page) = k.last_page),
  latest AS (SELECT user_email, max(fetch_seq) AS fetch_seq FROM complete GROUP BY user_email),
  latest_windows AS (
    SELECT l.user_email, l.fetch_seq,
           timezone('UTC', timezone(coalesce(r.iana, 'UTC'), TIMESTAMP '{first} 00:00:00')) AS window_start,
           timezone('UTC', timezone(coalesce(r.iana, 'UTC'), TIMESTAMP '{last} 00:00:00' + INTERVAL 1 DAY)) AS window_end
    FROM latest l LEFT JOIN resolved r USING (user_email)),
  returned AS (
    SELECT DISTINCT r.user_email, r.raw.id AS event_id FROM raw_events r JOIN latest l USING (user_email, fetch_seq)
    WHERE r.raw.id IS NOT NULL)
SELECT e.event_id, e.user_email, w.fetch_seq FROM calendar_event e JOIN latest_windows w USING (user_email)
WHERE NOT e.is_deleted AND e.start_date < w.window_end AND e.end_date > w.window_start
  AND NOT EXISTS (SELECT 1 FROM returned r WHERE r.user_email = e.user_email AND r.event_id = e.event_id)"""


DETECT_DELETED_EVENTS_SQL = _detect_deleted_events_sql()
