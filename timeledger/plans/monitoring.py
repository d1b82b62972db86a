"""What a refresh did: state of the mailboxes' fetches, changed events, corrected hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from timeledger.operators.categories import distinct_links
from timeledger.operators.timezones import users_with_mail
from timeledger.plans.reports import DAY_OVERVIEW_SQL, OVERVIEW_KEY
from timeledger.plans.sync import DAY_OVERVIEW_AFTER_SYNC_SQL, synced_ctes
from timeledger.sources.landed import FETCH_KEY, LANDED_CTES, complete_fetches, failed_fetches

CONTENT_COLUMNS = ("description", "end_date", "is_deleted", "start_date", "subject", "user_email", "user_name")


def mailbox_sync_status(directory_pages: DataFrame, event_pages: DataFrame) -> DataFrame:
    """How the latest fetch of every listed mailbox went, and which complete one is its last.

    ``status`` is failed, complete, unfinished, or never for a mailbox without any landed page.
    Columns: user_email, fetch_seq, status, last_complete_seq, last_complete_at.
    """
    fetches = event_pages.groupBy(*FETCH_KEY).agg(F.max("fetched_at").alias("fetched_at"))
    outcome = (failed_fetches(event_pages).select(*FETCH_KEY, F.lit("failed").alias("outcome"))
               .union(complete_fetches(event_pages).select(*FETCH_KEY, F.lit("complete"))))
    judged = fetches.join(outcome, FETCH_KEY, "left").withColumn("outcome", F.coalesce("outcome", F.lit("unfinished")))
    complete = F.when(F.col("outcome") == "complete", F.col("fetch_seq"))
    per_mailbox = judged.groupBy("user_email").agg(
        F.max("fetch_seq").alias("fetch_seq"), F.max_by("outcome", "fetch_seq").alias("status"),
        F.max(complete).alias("last_complete_seq"), F.max_by("fetched_at", complete).alias("last_complete_at"))
    listed = users_with_mail(directory_pages).select(F.col("mail").alias("user_email"))
    return listed.join(per_mailbox, "user_email", "left").withColumn("status", F.coalesce("status", F.lit("never")))


def event_changes(events_before: DataFrame, links_before: DataFrame, events_after: DataFrame,
                  links_after: DataFrame) -> DataFrame:
    """Events that are new or differ in content, and in which columns.

    Audit times do not count, so an event written again unchanged gives no row. ``categories`` stands
    for another set of linked categories. Events that only ``events_before`` has give no row.
    Columns: event_id, user_email, change (added or changed), changed_columns.
    """
    sides = (distinct_links(links_before).select("event_id", "category_id")
             .union(distinct_links(links_after).select("event_id", "category_id")))
    relinked = (sides.groupBy("event_id", "category_id").count().where("count = 1")
                .select("event_id").distinct().withColumn("relinked", F.lit(True)))
    before = events_before.select("event_id", F.struct(*CONTENT_COLUMNS).alias("old"))
    both = (events_after.select("event_id", *CONTENT_COLUMNS).join(before, "event_id", "left")
            .join(relinked, "event_id", "left"))
    differs = [F.when(F.col("relinked"), F.lit("categories"))]
    differs += [F.when(~F.col(c).eqNullSafe(F.col("old")[c]), F.lit(c)) for c in CONTENT_COLUMNS]
    is_new = F.col("old").isNull()
    changed = F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return (both.select("event_id", "user_email", F.when(is_new, "added").otherwise("changed").alias("change"),
                        changed.alias("changed_columns"))
            .where((F.col("change") == "added") | (F.size("changed_columns") > 0)))


def overview_corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the day overview whose minutes differ between two reports, or that only one of them has.

    Columns: the report's key, then minutes and hours before and after; null where a report has no such row.
    """
    rows = (before.withColumn("is_after", F.lit(False)).unionByName(after.withColumn("is_after", F.lit(True))))
    of = lambda column, is_after: F.max(F.when(F.col("is_after") == is_after, F.col(column)))
    # Grouping matches null organisers and activities, which a join on the key would not.
    sides = rows.groupBy(*OVERVIEW_KEY).agg(
        of("total_minutes", False).alias("minutes_before"), of("total_minutes", True).alias("minutes_after"),
        of("total_hours", False).alias("hours_before"), of("total_hours", True).alias("hours_after"))
    return sides.where(~F.col("minutes_before").eqNullSafe(F.col("minutes_after")))


# --- reference SQL (DuckDB, over views named as the tables) used to test these plans ---

MAILBOX_SYNC_STATUS_SQL = f"""
WITH {LANDED_CTES},
  pages AS (
    SELECT user_email, fetch_seq, page_no, bool_or(failure IS NOT NULL) AS bad, max(fetched_at) AS fetched_at,
           bool_or(len(responses[1].body.value) = 0) AS is_end
    FROM page_flags GROUP BY ALL),
  fetches AS (
    SELECT user_email, fetch_seq, bool_or(bad) AS bad, max(fetched_at) AS fetched_at,
           min(page_no) FILTER (WHERE is_end) AS last_page, list(page_no) AS page_nos
    FROM pages GROUP BY ALL),
  judged AS (
    SELECT *, CASE WHEN bad THEN 'failed'
                   WHEN last_page IS NOT NULL AND len(list_filter(page_nos, lambda n: n <= last_page)) = last_page THEN 'complete'
                   ELSE 'unfinished' END AS status
    FROM fetches),
  mails AS (SELECT DISTINCT mail AS user_email FROM scanned_users WHERE mail <> '')
SELECT m.user_email, l.fetch_seq, coalesce(l.status, 'never') AS status,
       c.fetch_seq AS last_complete_seq, c.fetched_at AS last_complete_at
FROM mails m
LEFT JOIN (SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY user_email ORDER BY fetch_seq DESC) = 1) l USING (user_email)
LEFT JOIN (SELECT * FROM judged WHERE status = 'complete'
           QUALIFY row_number() OVER (PARTITION BY user_email ORDER BY fetch_seq DESC) = 1) c ON c.user_email = m.user_email
"""

SYNC_CHANGES_SQL = f"""
WITH {synced_ctes()},
  old_sets AS (SELECT event_id, list_sort(list(DISTINCT category_id)) AS ids FROM calendar_event_calendar_category GROUP BY event_id),
  new_sets AS (SELECT event_id, list_sort(list(DISTINCT category_id)) AS ids FROM relinked GROUP BY event_id),
  compared AS (
    SELECT n.event_id, n.user_email, o.event_id IS NULL AS is_new, list_filter([
      CASE WHEN a.ids IS DISTINCT FROM b.ids THEN 'categories' END,
      {", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in CONTENT_COLUMNS)}], lambda x: x IS NOT NULL) AS names
    FROM merged_events n LEFT JOIN calendar_event o USING (event_id)
    LEFT JOIN old_sets a ON a.event_id = n.event_id LEFT JOIN new_sets b ON b.event_id = n.event_id)
SELECT event_id, user_email, CASE WHEN is_new THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN is_new THEN [] ELSE names END AS changed_columns
FROM compared WHERE is_new OR len(names) > 0
"""


def _overview_corrections_sql() -> str:
    same = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in OVERVIEW_KEY)
    either = ", ".join(f"CASE WHEN a.total_minutes IS NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in OVERVIEW_KEY)
    return f"""
SELECT {either}, b.total_minutes AS minutes_before, a.total_minutes AS minutes_after,
       b.total_hours AS hours_before, a.total_hours AS hours_after
FROM ({DAY_OVERVIEW_SQL}) b FULL OUTER JOIN ({DAY_OVERVIEW_AFTER_SYNC_SQL}) a ON {same}
WHERE a.total_minutes IS DISTINCT FROM b.total_minutes"""


OVERVIEW_CORRECTIONS_SQL = _overview_corrections_sql()
