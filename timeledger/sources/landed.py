"""Scans of landed service responses.

The calendar service is paged: a directory listing and each mailbox's event
fetch arrive as numbered pages. These scans turn landed pages into rows and
apply the service's failure rules, without a driver-side loop over users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from timeledger.operators.distribute import ZONE_BROADCAST_ROWS, broadcast_if_small

FETCH_KEY = ["user_email", "fetch_seq"]
PAGE_KEY = ["user_email", "fetch_seq", "page_no"]
BROADCAST_KEYS = 200_000  # keys of pages or fetches, about 50 bytes each
# Order in which raw events arrived; the last arrival of an id wins a merge.
ARRIVAL_ORDER = ["fetch_seq", "user_email", "page_no", "pos"]


# --- directory ---------------------------------------------------------------

def scan_users(directory_pages: DataFrame) -> DataFrame:
    """User rows of every counted directory page.

    A listing's pages count up to, not including, its first non-200 page;
    later pages of that listing are ignored even when they succeeded.
    Columns: listing_id, page_no, pos, id, displayName, mail, userPrincipalName.
    """
    pages = directory_pages.dropDuplicates(["listing_id", "page_no"])
    # One row per listing: small next to the pages, joined back on listing_id.
    first_failure = directory_pages.groupBy("listing_id").agg(
        F.min(F.when(F.col("status") != 200, F.col("page_no"))).alias("first_bad_page")
    )
    counted = (
        pages.join(first_failure, "listing_id")
        .where((F.col("status") == 200)
               & (F.col("first_bad_page").isNull() | (F.col("page_no") < F.col("first_bad_page"))))
    )
    return counted.select(
        "listing_id", "page_no", F.posexplode("value").alias("pos", "user")
    ).select(
        "listing_id", "page_no", F.col("pos").cast("int").alias("pos"),
        "user.id", "user.displayName", "user.mail", "user.userPrincipalName",
    )


# --- mailbox settings and zone map ---------------------------------------------

def scan_mailbox_settings(mailbox_settings: DataFrame) -> DataFrame:
    """Current Windows zone name per mailbox: the latest response wins.

    Ties on ``fetched_at`` go to the greatest zone text, nulls lowest.
    Columns: user_email, time_zone.
    """
    return mailbox_settings.groupBy("user_email").agg(
        F.max_by("timeZone", F.struct("fetched_at", "timeZone")).alias("time_zone")
    )


def scan_zone_map(zone_map: DataFrame) -> DataFrame:
    """Default IANA zone per Windows zone name (territory '001', first in document order).

    Columns: windows_zone, iana.
    """
    defaults = zone_map.where(F.col("territory") == "001")
    return defaults.groupBy(F.col("other").alias("windows_zone")).agg(
        F.substring_index(F.min_by("type", "pos"), " ", 1).alias("iana")
    )


def valid_zone_map(zone_map: DataFrame) -> DataFrame:
    """``scan_zone_map`` without ids Java does not know, broadcast after a size check.

    An unknown zone id would fail every conversion in a job, so it is
    dropped here and the mailbox falls back to the default zone.
    """
    zones = scan_zone_map(zone_map).where(
        F.expr("try_reflect('java.time.ZoneId', 'of', iana)").isNotNull()
    )
    return broadcast_if_small(zones, ZONE_BROADCAST_ROWS)


# --- event pages ----------------------------------------------------------------

def _page_failure(pages: DataFrame) -> Column:
    """Why a page fails, or null: an empty envelope or a non-200 status."""
    # Only the statuses are read: size("responses") would read every event body.
    # get() rather than [0]: Spark may evaluate the status ahead of the
    # emptiness check, and [0] fails on an empty list.
    statuses = F.col("responses.status")
    empty = statuses.isNull() | (F.size(statuses) == 0)
    status = F.get(statuses, 0)
    return (F.when(empty, F.lit("empty_envelope"))
            .when(status.isNull() | (status != 200), F.concat(F.lit("status_"), F.coalesce(status.cast("string"), F.lit("null")))))


def page_event_ids() -> Column:
    """Ids of a page's raw events; reads nothing else of them."""
    return F.get(F.col("responses.body"), 0)["value"]["id"]


def failed_fetches(event_pages: DataFrame) -> DataFrame:
    """Fetches dropped by the all-or-nothing rule, with the first bad page and why.

    Columns: user_email, fetch_seq, first_bad_page, reason, pages.
    """
    flagged = event_pages.select(*PAGE_KEY, _page_failure(event_pages).alias("failure"))
    per_fetch = flagged.groupBy(*FETCH_KEY).agg(
        F.min(F.when(F.col("failure").isNotNull(), F.col("page_no"))).alias("first_bad_page"),
        F.min_by("failure", F.when(F.col("failure").isNotNull(), F.col("page_no"))).alias("reason"),
        F.count(F.lit(1)).alias("pages"),
    )
    return per_fetch.where(F.col("first_bad_page").isNotNull())


def kept_pages(event_pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Landed pages of fetches without a bad page, exact copies removed.

    A landed page can be repeated, but repeats are exact copies. Without
    ``dedupe`` they are kept, for consumers that collapse repeats themselves.
    Only pages that have copies are shuffled, unless these or the bad fetches are very many.
    """
    failed = broadcast_if_small(failed_fetches(event_pages).select(*FETCH_KEY), BROADCAST_KEYS)
    pages = event_pages.join(failed, FETCH_KEY, "left_anti")
    if not dedupe:
        return pages
    repeated = event_pages.groupBy(*PAGE_KEY).count().where("count > 1").select(*PAGE_KEY)
    repeated = broadcast_if_small(repeated, BROADCAST_KEYS)
    return pages.join(repeated, PAGE_KEY, "left_anti").unionByName(pages.join(repeated, PAGE_KEY, "left_semi").dropDuplicates(PAGE_KEY))


def scan_event_pages(event_pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw events of every kept page, one row each (see ``kept_pages`` for ``dedupe``).

    Columns: user_email, fetch_seq, fetched_at, page_no, pos, raw (struct).
    """
    pages = kept_pages(event_pages, dedupe)
    return pages.select(
        *PAGE_KEY[:2], "fetched_at", "page_no",
        F.posexplode(F.get(F.col("responses"), 0)["body"]["value"]).alias("pos", "raw"),
    ).withColumn("pos", F.col("pos").cast("int"))


def scan_event_times(event_pages: DataFrame) -> DataFrame:
    """Like ``scan_event_pages`` with all copies, but of each raw event only the texts of its start and end are read."""
    times = [F.get(F.col("responses.body"), 0)["value"][side]["dateTime"].alias(side) for side in ("start", "end")]
    text = lambda side: F.struct(F.col(f"times.{side}").alias("dateTime")).alias(side)
    return (kept_pages(event_pages, dedupe=False).select(*PAGE_KEY, *times)
            .select(*PAGE_KEY, F.posexplode(F.arrays_zip("start", "end")).alias("pos", "times"))
            .select(*PAGE_KEY, F.col("pos").cast("int").alias("pos"), F.struct(text("start"), text("end")).alias("raw")))


def complete_fetches(event_pages: DataFrame) -> DataFrame:
    """Kept fetches whose pages 1..k all landed, page k ending the fetch.

    A fetch ends with a page whose value list is empty (not null).
    Columns: user_email, fetch_seq.
    """
    # Narrow rows first: repeated pages are removed on the key and size only.
    failed = failed_fetches(event_pages).select(*FETCH_KEY)
    pages = (event_pages.select(*PAGE_KEY, F.size(page_event_ids()).alias("n_events"))
             .dropDuplicates(PAGE_KEY).join(failed, FETCH_KEY, "left_anti"))
    # One row per fetch; small next to the pages it is joined back to.
    ends = pages.groupBy(*FETCH_KEY).agg(
        F.min(F.when(F.col("n_events") == 0, F.col("page_no"))).alias("last_page")
    ).where(F.col("last_page").isNotNull())
    landed = (
        pages.join(ends, FETCH_KEY)
        .where(F.col("page_no") <= F.col("last_page"))
        .groupBy(*FETCH_KEY, "last_page").agg(F.count(F.lit(1)).alias("n_pages"))
    )
    # Pages are unique per fetch, so k pages at or below page k means none is missing.
    return landed.where(F.col("n_pages") == F.col("last_page")).select(*FETCH_KEY)


# --- reference SQL (DuckDB, over views named as the tables) used to test these scans ---

# Common table expressions: page failures, failed and kept fetches, raw events,
# counted directory pages and their users.
LANDED_CTES = """
  page_flags AS (
    SELECT *, CASE WHEN responses IS NULL OR len(responses) = 0 THEN 'empty_envelope'
                   WHEN responses[1].status IS NULL OR responses[1].status <> 200
                   THEN 'status_' || coalesce(CAST(responses[1].status AS VARCHAR), 'null') END AS failure
    FROM event_pages),
  failed AS (
    SELECT user_email, fetch_seq, min(page_no) FILTER (WHERE failure IS NOT NULL) AS first_bad_page,
           arg_min(failure, page_no) FILTER (WHERE failure IS NOT NULL) AS reason, count(*) AS pages
    FROM page_flags GROUP BY user_email, fetch_seq
    HAVING min(page_no) FILTER (WHERE failure IS NOT NULL) IS NOT NULL),
  kept AS (
    SELECT DISTINCT ON (user_email, fetch_seq, page_no) p.* FROM event_pages p
    WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.user_email = p.user_email AND f.fetch_seq = p.fetch_seq)),
  raw_events AS (
    SELECT user_email, fetch_seq, fetched_at, page_no, CAST(unnest(range(len(v))) AS INT) AS pos, unnest(v) AS raw
    FROM (SELECT *, responses[1].body.value AS v FROM kept) WHERE v IS NOT NULL),
  dir_flags AS (
    SELECT listing_id, min(page_no) FILTER (WHERE status <> 200) AS first_bad FROM directory_pages GROUP BY listing_id),
  dir_pages AS (
    SELECT DISTINCT ON (listing_id, page_no) d.* FROM directory_pages d JOIN dir_flags f USING (listing_id)
    WHERE d.status = 200 AND (f.first_bad IS NULL OR d.page_no < f.first_bad)),
  scanned_users AS (
    SELECT listing_id, page_no, pos, u.id AS id, u.displayName AS displayName, u.mail AS mail,
           u.userPrincipalName AS userPrincipalName
    FROM (SELECT listing_id, page_no, CAST(unnest(range(len(value))) AS INT) AS pos, unnest(value) AS u
          FROM dir_pages WHERE value IS NOT NULL))"""

SCAN_USERS_SQL = f"WITH {LANDED_CTES} SELECT * FROM scanned_users"

FAILED_FETCHES_SQL = f"WITH {LANDED_CTES} SELECT * FROM failed"

SCAN_EVENT_PAGES_SQL = f"WITH {LANDED_CTES} SELECT * FROM raw_events"

SCAN_MAILBOX_SETTINGS_SQL = """
SELECT user_email, timeZone AS time_zone FROM mailbox_settings
QUALIFY row_number() OVER (PARTITION BY user_email ORDER BY fetched_at DESC, timeZone DESC NULLS LAST) = 1
"""

SCAN_ZONE_MAP_SQL = """
SELECT other AS windows_zone, split_part(type, ' ', 1) AS iana FROM zone_map WHERE territory = '001'
QUALIFY row_number() OVER (PARTITION BY other ORDER BY pos) = 1
"""
