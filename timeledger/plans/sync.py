"""The whole refresh: merge landed pages of all mailboxes into the stored tables.

One plan covers every mailbox; there is no loop over users. Steps:

1. mailboxes to sync (directory), their zones and UTC windows;
2. raw events of kept fetches, normalised and validated (rejects go to a
   quarantine table with the first failing rule);
3. the batch: valid events of listed mailboxes that overlap their window,
   the last arrival per event id;
4. event merge, insert-only category merge, link replacement for batch events;
5. all three tables written together as one committed version.

A state remembers which landed pages it has taken and which arrival each merged event
came from. The next refresh takes only the other pages, so an event that was deleted
or purged after its page landed does not come back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from timeledger.operators import categories as C
from timeledger.operators.distribute import broadcast_if_small, key_filter, split_listed
from timeledger.operators.events import (
    detect_deleted_events, doomed_events, mark_events_deleted, purge_events_cascade, upsert_events,
)
from timeledger.operators.ingest import (
    checked_events, ingest_ctes, ingest_event_pages, last_arrival_events, split_checked,
)
from timeledger.operators.links import link_event_categories
from timeledger.operators.timezones import (
    DEFAULT_SYNC_DAYS, check_range, overlaps_window, resolve_user_timezone, sync_window, user_utc_window,
    with_utc_window, zone_ctes,
)
from timeledger.plans.reports import DAY_OVERVIEW_SQL
from timeledger.schemas import EVENT_PAGES
from timeledger.settings import RunSettings
from timeledger.sources.landed import (
    ARRIVAL_ORDER, FETCH_KEY, LANDED_CTES, PAGE_KEY, complete_fetches, failed_fetches, page_event_ids,
)
from timeledger.sources.storage import LAYOUT_COLUMN, NULL_MONTH, DerivedTable, MonthRows, StateStore, month_part, row_month
from timeledger.sources.tables import CalendarTables, read_landed, read_stored


# Records of a state: the landed pages taken, and the arrival of each merged event.
TAKEN_PAGES, MERGED_EVENTS = "taken_pages", "merged_events"
TAKEN_SCHEMA = T.StructType([EVENT_PAGES[name] for name in PAGE_KEY])
MERGED_SCHEMA = T.StructType([T.StructField("event_id", T.StringType()), *(EVENT_PAGES[name] for name in ARRIVAL_ORDER[:3]),
                              T.StructField("pos", T.IntegerType())])
BROADCAST_PAGES = 200_000  # page keys of about 50 bytes
BROADCAST_IDS = 200_000  # event ids of about 50 bytes
BROADCAST_MAILBOXES = 500_000  # addresses with two instants, about 60 bytes
TASK_ROWS = 500_000  # merged events that one task writes


class LandedInputs(NamedTuple):
    directory_pages: DataFrame
    mailbox_settings: DataFrame
    zone_map: DataFrame
    event_pages: DataFrame


def read_landed_inputs(spark: SparkSession, folder: str) -> LandedInputs:
    return LandedInputs(*(read_landed(spark, folder, n) for n in LandedInputs._fields))


class SyncResult(NamedTuple):
    tables: CalendarTables
    batch: DataFrame        # last arrival per event id, with its categories
    quarantine: DataFrame   # rejected raw events with their reason


def mailbox_windows(landed: LandedInputs, settings: RunSettings, first_day: dt.date | None = None,
                    last_day: dt.date | None = None) -> DataFrame:
    """UTC window of every mailbox to sync. Columns: user_email, iana, window_start, window_end."""
    lo, hi = sync_window(settings.centre, settings.radius_days)
    lo, hi = first_day or lo, last_day or hi
    check_range(lo, hi)
    zones = resolve_user_timezone(landed.directory_pages, landed.mailbox_settings, landed.zone_map,
                                  settings.default_tz)
    return user_utc_window(zones, lo, hi)


def windowed_events(valid: DataFrame, windows: DataFrame) -> DataFrame:
    """Valid events of listed mailboxes that overlap their mailbox's window.

    ``windows`` holds one row per mailbox; it is broadcast up to a number of
    mailboxes, so that no event is shuffled. Beyond, both sides shuffle on
    user_email and skewed mailboxes are split by the skew-join handling.
    """
    w = broadcast_if_small(windows.select("user_email", "window_start", "window_end"), BROADCAST_MAILBOXES)
    return valid.join(w, "user_email").where(overlaps_window()).drop("window_start", "window_end")


def merge_categories(stored_categories: DataFrame, batch: DataFrame, as_of: dt.datetime):
    """Category merge of a batch: (new category table, wanted (event_id, category_id) pairs)."""
    staged = C.stage_event_categories(batch)
    categories = C.upsert_categories(stored_categories, C.distinct_staged_names(staged), as_of)
    return categories, C.wanted_links(staged, categories)


def merge_batch(stored: CalendarTables, batch: DataFrame, as_of: dt.datetime) -> CalendarTables:
    """Apply a batch (last arrival per event id) to the stored tables."""
    events = upsert_events(stored.events, batch, as_of)
    categories, wanted = merge_categories(stored.categories, batch, as_of)
    links = link_event_categories(stored.links, batch.select("event_id"), wanted, as_of)
    return CalendarTables(events, categories, links)


def plan_sync(landed: LandedInputs, stored: CalendarTables, settings: RunSettings,
              first_day: dt.date | None = None, last_day: dt.date | None = None) -> SyncResult:
    """Build (lazily, apart from numbering new categories) the refreshed tables."""
    windows = mailbox_windows(landed, settings, first_day, last_day)
    ingested = ingest_event_pages(landed.event_pages, settings.as_of)
    batch = last_arrival_events(windowed_events(ingested.valid, windows))
    return SyncResult(merge_batch(stored, batch, settings.as_of), batch, ingested.quarantine)


def deleted_in_latest_fetches(landed: LandedInputs, events: DataFrame, settings: RunSettings) -> DataFrame:
    """Stored live events inside a mailbox's window that its latest complete,
    successful fetch no longer returns. Columns: event_id, user_email, fetch_seq.

    Mailboxes with only failed or unfinished fetches give no rows. A mailbox
    that is not listed uses the default zone for its window. Returned ids
    include events that were rejected by validation.
    """
    latest = complete_fetches(landed.event_pages).groupBy("user_email").agg(F.max("fetch_seq").alias("fetch_seq"))
    listed = resolve_user_timezone(landed.directory_pages, landed.mailbox_settings, landed.zone_map,
                                   settings.default_tz).select("user_email", "iana")
    zoned = latest.join(listed, "user_email", "left").withColumn(
        "iana", F.coalesce("iana", F.lit(settings.default_tz)))
    lo, hi = sync_window(settings.centre, settings.radius_days)
    windows = with_utc_window(zoned, lo, hi)
    # Repeats of a page return the same ids; the anti join below ignores them.
    returned = (landed.event_pages.select("user_email", "fetch_seq", F.explode(page_event_ids()).alias("event_id"))
                .join(latest, ["user_email", "fetch_seq"], "left_semi")
                .select("user_email", "event_id").where(F.col("event_id").isNotNull()))
    return detect_deleted_events(events, windows, returned)


def pages_not_taken(event_pages: DataFrame, taken: DataFrame) -> DataFrame:
    """Keys of landed pages that are not among those taken; reads no event."""
    return event_pages.select(*PAGE_KEY).distinct().join(taken, PAGE_KEY, "left_anti")


def pages_to_sync(event_pages: DataFrame, keys: DataFrame) -> DataFrame:
    """The landed pages with these keys, without fetches of which any page is bad, an earlier taken one included."""
    failed = failed_fetches(event_pages).select(*FETCH_KEY)
    wanted = keys.join(failed, FETCH_KEY, "left_anti")
    return event_pages.join(broadcast_if_small(wanted, BROADCAST_PAGES), PAGE_KEY, "left_semi")


def newer_arrivals(batch: DataFrame, merged: DataFrame) -> DataFrame:
    """Batch events that arrived after what the state merged for the same event id, or that it never merged."""
    last = (merged.join(batch.select("event_id"), "event_id", "left_semi")
            .groupBy("event_id").agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("last_merged")))
    newer = F.col("last_merged").isNull() | (F.struct(*ARRIVAL_ORDER) > F.col("last_merged"))
    return batch.join(last, "event_id", "left").where(newer).select(*batch.columns)


def record_merged(store: StateStore, base_version: int | None, batch: DataFrame) -> MonthRows:
    """The record of merged events with a batch added: one row per event, however often it was merged.

    It is laid out by the start month that an event had when it was merged. Only months that
    lose or gain a row are written.
    """
    new = batch.select("event_id", *ARRIVAL_ORDER, month_part().alias(LAYOUT_COLUMN))
    if base_version is None:
        return MonthRows(new, set())
    with_month = lambda rows: rows.select("*", row_month().alias(LAYOUT_COLUMN))
    replaced = with_month(store.read_record(base_version, MERGED_EVENTS, MERGED_SCHEMA)).join(new.select("event_id"), "event_id", "left_semi")
    months = {r[0] for r in replaced.select(LAYOUT_COLUMN).union(new.select(LAYOUT_COLUMN)).distinct().collect()}
    kept = (with_month(store.read_record(base_version, MERGED_EVENTS, MERGED_SCHEMA, months))
            .join(new.select("event_id"), "event_id", "left_anti"))
    return MonthRows(kept.unionByName(new), months)


def delete_and_commit(store: StateStore, stored: CalendarTables, ids: DataFrame, as_of: dt.datetime,
                      extra: dict[str, DataFrame] | None = None) -> int:
    """Soft-delete the events with these ids and commit the next version; returns its number.

    ``stored`` is used where the state has no version yet; after that only the months of the events are written,
    and of a few events no link.
    """
    store.start(stored)
    latest = store.latest()
    if latest is None:
        store.write(1, stored._replace(events=mark_events_deleted(stored.events, ids, as_of)), extra)
        return 1
    stored = store.read(latest)
    ids = ids.select("event_id").distinct()
    if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        few = F.broadcast(ids)
        months = months_of(stored.events, few)
        events = mark_events_deleted(store.read_event_months(latest, months), few, as_of)
        store.write_altered(latest, events, months, ids, extra, as_of=as_of)
        return latest + 1
    months = months_of(stored.events, ids)
    events = mark_events_deleted(store.read_event_months(latest, months), ids, as_of)
    links = store.read_link_months(latest, months | {NULL_MONTH})
    store.write(latest + 1, CalendarTables(events, stored.categories, links), extra, base_version=latest, event_months=months, as_of=as_of)
    return latest + 1


def undo_and_commit(store: StateStore, as_of: dt.datetime | None = None) -> CalendarTables:
    """Take back the latest version: commit the tables as they were before it. Returns them.

    No version is removed and no row written. The landed pages the version took count as not taken,
    so the next sync takes them again. ``as_of`` is needed if the state has derived tables. A version
    that a stream committed can't be taken back: the stream merges its arrivals again.
    """
    commits = store.commits()
    if len(commits) < 2:
        raise ValueError(f"nothing to take back under {store.root}")
    latest, before = sorted(commits, reverse=True)[:2]
    if (commits[latest]["writer"] or "").startswith("stream:"):
        raise ValueError(f"version {latest} under {store.root} was committed by a stream")
    return store.read(store.restore(before, as_of))


def merge_lookalikes_and_commit(store: StateStore, as_of: dt.datetime | None = None) -> CalendarTables:
    """Merge categories whose names look the same and commit the next version, or none if there are none.

    Of each group the smallest id stays and takes the links of the others. Only months with such links are written.
    ``as_of`` is needed if the state has derived tables.
    """
    latest = store.latest()
    stored = store.read(latest)
    replaced = C.lookalike_categories(stored.categories).persist()
    try:
        if replaced.isEmpty():
            return stored
        moved = stored.links.join(C.small_categories(replaced), "category_id", "left_semi").select("event_id")
        months = months_of(stored.events, moved)
        links = C.relink_categories(store.read_link_months(latest, months | {NULL_MONTH}), replaced)
        categories = stored.categories.join(C.small_categories(replaced), "category_id", "left_anti")
        store.write(latest + 1, CalendarTables(store.read_event_months(latest, months), categories, links),
                    base_version=latest, event_months=months, as_of=as_of)
    finally:
        replaced.unpersist()
    return store.read(latest + 1)


def purge_and_commit(spark: SparkSession, stored: CalendarTables, state_root: str, cutoff: dt.datetime,
                     as_of: dt.datetime | None = None, derived: Sequence[DerivedTable] = ()) -> CalendarTables:
    """Remove soft-deleted events that ended before ``cutoff`` and their links;
    commit events, categories (unchanged) and links together as the next version.

    ``stored`` is read where the state has no version yet; after that its latest
    version is purged, and only the months that lose an event are written.
    ``derived`` names the state's derived tables, if it has any; they need ``as_of``.
    """
    store = StateStore(spark, state_root, derived)
    store.start(stored)
    latest = store.latest()
    if latest is None:
        events, links = purge_events_cascade(stored.events, stored.links, cutoff)
        store.write(1, CalendarTables(events, stored.categories, links))
        return store.read(1)
    stored = store.read(latest)
    months = months_of(stored.events, doomed_events(stored.events, cutoff))
    events, links = purge_events_cascade(store.read_event_months(latest, months),
                                         store.read_link_months(latest, months | {NULL_MONTH}), cutoff)
    store.write(latest + 1, CalendarTables(events, stored.categories, links), base_version=latest, event_months=months, as_of=as_of)
    return store.read(latest + 1)


def months_of(events: DataFrame, ids: DataFrame | None = None) -> set[str]:
    """Start-month parts holding the given ids (all rows without ``ids``).

    Reads only event_id and start_date; the result has one entry per month.
    """
    rows = events.select("event_id", month_part().alias("m"))
    if ids is not None:
        rows = rows.join(ids.select("event_id"), "event_id", "left_semi")
    return {r["m"] for r in rows.select("m").distinct().collect()}


def alterable_events(stored: CalendarTables, batch: DataFrame, deleted_ids: DataFrame | None = None) -> DataFrame:
    """Ids of the events whose content a merge may change: those it brings or deletes, and those
    with a link to a missing category, whose id a new category may get."""
    unnamed = stored.links.join(C.small_categories(stored.categories.select("category_id")), "category_id", "left_anti")
    ids = batch.select("event_id").union(unnamed.select("event_id"))
    return ids if deleted_ids is None else ids.union(deleted_ids.select("event_id"))


def merge_touched_months(store: StateStore, base_version: int, base_events: DataFrame, batch: DataFrame,
                         as_of: dt.datetime, wanted: DataFrame, deleted_ids: DataFrame | None = None):
    """Merge a batch into only the start months it touches.

    Touched months: the new start month of every batch event, the stored
    month of every batch id (an edited event may move), and the month of
    every event to soft-delete. Returns (events of those months, links of
    those months and of missing events, the months); everything else stays
    as it is in ``base_version``. ``wanted`` are the batch's (event_id,
    category_id) pairs after the category merge. The events come in partitions
    large enough to be written by month as they are.
    """
    ids = batch.select("event_id")
    if deleted_ids is not None:
        ids = ids.union(deleted_ids.select("event_id"))
    listed = key_filter(ids, "event_id")
    found, _ = split_listed(base_events.select("event_id", "start_date"), listed, "event_id")
    months = months_of(batch) | months_of(found, ids)
    old_events = store.read_event_months(base_version, months)
    # Only events that may be in the batch are shuffled to meet it.
    met, others = split_listed(old_events, listed, "event_id")
    merged = upsert_events(met, batch, as_of)
    if deleted_ids is not None:
        merged = mark_events_deleted(merged, deleted_ids, as_of)
    merged = merged.unionByName(others)
    # Every link of a batch event lies in its stored month or, for an event
    # that did not exist, in the part of links to missing events.
    old_links = store.read_link_months(base_version, months | {NULL_MONTH})
    links = link_event_categories(old_links, batch.select("event_id"), wanted, as_of)
    return merged.coalesce((old_events.count() + batch.count()) // TASK_ROWS + 1), links, months


def sync_calendar(spark: SparkSession, landing_folder: str, stored_folder: str, state_root: str,
                  settings: RunSettings, first_day: dt.date | None = None,
                  last_day: dt.date | None = None, detect_deletions: bool = False) -> CalendarTables:
    """``sync_landed`` for the landed inputs and stored tables of two folders."""
    return sync_landed(read_landed_inputs(spark, landing_folder), read_stored(spark, stored_folder),
                       StateStore(spark, state_root), settings, first_day, last_day, detect_deletions)


def sync_landed(landed: LandedInputs, stored: CalendarTables, store: StateStore, settings: RunSettings,
                first_day: dt.date | None = None, last_day: dt.date | None = None,
                detect_deletions: bool = False) -> CalendarTables:
    """Run the whole refresh and commit the new tables as the next version.

    ``stored`` are the tables to start from when the state has no committed
    version yet; after that its latest version is refreshed, by the landed pages
    that no earlier refresh took. An event takes only a version that arrived after
    the one it has. Without new pages nothing is committed. With
    ``detect_deletions``, stored events that their mailbox's latest complete
    fetch no longer returns are also soft-deleted. Returns the committed
    tables, read back from storage.
    """
    store.start(stored)
    latest = store.latest()
    version = 1 if latest is None else latest + 1
    windows = mailbox_windows(landed, settings, first_day, last_day)
    keys, pages = landed.event_pages.select(*PAGE_KEY).distinct(), landed.event_pages
    if latest is not None:
        stored = store.read(latest)
        keys = pages_not_taken(pages, store.read_record(latest, TAKEN_PAGES, TAKEN_SCHEMA)).persist()
        pages = pages_to_sync(pages, keys)
    # Checked events feed the batch and the quarantine, and the batch feeds
    # all three tables: each is kept once instead of being recomputed.
    # Repeated pages are not removed here: the last arrival per event id
    # collapses their copies, and the quarantine is de-duplicated on its own.
    checked = checked_events(pages, settings.as_of, dedupe=False).persist()
    ingested = split_checked(checked)
    batch = last_arrival_events(windowed_events(ingested.valid, windows))
    if latest is not None:
        batch = newer_arrivals(batch, store.read_record(latest, MERGED_EVENTS, MERGED_SCHEMA))
    batch = batch.persist()
    kept = [keys, checked, batch]
    try:
        # Looked for after the merge: an older fetch may bring an event that the latest one no longer returns.
        gone = None
        if detect_deletions:
            merged = upsert_events(stored.events, batch, settings.as_of)
            gone = deleted_in_latest_fetches(landed, merged, settings).persist()
            kept.append(gone)
        if latest is not None and keys.isEmpty() and (gone is None or gone.isEmpty()):
            return stored
        extra = {"quarantine": ingested.quarantine}
        records = {TAKEN_PAGES: keys, MERGED_EVENTS: record_merged(store, latest, batch)}
        if latest is None:
            tables = merge_batch(stored, batch, settings.as_of)
            if gone is not None:
                tables = tables._replace(events=mark_events_deleted(tables.events, gone, settings.as_of))
            store.write(version, tables, extra, records=records)
        else:
            # Only the start months the batch touches are merged and written.
            categories, wanted = merge_categories(stored.categories, batch, settings.as_of)
            events, links, months = merge_touched_months(store, latest, stored.events, batch, settings.as_of,
                                                         wanted, gone)
            store.write(version, CalendarTables(events, categories, links), extra,
                        base_version=latest, event_months=months, records=records, as_of=settings.as_of, by_month=True,
                        altered=alterable_events(stored, batch, gone) if store.derived else None)
    finally:
        for table in kept:
            table.unpersist()
    return store.read(version)


# --- reference SQL (DuckDB, over views named as the tables) used to test the merges ---

_TS = "TIMESTAMP '2026-01-12 07:00:00'"


def merge_ctes(batch: str) -> str:
    """Staging, category merge, wanted links, merged events and links for the batch CTE ``batch``."""
    return f"""
  listed AS (
    SELECT event_id, fetch_seq, user_email, page_no, pos,
           CAST(unnest(range(len(categories))) AS INT) AS list_pos, unnest(categories) AS name FROM {batch}),
  staged AS (
    SELECT event_id, lower(rtrim(name, ' ')) AS name_key, name, fetch_seq, user_email, page_no, pos, list_pos
    FROM listed WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, lower(rtrim(name, ' ')) ORDER BY list_pos) = 1),
  staged_names AS (
    SELECT name_key, name FROM staged
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY fetch_seq, user_email, page_no, pos, list_pos) = 1),
  new_names AS (
    SELECT * FROM staged_names WHERE name_key NOT IN (SELECT lower(rtrim(name, ' ')) FROM calendar_category)),
  merged_categories AS (
    SELECT category_id, name, created_at, updated_at, false AS is_new FROM calendar_category
    UNION ALL
    SELECT (SELECT coalesce(max(category_id), 0) FROM calendar_category) + row_number() OVER (ORDER BY name_key),
           name, {_TS}, {_TS}, true FROM new_names),
  upserted AS (
    SELECT category_id, name, CAST(contains(upper(name), '[PROJECT]') AS INT) AS is_project,
           CAST(contains(upper(name), '[ACTIVITY]') AS INT) AS is_activity, created_at, updated_at, is_new
    FROM merged_categories),
  wanted AS (
    SELECT DISTINCT s.event_id, u.category_id FROM staged s JOIN upserted u ON lower(rtrim(u.name, ' ')) = s.name_key),
  pruned AS (
    SELECT l.* FROM calendar_event_calendar_category l
    WHERE l.event_id NOT IN (SELECT event_id FROM {batch})
       OR EXISTS (SELECT 1 FROM wanted w WHERE w.event_id = l.event_id AND w.category_id = l.category_id)),
  inserted AS (
    SELECT * FROM calendar_event_calendar_category
    UNION ALL
    SELECT w.event_id, w.category_id, {_TS}, {_TS} FROM wanted w
    WHERE NOT EXISTS (SELECT 1 FROM calendar_event_calendar_category l
                      WHERE l.event_id = w.event_id AND l.category_id = w.category_id)),
  relinked AS (
    SELECT DISTINCT * FROM (
      SELECT * FROM pruned
      UNION ALL
      SELECT w.event_id, w.category_id, {_TS}, {_TS} FROM wanted w
      WHERE NOT EXISTS (SELECT 1 FROM pruned l WHERE l.event_id = w.event_id AND l.category_id = w.category_id))),
  merged_events AS (
    SELECT coalesce(b.event_id, o.event_id) AS event_id,
           CASE WHEN b.event_id IS NULL THEN o.user_email ELSE b.user_email END AS user_email,
           CASE WHEN b.event_id IS NULL THEN o.user_name ELSE b.user_name END AS user_name,
           CASE WHEN b.event_id IS NULL THEN o.subject ELSE b.subject END AS subject,
           CASE WHEN b.event_id IS NULL THEN o.description ELSE b.description END AS description,
           CASE WHEN b.event_id IS NULL THEN o.start_date ELSE b.start_date END AS start_date,
           CASE WHEN b.event_id IS NULL THEN o.end_date ELSE b.end_date END AS end_date,
           CASE WHEN b.event_id IS NULL THEN o.last_modified ELSE b.last_modified END AS last_modified,
           CASE WHEN b.event_id IS NULL THEN o.is_deleted ELSE false END AS is_deleted,
           CASE WHEN b.event_id IS NULL THEN o.created_at ELSE coalesce(o.created_at, {_TS}) END AS created_at,
           CASE WHEN b.event_id IS NULL THEN o.updated_at ELSE {_TS} END AS updated_at
    FROM calendar_event o FULL OUTER JOIN {batch} b ON o.event_id = b.event_id)"""


def _landed_merge(select: str) -> str:
    return f"WITH {LANDED_CTES}, {ingest_ctes()}, {merge_ctes('winners')} {select}"


def synced_ctes() -> str:
    """All steps of a whole refresh, up to merged_events, upserted and relinked."""
    windowed = """
  windowed AS (
    SELECT v.* FROM valid v JOIN windows w ON v.user_email = w.user_email
    WHERE v.start_date < w.window_end AND v.end_date > w.window_start),"""
    return (f"{LANDED_CTES}, {zone_ctes(*DEFAULT_SYNC_DAYS)}, {ingest_ctes('windowed', windowed)}, "
            f"{merge_ctes('winners')}")


def _synced_merge(select: str) -> str:
    return f"WITH {synced_ctes()} {select}"


_UPSERTED_COLUMNS = "category_id, name, is_project, is_activity, created_at, updated_at"

STAGE_EVENT_CATEGORIES_SQL = _landed_merge("SELECT event_id, name_key, name FROM staged")
DISTINCT_STAGED_NAMES_SQL = _landed_merge("SELECT name_key, name FROM staged_names")
UPSERT_CATEGORIES_SQL = _landed_merge(f"SELECT {_UPSERTED_COLUMNS} FROM upserted")
GET_OR_CREATE_CATEGORIES_SQL = _landed_merge("""
SELECT u.category_id, u.name FROM staged_names s JOIN upserted u ON lower(rtrim(u.name, ' ')) = s.name_key
ORDER BY u.name""")
CATEGORIES_UNION_SQL = _landed_merge("SELECT category_id, name, is_new FROM upserted ORDER BY name")
PRUNE_EVENT_LINKS_SQL = _landed_merge("SELECT * FROM pruned")
INSERT_EVENT_LINKS_SQL = _landed_merge("SELECT * FROM inserted")
LINK_EVENT_CATEGORIES_SQL = _landed_merge("SELECT * FROM relinked")
UPSERT_EVENTS_SQL = _landed_merge("SELECT * FROM merged_events")

SYNC_CALENDAR_SQL = _synced_merge("SELECT * FROM merged_events")
SYNC_CALENDAR_CATEGORIES_SQL = _synced_merge(f"SELECT {_UPSERTED_COLUMNS} FROM upserted")
SYNC_CALENDAR_LINKS_SQL = _synced_merge("SELECT * FROM relinked")
MERGED_LOOKALIKE_LINKS_SQL = _synced_merge("""
, looks AS (SELECT category_id, min(category_id) OVER (
              PARTITION BY nfc_normalize(lower(nfc_normalize(trim(name, ' '))))) AS kept_id FROM upserted)
SELECT l.event_id, coalesce(k.kept_id, l.category_id) AS category_id, min(l.created_at) AS created_at,
       max(l.updated_at) AS updated_at
FROM relinked l LEFT JOIN looks k ON k.category_id = l.category_id GROUP BY 1, 2""")


def _day_overview_after_sync() -> str:
    # The later CTEs shadow the stored tables, so the overview reads the synced state.
    return _synced_merge(f"""
  , calendar_event AS (SELECT * FROM merged_events),
  calendar_category AS (SELECT category_id, name, created_at, updated_at FROM upserted),
  calendar_event_calendar_category AS (SELECT * FROM relinked)
SELECT * FROM ({DAY_OVERVIEW_SQL})""")


DAY_OVERVIEW_AFTER_SYNC_SQL = _day_overview_after_sync()
