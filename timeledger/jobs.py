"""Runnable jobs: each takes a SparkSession and the folder holding the
landed inputs and stored tables (``<table>.parquet`` each) and returns a
DataFrame.

Parameters default to the run of 2026-01-12 (``DEFAULT_RUN``) and to example
arguments of the lookups; pass others as keywords. Jobs that write (sync,
lifecycle, round trip) write under a new folder in the shared folder named by
``spark.checkpoint.dir``, never over their input.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from timeledger.functions import times as TM
from timeledger.operators import categories as C
from timeledger.operators import events as E
from timeledger.operators import ingest as I
from timeledger.operators import links as LK
from timeledger.operators import lookups as L
from timeledger.operators import timezones as Z
from timeledger.operators.audit import integrity_violations as audit_tables
from timeledger.operators.distribute import fresh_folder
from timeledger.plans import meetings as MT
from timeledger.plans import monitoring as M
from timeledger.plans import reports as R
from timeledger.plans import suggestions as SG
from timeledger.plans import sync as SY
from timeledger.plans.derived import EventHistory, StoredOverview
from timeledger.plans.sql_views import run_sql
from timeledger.schemas import EVENT_LOOKUP_COLUMNS
from timeledger.settings import DEFAULT_RUN, RunSettings, parse_day
from timeledger.sources import landed as LD
from timeledger.sources import storage as ST
from timeledger.sources.tables import read_landed, read_stored, table_path
from timeledger.streaming.continuous import latest_tables, start_continuous_sync

D = dt.datetime
LOG = logging.getLogger(__name__)
WEEK_LATER = RunSettings(as_of=D(2026, 1, 19, 7), centre=dt.date(2026, 1, 19))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored(spark, folder).events


# --- reports -----------------------------------------------------------------------

def day_overview(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    t = read_stored(spark, folder)
    return R.day_overview(t.events, t.categories, t.links, settings.report_tz)


def weekly_project_hours(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    t = read_stored(spark, folder)
    return R.weekly_project_hours(t.events, t.categories, t.links, settings.report_tz)


def unassigned_time(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    t = read_stored(spark, folder)
    return R.unassigned_time(t.events, t.categories, t.links, settings.report_tz)


def busy_time(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return R.busy_time(_events(spark, folder), settings.report_tz)


def category_usage_by_month(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    t = read_stored(spark, folder)
    return R.category_usage_by_month(t.events, t.categories, t.links, settings.report_tz)


def category_tree_hours(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_tree_hours(*read_stored(spark, folder))


def length_percentiles(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Event lengths per mailbox and month and for all mailboxes, from summaries stored in a new folder."""
    summaries = fresh_folder(spark, "lengths")
    R.length_summaries(_events(spark, folder), settings.report_tz).write.parquet(summaries)
    return R.length_percentiles(spark.read.parquet(summaries))


# --- how meetings lie in time ----------------------------------------------------------

def event_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return MT.event_conflicts(_events(spark, folder))


def meeting_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return MT.meeting_blocks(_events(spark, folder))


def recurring_series(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return MT.recurring_series(_events(spark, folder), settings.report_tz)


def project_time_split(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return MT.project_time_split(*read_stored(spark, folder), settings.report_tz)


def common_free_time(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return MT.common_free_time(*read_stored(spark, folder), settings.report_tz)


# --- suggestions --------------------------------------------------------------------------

def suggested_project(spark: SparkSession, folder: str, learn_before: D = D(2025, 12, 1)) -> DataFrame:
    """A project for every event without one; logs how often suggestions for held-out events are right."""
    t = read_stored(spark, folder)
    suggested = SG.suggested_project(*t, learn_before)
    accuracy = SG.suggestion_accuracy(suggested, *t, learn_before).first()
    LOG.info("suggested projects: %s held-out events, right %s, most frequent project %s", *accuracy)
    return suggested


def suggestion_accuracy(spark: SparkSession, folder: str, learn_before: D = D(2025, 12, 1)) -> DataFrame:
    """How often suggested projects are right for events whose project is known."""
    t = read_stored(spark, folder)
    return SG.suggestion_accuracy(SG.suggested_project(*t, learn_before), *t, learn_before)


def overview_order(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    t = read_stored(spark, folder)
    return R.overview_order(R.day_overview(t.events, t.categories, t.links, settings.report_tz, ordered=False))


def event_project_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stored(spark, folder)
    return R.event_project_activity(t.events, t.categories, t.links)


def event_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return R.event_minutes(_events(spark, folder))


def year_events_with_categories(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    t = read_stored(spark, folder)
    return R.year_events_with_categories(t.events, t.categories, t.links, year)


def day_agenda_json(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 1, 15),
                    settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    t = read_stored(spark, folder)
    return R.day_agenda_json(t.events, t.categories, t.links, day, settings.report_tz)


def event_listing(spark: SparkSession, folder: str, lo: D = D(2026, 1, 15), hi: D = D(2026, 1, 16)) -> DataFrame:
    t = read_stored(spark, folder)
    return R.event_listing(t.events, t.categories, t.links, lo, hi)


def event_listing_diagnostic(spark: SparkSession, folder: str, lo: D = D(2026, 1, 15), hi: D = D(2026, 1, 16),
                             settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    t = read_stored(spark, folder)
    return R.event_listing_diagnostic(t.events, t.categories, t.links, lo, hi, settings.report_tz)


def text_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stored(spark, folder)
    return R.text_labels(t.events, t.categories, t.links)


def recent_events_top5(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stored(spark, folder)
    return R.recent_events_top5(t.events, t.categories, t.links)


def event_counts(spark: SparkSession, folder: str, month: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    lo = D(month.year, month.month, 1)
    hi = D(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return R.event_counts(_events(spark, folder), lo, hi)


# --- scalar functions over whole tables ---------------------------------------------

def minute_diff(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).select(
        "event_id", TM.minute_boundaries("start_date", "end_date").alias("minutes"),
        TM.elapsed_minutes("start_date", "end_date").alias("elapsed_minutes"))


def quarter_hours(spark: SparkSession, folder: str) -> DataFrame:
    minutes = TM.minute_boundaries("start_date", "end_date")
    return _events(spark, folder).select("event_id", minutes.alias("minutes"), TM.quarter_hours(minutes).alias("hours"))


def utc_to_local(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return _events(spark, folder).select(
        "event_id", TM.utc_to_zone("start_date", settings.report_tz).alias("start_local"),
        TM.utc_to_zone("end_date", settings.report_tz).alias("end_local"))


def to_calendar_date(spark: SparkSession, folder: str) -> DataFrame:
    return L.to_calendar_date(_events(spark, folder))


def clock_and_year(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return _events(spark, folder).select(
        "event_id", F.year("start_date").alias("start_year"), TM.ntz(settings.as_of).alias("as_of"))


# --- categories and links --------------------------------------------------------------

def classify_categories(spark: SparkSession, folder: str) -> DataFrame:
    return C.classify_categories(read_stored(spark, folder).categories).select(
        "category_id", "name", "is_project", "is_activity")


def event_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stored(spark, folder)
    return C.event_categories(t.links, t.categories)


def used_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stored(spark, folder)
    return C.used_categories(t.categories, t.links)


def events_left_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stored(spark, folder)
    named = C.event_categories(t.links, t.categories)
    return (t.events.select("event_id", "user_email", "start_date")
            .join(named, "event_id", "left")
            .select("event_id", "user_email", "start_date", "category_id", "name"))


def _landed_batch(spark: SparkSession, folder: str, settings: RunSettings) -> DataFrame:
    """Last arrival per event id over every valid landed event (no window filter)."""
    # Copies of a page collapse in the last arrival; removing them first would shuffle whole pages.
    checked = I.checked_events(read_landed(spark, folder, "event_pages"), settings.as_of, dedupe=False)
    return I.last_arrival_events(I.split_checked(checked).valid)


def stage_event_categories(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return C.stage_event_categories(_landed_batch(spark, folder, settings)).select("event_id", "name_key", "name")


def distinct_staged_names(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return C.distinct_staged_names(C.stage_event_categories(_landed_batch(spark, folder, settings)))


def _upserted(spark: SparkSession, folder: str, settings: RunSettings):
    batch = _landed_batch(spark, folder, settings)
    staged = C.stage_event_categories(batch)
    names = C.distinct_staged_names(staged)
    stored = read_stored(spark, folder)
    return stored, batch, staged, names, C.upsert_categories(stored.categories, names, settings.as_of)


def upsert_categories(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return _upserted(spark, folder, settings)[-1]


def get_or_create_categories(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    _, _, _, names, upserted = _upserted(spark, folder, settings)
    return C.get_or_create_categories(upserted, names)


def categories_union(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    stored, _, _, _, upserted = _upserted(spark, folder, settings)
    return C.categories_union(stored.categories, upserted)


def _links_inputs(spark, folder, settings):
    stored, batch, staged, _, upserted = _upserted(spark, folder, settings)
    return stored.links, batch.select("event_id"), C.wanted_links(staged, upserted)


def prune_event_links(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    links, ids, wanted = _links_inputs(spark, folder, settings)
    return LK.prune_event_links(links, ids, wanted)


def insert_event_links(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    links, _, wanted = _links_inputs(spark, folder, settings)
    return LK.insert_event_links(links, wanted, settings.as_of)


def link_event_categories(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    links, ids, wanted = _links_inputs(spark, folder, settings)
    return LK.link_event_categories(links, ids, wanted, settings.as_of)


# --- directory, zones, windows -------------------------------------------------------------

def scan_users(spark: SparkSession, folder: str) -> DataFrame:
    return LD.scan_users(read_landed(spark, folder, "directory_pages"))


def users_with_mail(spark: SparkSession, folder: str) -> DataFrame:
    return Z.users_with_mail(read_landed(spark, folder, "directory_pages"))


def scan_mailbox_settings(spark: SparkSession, folder: str) -> DataFrame:
    return LD.scan_mailbox_settings(read_landed(spark, folder, "mailbox_settings"))


def scan_zone_map(spark: SparkSession, folder: str) -> DataFrame:
    return LD.scan_zone_map(read_landed(spark, folder, "zone_map"))


def resolve_user_timezone(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    landed = SY.read_landed_inputs(spark, folder)
    return Z.resolve_user_timezone(landed.directory_pages, landed.mailbox_settings, landed.zone_map,
                                   settings.default_tz)


def sync_window(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """First and last local day (inclusive) of each listed mailbox's sync: centre ± radius."""
    first, last = Z.sync_window(settings.centre, settings.radius_days)
    mailboxes = Z.users_with_mail(read_landed(spark, folder, "directory_pages"))
    return mailboxes.select(
        F.col("mail").alias("user_email"), TM.day_literal(first).alias("first_day"),
        TM.day_literal(last).alias("last_day"), F.lit((last - first).days + 1).alias("days"))


def user_utc_window(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return SY.mailbox_windows(SY.read_landed_inputs(spark, folder), settings)


def format_times(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return Z.format_window(user_utc_window(spark, folder, settings))


def calendar_view(spark: SparkSession, folder: str, first: dt.date = dt.date(2026, 1, 15),
                  last: dt.date = dt.date(2026, 1, 15), settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    windows = SY.mailbox_windows(SY.read_landed_inputs(spark, folder), settings, first, last)
    return L.calendar_view(_events(spark, folder), windows)


# --- ingest ---------------------------------------------------------------------------------

def _raw(spark: SparkSession, folder: str, dedupe: bool = True) -> DataFrame:
    return LD.scan_event_pages(read_landed(spark, folder, "event_pages"), dedupe)


def scan_event_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events of every kept fetch, one row each with its page position."""
    return _raw(spark, folder)


def failed_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return LD.failed_fetches(read_landed(spark, folder, "event_pages"))


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    # Copies of a page are removed from the narrow result.
    return I.parse_event_times(LD.scan_event_times(read_landed(spark, folder, "event_pages"))).dropDuplicates(I.RAW_KEY)


def json_fields(spark: SparkSession, folder: str) -> DataFrame:
    return I.json_fields(_raw(spark, folder))


def normalize_events(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return I.normalize_events(_raw(spark, folder), settings.as_of)


def validate_events(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return I.validate_events(I.normalize_events(_raw(spark, folder, dedupe=False), settings.as_of)).dropDuplicates(I.RAW_KEY)


def sync_summary(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return I.sync_summary(I.normalize_events(_raw(spark, folder, dedupe=False), settings.as_of))


def ingest_event_pages(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Valid events; the rejected ones are written to a quarantine folder."""
    result = I.ingest_event_pages(read_landed(spark, folder, "event_pages"), settings.as_of)
    result.quarantine.write.mode("overwrite").parquet(fresh_folder(spark, "quarantine"))
    return result.valid


def last_arrival_events(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return _landed_batch(spark, folder, settings)


def upsert_events(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return E.upsert_events(_events(spark, folder), _landed_batch(spark, folder, settings), settings.as_of)


# --- deletes and audit ------------------------------------------------------------------------

def mark_events_deleted(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    requests = read_landed(spark, folder, "deletion_requests")
    return E.mark_events_deleted(_events(spark, folder), requests, settings.as_of)


def purge_events_cascade(spark: SparkSession, folder: str, cutoff: D = D(2025, 7, 1)) -> DataFrame:
    """Hard-delete old soft-deleted events with their links, commit both tables
    together as a new version, and return the remaining links."""
    return SY.purge_and_commit(spark, read_stored(spark, folder), fresh_folder(spark, "purge"), cutoff).links


def detect_deleted_events(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN,
                          state: str | None = None) -> DataFrame:
    """Mark live events deleted that the latest complete fetch of their mailbox no longer returns.

    Commits the marked event table with the other two tables as a new version and returns the events found.
    """
    store = ST.StateStore(spark, state or fresh_folder(spark, "deletions"))
    stored = read_stored(spark, folder) if store.latest() is None else store.read()
    gone = SY.deleted_in_latest_fetches(SY.read_landed_inputs(spark, folder), stored.events, settings).persist()
    try:
        version = SY.delete_and_commit(store, stored, gone, settings.as_of, {"deleted_events": gone})
    finally:
        gone.unpersist()
    return store.read_extra(version, "deleted_events")


def integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = read_stored(spark, folder)
    return audit_tables(t.events, t.categories, t.links)


# --- lookups ------------------------------------------------------------------------------------

def live_events(spark: SparkSession, folder: str) -> DataFrame:
    return R.live_events(_events(spark, folder))


def events_in_range(spark: SparkSession, folder: str, lo: D = D(2026, 1, 15), hi: D = D(2026, 1, 16)) -> DataFrame:
    return R.events_in_range(_events(spark, folder), lo, hi).select(*EVENT_LOOKUP_COLUMNS).orderBy("start_date", "event_id")


def events_on_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 1, 15)) -> DataFrame:
    return L.events_on_day(_events(spark, folder), day).select(
        "event_id", "user_email", "subject", "start_date", "end_date", "is_deleted")


def events_in_year(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    return L.events_in_year(_events(spark, folder), year).select(
        "event_id", "user_email", "start_date", "end_date", "is_deleted")


def events_since(spark: SparkSession, folder: str, ts: D = D(2026, 1, 15)) -> DataFrame:
    return L.events_since(_events(spark, folder), ts)


def events_by_category(spark: SparkSession, folder: str, category: str = "[activity] meetings ",
                       user_email: str | None = None) -> DataFrame:
    t = read_stored(spark, folder)
    return L.events_by_category(t.events, t.categories, t.links, category, user_email).select(
        "event_id", "user_email", "subject", "start_date", "end_date", "is_deleted")


def get_events(spark: SparkSession, folder: str, start: dt.date | None = dt.date(2026, 1, 1),
               end: dt.date | None = dt.date(2026, 1, 31), category: str | None = None,
               user_email: str | None = "planning.board@corp.example.com") -> DataFrame:
    L.check_get_events_args(start, end, category)
    t = read_stored(spark, folder)
    return L.get_events(t.events, t.categories, t.links, start, end, category, user_email)


def events_matching(spark: SparkSession, folder: str, prefix: str = "AAMkAGQ",
                    owner: str = "Planning.Board@corp.example.com") -> DataFrame:
    return L.events_matching(_events(spark, folder), prefix, owner)


def first_event_dates(spark: SparkSession, folder: str, lo: D = D(2025, 10, 1),
                      hi: D = D(2025, 12, 31, 23, 59, 59)) -> DataFrame:
    return L.first_event_dates(_events(spark, folder), lo, hi)


def events_by_start(spark: SparkSession, folder: str) -> DataFrame:
    return L.events_by_start(_events(spark, folder))


def upcoming_per_user(spark: SparkSession, folder: str, now: D = D(2026, 1, 12, 7)) -> DataFrame:
    return L.upcoming_per_user(_events(spark, folder), now)


def sql_views(spark: SparkSession, folder: str,
              text: str = "select user_email, count(*) as n from calendar_event "
                          "where is_deleted = false group by user_email") -> DataFrame:
    return run_sql(spark, read_stored(spark, folder), text)


# --- storage ----------------------------------------------------------------------------------------

def table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three tables to a new folder and read the event table back."""
    out = fresh_folder(spark, "roundtrip")
    ST.write_tables(read_stored(spark, folder), out)
    return ST.read_tables(spark, out).events


def table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Place the stored tables in a new folder, create the catalog tables over
    them (twice, to show creation is idempotent), count their rows, and drop them
    again: links, categories, events, then their database."""
    location = fresh_folder(spark, "catalog")
    database = "timeledger_" + location.rsplit("-", 1)[-1]
    ST.write_tables(read_stored(spark, folder), location)
    ST.create_database(spark, database, location)
    ST.create_tables(spark, location, database)
    ST.create_tables(spark, location, database)
    counts = ST.table_row_counts(spark, database).collect()
    ST.drop_tables(spark, database)
    ST.drop_database(spark, database)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# --- the whole refresh --------------------------------------------------------------------------------

def _synced(spark: SparkSession, folder: str, settings: RunSettings, state: str | None = None):
    return SY.sync_calendar(spark, folder, folder, state or fresh_folder(spark, "sync"), settings)


def sync_calendar(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN,
                  state: str | None = None) -> DataFrame:
    """The event table after one refresh. Name a ``state`` folder to go on from what earlier syncs committed there."""
    return _synced(spark, folder, settings, state).events


def sync_calendar_categories(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return C.classify_categories(_synced(spark, folder, settings).categories)


def sync_calendar_links(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    return _synced(spark, folder, settings).links


def day_overview_after_sync(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    t = _synced(spark, folder, settings)
    return R.day_overview(t.events, t.categories, t.links, settings.report_tz)


def overview_corrections(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Hours of the day overview that one refresh changes."""
    before, after = (R.day_overview(t.events, t.categories, t.links, settings.report_tz, ordered=False)
                     for t in (read_stored(spark, folder), _synced(spark, folder, settings)))
    return M.overview_corrections(before, after)


def sync_changes(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Events that one refresh adds or really changes."""
    before, after = read_stored(spark, folder), _synced(spark, folder, settings)
    # A refresh stamps every event it merges; only those can differ.
    merged = after.events.where(F.col("updated_at") == TM.ntz(settings.as_of))
    return M.event_changes(before.events, before.links, merged, after.links)


def quarantine_table(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """The rejected raw events that one refresh commits beside its tables."""
    state = fresh_folder(spark, "sync")
    _synced(spark, folder, settings, state)
    store = ST.StateStore(spark, state)
    return store.read_extra(store.latest(), "quarantine")


def mailbox_sync_status(spark: SparkSession, folder: str) -> DataFrame:
    return M.mailbox_sync_status(read_landed(spark, folder, "directory_pages"), read_landed(spark, folder, "event_pages"))


def sync_new_pages(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN,
                   later: RunSettings = WEEK_LATER) -> DataFrame:
    """The event table after two refreshes a week apart, with deletions on request between them.

    The first refresh takes all fetches but the first and the last, as if the first one landed
    late. The second takes what is left and moves its window on; it undoes no deletion with pages taken before.
    """
    landed, stored = SY.read_landed_inputs(spark, folder), read_stored(spark, folder)
    store = ST.StateStore(spark, fresh_folder(spark, "sync"))
    first, last = landed.event_pages.agg(F.min("fetch_seq"), F.max("fetch_seq")).first()
    on_time = landed.event_pages.where((F.col("fetch_seq") > first) & (F.col("fetch_seq") < last))
    SY.sync_landed(landed._replace(event_pages=on_time), stored, store, settings)
    SY.delete_and_commit(store, stored, read_landed(spark, folder, "deletion_requests"), settings.as_of)
    return SY.sync_landed(landed, stored, store, later).events


def sync_versions(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Row counts of the versions that refreshes commit: one before the last fetch landed, one after, and a repeat, which adds none."""
    landed, stored = SY.read_landed_inputs(spark, folder), read_stored(spark, folder)
    store = ST.StateStore(spark, fresh_folder(spark, "sync"))
    last = landed.event_pages.agg(F.max("fetch_seq")).first()[0]
    for pages in (landed.event_pages.where(F.col("fetch_seq") < last), landed.event_pages, landed.event_pages):
        SY.sync_landed(landed._replace(event_pages=pages), stored, store, settings)
    return store.row_counts()


def _follow_changes(spark: SparkSession, folder: str, settings: RunSettings, table) -> ST.StateStore:
    """A state whose derived ``table`` has followed three changes, 15 minutes apart.

    They are a sync of all fetches but the last, the deletions on request, and a sync of the last fetch.
    """
    landed, stored = SY.read_landed_inputs(spark, folder), read_stored(spark, folder)
    store = ST.StateStore(spark, fresh_folder(spark, "followed"), [table])
    clocks = [replace(settings, as_of=settings.as_of + dt.timedelta(minutes=15 * n)) for n in range(3)]
    last = landed.event_pages.agg(F.max("fetch_seq")).first()[0]
    SY.sync_landed(landed._replace(event_pages=landed.event_pages.where(F.col("fetch_seq") < last)), stored, store, clocks[0])
    SY.delete_and_commit(store, stored, read_landed(spark, folder, "deletion_requests"), clocks[1].as_of)
    SY.sync_landed(landed, stored, store, clocks[2])
    return store


def event_history(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """What every event said at any time, over two refreshes with deletions between them."""
    history = EventHistory()
    return history.read(_follow_changes(spark, folder, settings, history))


def overview_increment(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """The stored day overview after two refreshes with deletions between them, each of which corrected it."""
    overview = StoredOverview(settings.report_tz)
    return overview.read(_follow_changes(spark, folder, settings, overview))


def undo_sync(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """The event table after two refreshes of which the second was taken back."""
    landed, stored = SY.read_landed_inputs(spark, folder), read_stored(spark, folder)
    store = ST.StateStore(spark, fresh_folder(spark, "undo"))
    last = landed.event_pages.agg(F.max("fetch_seq")).first()[0]
    for pages in (landed.event_pages.where(F.col("fetch_seq") < last), landed.event_pages):
        SY.sync_landed(landed._replace(event_pages=pages), stored, store, settings)
    return SY.undo_and_commit(store).events


def merge_lookalike_categories(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """The links after a refresh whose categories of the same look were merged.

    A refresh tells other spellings of an accent apart and so makes categories that split a project's hours.
    """
    state = fresh_folder(spark, "sync")
    _synced(spark, folder, settings, state)
    return SY.merge_lookalikes_and_commit(ST.StateStore(spark, state)).links


def backfill_sync(spark: SparkSession, folder: str, day: str | None = "2026-01-12",
                  settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """One sync centred on ``day`` (YYYY-MM-DD; None means the day of as_of), then stop."""
    centre = parse_day(day, settings)
    return _synced(spark, folder, settings.with_centre(centre)).events


def continuous_sync(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Run the streaming sync over the landed event pages until they are consumed."""
    root = fresh_folder(spark, "stream")
    query = start_continuous_sync(
        spark, table_path(folder, "event_pages"), lambda: SY.read_landed_inputs(spark, folder), read_stored(spark, folder),
        f"{root}/state", f"{root}/checkpoint", lambda: settings, available_now=True)
    query.awaitTermination()
    return latest_tables(spark, f"{root}/state").events


# --- reference SQL (DuckDB, over views named as the tables) for the jobs defined here ---

MINUTE_DIFF_SQL = """
SELECT event_id, date_diff('minute', start_date, end_date) AS minutes,
       CAST(trunc((epoch_us(end_date) - epoch_us(start_date)) / 60000000.0) AS BIGINT) AS elapsed_minutes
FROM calendar_event
"""

QUARTER_HOURS_SQL = """
SELECT event_id, date_diff('minute', start_date, end_date) AS minutes,
       CAST(round(date_diff('minute', start_date, end_date) / 15.0) * 0.25 AS DOUBLE) AS hours
FROM calendar_event
"""

UTC_TO_LOCAL_SQL = """
SELECT event_id, timezone('Europe/Amsterdam', timezone('UTC', start_date)) AS start_local,
       timezone('Europe/Amsterdam', timezone('UTC', end_date)) AS end_local
FROM calendar_event
"""

CLOCK_AND_YEAR_SQL = """
SELECT event_id, CAST(year(start_date) AS INT) AS start_year, TIMESTAMP '2026-01-12 07:00:00' AS as_of FROM calendar_event
"""

CLASSIFY_CATEGORIES_SQL = """
SELECT category_id, name, CAST(contains(upper(name), '[PROJECT]') AS INT) AS is_project,
       CAST(contains(upper(name), '[ACTIVITY]') AS INT) AS is_activity
FROM calendar_category
"""

EVENT_CATEGORIES_SQL = """
SELECT DISTINCT l.event_id, l.category_id, c.name
FROM calendar_event_calendar_category l JOIN calendar_category c USING (category_id)
"""

USED_CATEGORIES_SQL = """
SELECT category_id, name FROM calendar_category
WHERE category_id IN (SELECT category_id FROM calendar_event_calendar_category)
"""

EVENTS_LEFT_CATEGORIES_SQL = """
SELECT e.event_id, e.user_email, e.start_date, n.category_id, n.name FROM calendar_event e
LEFT JOIN (SELECT DISTINCT l.event_id, l.category_id, c.name FROM calendar_event_calendar_category l
           JOIN calendar_category c USING (category_id)) n USING (event_id)
"""

SQL_VIEWS_SQL = "select user_email, count(*) as n from calendar_event where is_deleted = false group by user_email"

TABLE_ROUNDTRIP_SQL = "SELECT * FROM calendar_event"

TABLE_LIFECYCLE_SQL = """
SELECT 'calendar_event' AS table_name, count(*) AS row_count FROM calendar_event
UNION ALL SELECT 'calendar_category', count(*) FROM calendar_category
UNION ALL SELECT 'calendar_event_calendar_category', count(*) FROM calendar_event_calendar_category
"""
