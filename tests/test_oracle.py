"""Every job against its reference SQL, on the smallest tables and on the odd ones."""

import os

import pytest

from timeledger import jobs
from timeledger.operators import audit, events, ingest, lookups, timezones
from timeledger.plans import meetings, monitoring, reports, sync
from timeledger.sources import landed
from tests.oracle import assert_same, duck

# (job, reference SQL, ordered output)
CASES = {
    "day_overview": (jobs.day_overview, reports.DAY_OVERVIEW_SQL, True),
    "weekly_project_hours": (jobs.weekly_project_hours, reports.WEEKLY_PROJECT_HOURS_SQL, True),
    "unassigned_time": (jobs.unassigned_time, reports.UNASSIGNED_TIME_SQL, True),
    "category_usage_by_month": (jobs.category_usage_by_month, reports.CATEGORY_USAGE_BY_MONTH_SQL, True),
    "busy_time": (jobs.busy_time, reports.BUSY_TIME_SQL, False),
    "category_tree_hours": (jobs.category_tree_hours, reports.CATEGORY_TREE_HOURS_SQL, False),
    "event_conflicts": (jobs.event_conflicts, meetings.EVENT_CONFLICTS_SQL, False),
    "meeting_blocks": (jobs.meeting_blocks, meetings.MEETING_BLOCKS_SQL, False),
    "recurring_series": (jobs.recurring_series, meetings.RECURRING_SERIES_SQL, False),
    "project_time_split": (jobs.project_time_split, meetings.PROJECT_TIME_SPLIT_SQL, False),
    "common_free_time": (jobs.common_free_time, meetings.COMMON_FREE_TIME_SQL, False),
    "overview_corrections": (jobs.overview_corrections, monitoring.OVERVIEW_CORRECTIONS_SQL, False),
    "sync_changes": (jobs.sync_changes, monitoring.SYNC_CHANGES_SQL, False),
    "merge_lookalike_categories": (jobs.merge_lookalike_categories, sync.MERGED_LOOKALIKE_LINKS_SQL, False),
    "quarantine_table": (jobs.quarantine_table, ingest.VALIDATE_EVENTS_SQL, False),
    "mailbox_sync_status": (jobs.mailbox_sync_status, monitoring.MAILBOX_SYNC_STATUS_SQL, False),
    "overview_order": (jobs.overview_order, reports.OVERVIEW_ORDER_SQL, True),
    "event_project_activity": (jobs.event_project_activity, reports.EVENT_PROJECT_ACTIVITY_SQL, False),
    "event_minutes": (jobs.event_minutes, reports.EVENT_MINUTES_SQL, False),
    "year_events_with_categories": (jobs.year_events_with_categories, reports.YEAR_EVENTS_WITH_CATEGORIES_SQL, False),
    "day_agenda_json": (jobs.day_agenda_json, reports.DAY_AGENDA_JSON_SQL, True),
    "event_listing": (jobs.event_listing, reports.EVENT_LISTING_SQL, True),
    "event_listing_diagnostic": (jobs.event_listing_diagnostic, reports.EVENT_LISTING_DIAGNOSTIC_SQL, True),
    "text_labels": (jobs.text_labels, reports.TEXT_LABELS_SQL, False),
    "recent_events_top5": (jobs.recent_events_top5, reports.RECENT_EVENTS_TOP5_SQL, True),
    "event_counts": (jobs.event_counts, reports.EVENT_COUNTS_SQL, False),
    "live_events": (jobs.live_events, lookups.LIVE_EVENTS_SQL, False),
    "events_in_range": (jobs.events_in_range, lookups.EVENTS_IN_RANGE_SQL, True),
    "events_on_day": (jobs.events_on_day, lookups.EVENTS_ON_DAY_SQL, False),
    "events_in_year": (jobs.events_in_year, lookups.EVENTS_IN_YEAR_SQL, False),
    "events_since": (jobs.events_since, lookups.EVENTS_SINCE_SQL, False),
    "events_by_category": (jobs.events_by_category, lookups.EVENTS_BY_CATEGORY_SQL, False),
    "get_events": (jobs.get_events, lookups.GET_EVENTS_SQL, True),
    "events_matching": (jobs.events_matching, lookups.EVENTS_MATCHING_SQL, False),
    "first_event_dates": (jobs.first_event_dates, lookups.FIRST_EVENT_DATES_SQL, True),
    "events_by_start": (jobs.events_by_start, lookups.EVENTS_BY_START_SQL, True),
    "upcoming_per_user": (jobs.upcoming_per_user, lookups.UPCOMING_PER_USER_SQL, False),
    "to_calendar_date": (jobs.to_calendar_date, lookups.TO_CALENDAR_DATE_SQL, False),
    "scan_users": (jobs.scan_users, landed.SCAN_USERS_SQL, False),
    "scan_event_pages": (jobs.scan_event_pages, landed.SCAN_EVENT_PAGES_SQL, False),
    "sync_window": (jobs.sync_window, timezones.SYNC_WINDOW_SQL, False),
    "failed_fetches": (jobs.failed_fetches, landed.FAILED_FETCHES_SQL, False),
    "scan_mailbox_settings": (jobs.scan_mailbox_settings, landed.SCAN_MAILBOX_SETTINGS_SQL, False),
    "scan_zone_map": (jobs.scan_zone_map, landed.SCAN_ZONE_MAP_SQL, False),
    "users_with_mail": (jobs.users_with_mail, timezones.USERS_WITH_MAIL_SQL, False),
    "resolve_user_timezone": (jobs.resolve_user_timezone, timezones.RESOLVE_USER_TIMEZONE_SQL, False),
    "user_utc_window": (jobs.user_utc_window, timezones.USER_UTC_WINDOW_SQL, False),
    "format_times": (jobs.format_times, timezones.FORMAT_TIMES_SQL, False),
    "calendar_view": (jobs.calendar_view, timezones.CALENDAR_VIEW_SQL, True),
    "parse_event_times": (jobs.parse_event_times, ingest.PARSE_EVENT_TIMES_SQL, False),
    "normalize_events": (jobs.normalize_events, ingest.NORMALIZE_EVENTS_SQL, False),
    "validate_events": (jobs.validate_events, ingest.VALIDATE_EVENTS_SQL, False),
    "sync_summary": (jobs.sync_summary, ingest.SYNC_SUMMARY_SQL, False),
    "ingest_event_pages": (jobs.ingest_event_pages, ingest.INGEST_EVENT_PAGES_SQL, False),
    "last_arrival_events": (jobs.last_arrival_events, ingest.LAST_ARRIVAL_EVENTS_SQL, False),
    "json_fields": (jobs.json_fields, ingest.JSON_FIELDS_SQL, False),
    "stage_event_categories": (jobs.stage_event_categories, sync.STAGE_EVENT_CATEGORIES_SQL, False),
    "distinct_staged_names": (jobs.distinct_staged_names, sync.DISTINCT_STAGED_NAMES_SQL, False),
    "upsert_categories": (jobs.upsert_categories, sync.UPSERT_CATEGORIES_SQL, False),
    "get_or_create_categories": (jobs.get_or_create_categories, sync.GET_OR_CREATE_CATEGORIES_SQL, True),
    "categories_union": (jobs.categories_union, sync.CATEGORIES_UNION_SQL, True),
    "prune_event_links": (jobs.prune_event_links, sync.PRUNE_EVENT_LINKS_SQL, False),
    "insert_event_links": (jobs.insert_event_links, sync.INSERT_EVENT_LINKS_SQL, False),
    "link_event_categories": (jobs.link_event_categories, sync.LINK_EVENT_CATEGORIES_SQL, False),
    "upsert_events": (jobs.upsert_events, sync.UPSERT_EVENTS_SQL, False),
    "mark_events_deleted": (jobs.mark_events_deleted, events.MARK_EVENTS_DELETED_SQL, False),
    "purge_events_cascade": (jobs.purge_events_cascade, events.PURGE_EVENTS_CASCADE_SQL, False),
    "detect_deleted_events": (jobs.detect_deleted_events, events.DETECT_DELETED_EVENTS_SQL, False),
    "integrity_violations": (jobs.integrity_violations, audit.INTEGRITY_VIOLATIONS_SQL, False),
    "minute_diff": (jobs.minute_diff, jobs.MINUTE_DIFF_SQL, False),
    "quarter_hours": (jobs.quarter_hours, jobs.QUARTER_HOURS_SQL, False),
    "utc_to_local": (jobs.utc_to_local, jobs.UTC_TO_LOCAL_SQL, False),
    "clock_and_year": (jobs.clock_and_year, jobs.CLOCK_AND_YEAR_SQL, False),
    "classify_categories": (jobs.classify_categories, jobs.CLASSIFY_CATEGORIES_SQL, False),
    "event_categories": (jobs.event_categories, jobs.EVENT_CATEGORIES_SQL, False),
    "used_categories": (jobs.used_categories, jobs.USED_CATEGORIES_SQL, False),
    "events_left_categories": (jobs.events_left_categories, jobs.EVENTS_LEFT_CATEGORIES_SQL, False),
    "sql_views": (jobs.sql_views, jobs.SQL_VIEWS_SQL, False),
    "table_roundtrip": (jobs.table_roundtrip, jobs.TABLE_ROUNDTRIP_SQL, False),
    "table_lifecycle": (jobs.table_lifecycle, jobs.TABLE_LIFECYCLE_SQL, False),
    "sync_calendar": (jobs.sync_calendar, sync.SYNC_CALENDAR_SQL, False),
    "sync_calendar_categories": (jobs.sync_calendar_categories, sync.SYNC_CALENDAR_CATEGORIES_SQL, False),
    "sync_calendar_links": (jobs.sync_calendar_links, sync.SYNC_CALENDAR_LINKS_SQL, False),
    "day_overview_after_sync": (jobs.day_overview_after_sync, sync.DAY_OVERVIEW_AFTER_SYNC_SQL, True),
    "backfill_sync": (jobs.backfill_sync, sync.SYNC_CALENDAR_SQL, False),
    "continuous_sync": (jobs.continuous_sync, sync.SYNC_CALENDAR_SQL, False),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, con, name):
    job, sql, ordered = CASES[name]
    assert_same(job(spark, folder), con, sql, ordered=ordered)


def test_results_do_not_depend_on_session_zone(spark, folder, con):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for name in ["day_overview", "utc_to_local", "user_utc_window", "normalize_events", "upsert_events"]:
            job, sql, ordered = CASES[name]
            assert_same(job(spark, folder), con, sql, ordered=ordered)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sync_writes_the_quarantine(spark, folder, con):
    from timeledger.operators.distribute import fresh_folder
    from timeledger.settings import DEFAULT_RUN
    from timeledger.sources.storage import StateStore
    root = fresh_folder(spark, "test-quarantine")
    sync.sync_calendar(spark, folder, folder, root, DEFAULT_RUN)
    written = StateStore(spark, root).read_extra(1, "quarantine")
    assert_same(written, con, ingest.VALIDATE_EVENTS_SQL)
