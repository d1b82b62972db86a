"""Plan checks: pushed filters, pruned columns, no Python UDFs or Cartesian products."""

import os

import pytest

from timeledger import jobs
from timeledger.plans.sync import plan_sync, read_landed_inputs
from timeledger.settings import DEFAULT_RUN
from timeledger.sources.tables import read_stored

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

READ_ONLY_JOBS = [
    "day_overview", "event_project_activity", "event_minutes", "year_events_with_categories", "day_agenda_json",
    "event_listing", "event_listing_diagnostic", "text_labels", "recent_events_top5", "event_counts", "minute_diff",
    "quarter_hours", "utc_to_local", "to_calendar_date", "clock_and_year", "classify_categories", "event_categories",
    "used_categories", "events_left_categories", "stage_event_categories", "distinct_staged_names", "scan_users",
    "users_with_mail", "scan_mailbox_settings", "scan_zone_map", "resolve_user_timezone", "user_utc_window",
    "format_times", "calendar_view", "failed_fetches", "parse_event_times", "json_fields", "normalize_events",
    "validate_events", "sync_summary", "last_arrival_events", "upsert_events", "mark_events_deleted",
    "purge_events_cascade", "detect_deleted_events", "integrity_violations", "live_events", "events_in_range",
    "events_on_day", "events_in_year", "events_since", "events_by_category", "get_events", "events_matching",
    "first_event_dates", "upcoming_per_user", "sql_views",
]


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_or_cartesian(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert not [f for f in FORBIDDEN if f in text], text


def test_sync_plan_has_no_python_or_cartesian(spark, folder):
    result = plan_sync(read_landed_inputs(spark, folder), read_stored(spark, folder), DEFAULT_RUN)
    for df in (*result.tables, result.quarantine):
        text = plan_text(df)
        assert not [f for f in FORBIDDEN if f in text]


def test_range_filter_reaches_scan(spark, folder):
    text = plan_text(jobs.events_in_range(spark, folder))
    assert "PushedFilters: [IsNotNull(start_date), IsNotNull(end_date), GreaterThanOrEqual(start_date" in text


def test_year_filter_is_a_pushed_range(spark, folder):
    text = plan_text(jobs.events_in_year(spark, folder))
    assert "GreaterThanOrEqual(start_date,2025-01-01T00:00)" in text and "LessThan(start_date,2026-01-01T00:00)" in text


def test_minutes_do_not_read_description(spark, folder):
    text = plan_text(jobs.event_minutes(spark, folder))
    assert "ReadSchema: struct<event_id:string,start_date:timestamp_ntz,end_date:timestamp_ntz,is_deleted:boolean>" in text


def test_top5_per_mailbox_is_limited_before_the_shuffle(spark, folder):
    assert "WindowGroupLimit" in plan_text(jobs.upcoming_per_user(spark, folder))


def test_category_table_is_broadcast(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.day_overview(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" in text


def test_parsing_times_reads_no_text(spark, folder):
    plan = plan_text(jobs.parse_event_times(spark, folder))
    assert "dateTime" in plan and "content:string" not in plan and "subject:string" not in plan


def test_pages_without_copies_are_not_shuffled(spark, folder):
    plan = plan_text(jobs.normalize_events(spark, folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
