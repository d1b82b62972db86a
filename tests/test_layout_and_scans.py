"""File layout of written tables, pruned page scans, and odd landed values."""

import datetime as dt
import re

import pytest

from tests.builders import categories_df, events_df, links_df, page, pages_df, raw_event
from timeledger.functions.times import parse_service_time
from timeledger.operators.distribute import fresh_folder
from timeledger.plans.reports import text_labels
from timeledger.plans.sync import merge_touched_months, purge_and_commit, windowed_events
from timeledger.sources import landed as LD
from timeledger.sources import storage as ST
from timeledger.sources.tables import CalendarTables
from timeledger import jobs

NINE = dt.datetime(2025, 1, 1, 9)


def many_events(spark, n=600, months=6):
    starts = [NINE + dt.timedelta(days=31 * (k % months)) for k in range(n)]
    return events_df(spark, [dict(event_id=f"e{k}", start=s, end=s) for k, s in enumerate(starts)])


def test_files_follow_the_months_not_the_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        out = fresh_folder(spark, "t-layout")
        ST.write_event_table(many_events(spark).repartition(64), out)
        assert len(spark.read.parquet(out).inputFiles()) <= 12
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_merged_months_come_in_large_partitions(spark):
    store = ST.StateStore(spark, fresh_folder(spark, "t-merged"))
    links = links_df(spark, [])
    store.write(0, CalendarTables(many_events(spark), categories_df(spark, []), links), by_month=True)
    batch = many_events(spark, 60).repartition(8)
    events, _, months = merge_touched_months(store, 0, store.read(0).events, batch, NINE, links)
    assert events.rdd.getNumPartitions() == 1 and events.count() == 600 and len(months) == 6


def test_events_are_not_shuffled_to_find_their_mailbox(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        windows = spark.createDataFrame([("test@example.com", NINE, NINE + dt.timedelta(days=40))],
                                        "user_email string, window_start timestamp_ntz, window_end timestamp_ntz")
        found = windowed_events(many_events(spark), windows)
        assert "SortMergeJoin" not in found._jdf.queryExecution().toString() and found.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_large_month_is_written_by_several_tasks(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "20k")
    try:
        out = fresh_folder(spark, "t-large-month")
        ST.write_event_table(many_events(spark, 20_000, 1).repartition(8), out)
        assert len(spark.read.parquet(out).inputFiles()) > 1
    finally:
        spark.conf.unset(key)


def test_purge_rewrites_only_months_that_lose_an_event(spark):
    gone = dict(event_id="gone", start=NINE, end=NINE, is_deleted=True)
    kept = dict(event_id="kept", start=NINE + dt.timedelta(days=90), end=NINE + dt.timedelta(days=90))
    tables = CalendarTables(events_df(spark, [gone, kept]), categories_df(spark, ["A"]), links_df(spark, [("gone", 1), ("kept", 1)]))
    state = fresh_folder(spark, "t-purge-months")
    store = ST.StateStore(spark, state)
    store.write(1, tables)
    left = purge_and_commit(spark, tables, state, dt.datetime(2026, 1, 1))
    assert [r.event_id for r in left.events.collect()] == ["kept"] == [r.event_id for r in left.links.collect()]
    assert store.manifest(2)["calendar_event"]["2025-04"] == store.manifest(1)["calendar_event"]["2025-04"]


def read_schema(df):
    return " ".join(re.findall(r"ReadSchema: (.*)", df._jdf.queryExecution().toString()))


def test_page_scans_read_no_event_text(spark):
    path = fresh_folder(spark, "t-pages")
    pages_df(spark, [page("u@x", 1, 1, [raw_event("a", "2026-01-01", "2026-01-02")])]).write.parquet(path)
    pages = spark.read.parquet(path)
    assert "status" in read_schema(LD.failed_fetches(pages)) and "body" not in read_schema(LD.failed_fetches(pages))
    assert "content" not in read_schema(LD.complete_fetches(pages)) and "subject" not in read_schema(LD.complete_fetches(pages))


def test_page_without_status_is_bad(spark):
    pages = pages_df(spark, [page("u@x", 1, 1, [raw_event("a", "2026-01-01", "2026-01-02")], status=None), page("u@x", 2, 1, [])])
    assert [(r.fetch_seq, r.first_bad_page, r.reason, r.pages) for r in LD.failed_fetches(pages).collect()] == [(1, 1, "status_null", 1)]
    assert LD.scan_event_pages(pages).count() == 0


@pytest.mark.parametrize("text, parsed", [("2026-01-01T10:00:00\n", None), ("2026-01-01\n", None), ("2026-01-01", dt.datetime(2026, 1, 1))])
def test_time_text_with_a_line_feed_is_unusable(spark, text, parsed):
    assert spark.createDataFrame([(text,)], "t string").select(parse_service_time("t")).first()[0] == parsed


def test_labels_shuffle_no_description(spark):
    events = many_events(spark, 5)
    plan = text_labels(events, categories_df(spark, ["A"]), links_df(spark, [("e1", 1)]))._jdf.queryExecution().optimizedPlan().toString()
    join = plan[plan.index("Join"):]
    assert re.search(r"Project \[event_id#\d+, .*AS preview", join)


def test_lifecycle_leaves_the_catalog_empty(spark, data_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    assert jobs.table_lifecycle(spark, f"{data_dir}/sf0.001").count() == 3
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_detected_deletions_are_committed(spark, data_dir):
    state = fresh_folder(spark, "t-detected")
    found = {r.event_id for r in jobs.detect_deleted_events(spark, f"{data_dir}/sf0.001", state=state).collect()}
    marked = ST.StateStore(spark, state).read().events
    stored = jobs.live_events(spark, f"{data_dir}/sf0.001")
    assert found and found == {r.event_id for r in stored.join(marked.where("is_deleted"), "event_id", "left_semi").collect()}
