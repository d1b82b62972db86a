"""Scenarios: ingest, merges and lookups on small batches built here."""

import datetime as dt

import pytest

from timeledger.operators import categories as C
from timeledger.operators import events as E
from timeledger.operators import ingest as I
from timeledger.operators import lookups as L
from timeledger.operators import timezones as Z
from timeledger.operators.links import link_event_categories
from timeledger.plans.sync import merge_batch
from timeledger.sources import landed as LD
from timeledger.sources.tables import CalendarTables
from tests.builders import (categories_df, directory_df, events_df, links_df, page, pages_df, raw_event)

AS_OF = dt.datetime(2026, 1, 12, 7)
U = "test@example.com"


def ingest(spark, pages):
    return I.ingest_event_pages(pages_df(spark, pages), AS_OF)


def sync_pages(spark, stored, pages):
    batch = I.last_arrival_events(ingest(spark, pages).valid)
    return merge_batch(stored, batch, AS_OF)


def empty_store(spark):
    return CalendarTables(events_df(spark, []), categories_df(spark, []), links_df(spark, []))


def link_names(tables):
    named = tables.links.join(tables.categories, "category_id").select("event_id", "name")
    out = {}
    for r in named.collect():
        out.setdefault(r["event_id"], set()).add(r["name"])
    return out


def test_insert_then_update_replaces_text_and_links(spark):
    first = sync_pages(spark, empty_store(spark), [
        page(U, 1, 1, [raw_event("e1", "2024-01-15T09:00:00", "2024-01-15T10:00:00", ["Initial", "Categories"],
                                 subject="Old", body="old")]),
        page(U, 1, 2, []),
    ])
    assert [r["subject"] for r in first.events.collect()] == ["Old"]
    assert link_names(first) == {"e1": {"Initial", "Categories"}}
    second = sync_pages(spark, first, [
        page(U, 2, 1, [raw_event("e1", "2024-01-15T09:00:00", "2024-01-15T10:00:00", ["Updated", "New Category"],
                                 subject="New", body="new")]),
    ])
    row = second.events.first()
    assert (row["subject"], row["description"], row["is_deleted"]) == ("New", "new", False)
    assert link_names(second) == {"e1": {"Updated", "New Category"}}
    # Unused categories stay and keep their ids.
    ids = {r["name"]: r["category_id"] for r in second.categories.collect()}
    assert ids["Initial"] == {r["name"]: r["category_id"] for r in first.categories.collect()}["Initial"]
    assert len(ids) == 4


def test_bulk_events_share_one_category(spark):
    events = [raw_event(f"b{i}", f"2024-01-{10 + i}T09:00:00", f"2024-01-{10 + i}T10:00:00", ["Shared"]) for i in range(5)]
    out = sync_pages(spark, empty_store(spark), [page(U, 1, 1, events)])
    assert out.events.count() == 5 and out.categories.count() == 1 and out.links.count() == 5


def test_case_variants_collapse_and_empty_list_clears(spark):
    out = sync_pages(spark, empty_store(spark), [
        page(U, 1, 1, [raw_event("c1", "2024-01-15T09:00:00", "2024-01-15T10:00:00", ["Work", "work", "WORK ", "Meeting"]),
                       raw_event("c2", "2024-01-15T09:00:00", "2024-01-15T10:00:00", [])]),
    ])
    assert link_names(out) == {"c1": {"Work", "Meeting"}}
    cleared = sync_pages(spark, out, [page(U, 2, 1, [raw_event("c1", "2024-01-15T09:00:00", "2024-01-15T10:00:00", None)])])
    assert cleared.events.count() == 2
    assert link_names(cleared) == {}


def test_rejections_carry_first_reason(spark):
    long_name = "x" * 256
    result = ingest(spark, [page(U, 1, 1, [
        raw_event(None, "2024-01-15T09:00:00", "2024-01-15T10:00:00"),
        raw_event("", "2024-01-15T09:00:00", "2024-01-15T10:00:00"),
        raw_event("r1", "junk", "2024-01-15T10:00:00"),
        raw_event("r2", "2024-01-15T09:00:00", None),
        raw_event("r3", "2024-01-15T09:00:00", "2024-01-15T10:00:00", [long_name]),
        raw_event("r4", "2024-01-15T10:00:00", "2024-01-15T09:00:00"),
        raw_event("ok", "2024-01-15T10:00:00", "2024-01-15T10:00:00"),
    ])])
    reasons = [r["reject_reason"] for r in result.quarantine.orderBy("pos").collect()]
    assert reasons == ["missing_id", "missing_id", "bad_start", "bad_end", "too_long", "end_before_start"]
    assert [r["event_id"] for r in result.valid.collect()] == ["ok"]


def test_failed_page_drops_the_whole_fetch_only(spark):
    pages = pages_df(spark, [
        page(U, 1, 1, [raw_event("a", "2024-01-15T09:00:00", "2024-01-15T10:00:00")]),
        page(U, 1, 2, None, status=429),
        page("other@example.com", 1, 1, [raw_event("b", "2024-01-15T09:00:00", "2024-01-15T10:00:00")]),
        page("third@example.com", 1, 1, None),
    ])
    failed = {(r["user_email"], r["reason"], r["first_bad_page"]) for r in LD.failed_fetches(pages).collect()}
    assert failed == {(U, "status_429", 2), ("third@example.com", "empty_envelope", 1)}
    assert [r["raw"]["id"] for r in LD.scan_event_pages(pages).collect()] == ["b"]


def test_last_arrival_wins_over_landing_time(spark):
    late = dt.datetime(2026, 1, 12, 6, 30)
    valid = ingest(spark, [
        page(U, 7002, 1, [raw_event("e", "2024-01-15T09:00:00", "2024-01-15T10:00:00", subject="newer")]),
        page(U, 7001, 1, [raw_event("e", "2024-01-15T09:00:00", "2024-01-15T10:00:00", subject="older")], fetched_at=late),
    ]).valid
    assert I.last_arrival_events(valid).first()["subject"] == "newer"


def test_replay_changes_nothing_but_updated_at(spark):
    pages = [page(U, 1, 1, [raw_event("e1", "2024-01-15T09:00:00", "2024-01-15T10:00:00", ["A", "B"])])]
    once = sync_pages(spark, empty_store(spark), pages)
    twice = sync_pages(spark, once, pages)
    assert sorted(once.events.collect()) == sorted(twice.events.collect())
    assert sorted(once.categories.collect()) == sorted(twice.categories.collect())
    assert sorted(once.links.collect()) == sorted(twice.links.collect())


def test_new_category_ids_follow_key_order(spark):
    stored = categories_df(spark, ["Zeta"], first_id=7)
    names = spark.createDataFrame([("b", "b"), ("a", "A"), ("zeta", "zeta")], "name_key string, name string")
    merged = {r["name"]: r["category_id"] for r in C.upsert_categories(stored, names, AS_OF).collect()}
    assert merged == {"Zeta": 7, "A": 8, "b": 9}


def test_links_of_other_events_and_orphans_stay(spark):
    links = links_df(spark, [("e1", 1), ("e1", 2), ("e1", 2), ("orphan", 3), ("e2", 1)])
    wanted = spark.createDataFrame([("e1", 2), ("e1", 4)], "event_id string, category_id bigint")
    ids = spark.createDataFrame([("e1",)], "event_id string")
    out = sorted((r["event_id"], r["category_id"], r["created_at"]) for r in
                 link_event_categories(links, ids, wanted, AS_OF).collect())
    t0 = dt.datetime(2024, 1, 1)
    assert out == [("e1", 2, t0), ("e1", 4, AS_OF), ("e2", 1, t0), ("orphan", 3, t0)]


def test_soft_delete_and_purge(spark):
    ev = events_df(spark, [dict(event_id="d1", start=dt.datetime(2025, 1, 1), end=dt.datetime(2025, 1, 1, 1)),
                           dict(event_id="D1", start=dt.datetime(2025, 1, 1), end=dt.datetime(2025, 1, 1, 1))])
    req = spark.createDataFrame([("d1",), ("d1",), ("unknown",)], "event_id string")
    marked = {r["event_id"]: r["is_deleted"] for r in E.mark_events_deleted(ev, req, AS_OF).collect()}
    assert marked == {"d1": True, "D1": False}
    kept_events, kept_links = E.purge_events_cascade(E.mark_events_deleted(ev, req, AS_OF),
                                                     links_df(spark, [("d1", 1), ("D1", 1)]), dt.datetime(2025, 7, 1))
    assert [r["event_id"] for r in kept_events.collect()] == ["D1"]
    assert [r["event_id"] for r in kept_links.collect()] == ["D1"]


def test_users_listing_stops_at_failed_page(spark):
    pages = directory_df(spark, [
        (1, 1, 200, [{"id": "1", "displayName": "One", "mail": "one@example.com", "userPrincipalName": "one"},
                     {"id": "2", "displayName": None, "mail": "two@example.com", "userPrincipalName": "two"},
                     {"id": "3", "displayName": "Room", "mail": "", "userPrincipalName": "room"}]),
        (1, 2, 503, None),
        (1, 3, 200, [{"id": "4", "displayName": "Late", "mail": "late@example.com", "userPrincipalName": "late"}]),
        (2, 1, 200, []),
    ])
    users = {r["mail"]: r["label"] for r in Z.users_with_mail(pages).collect()}
    assert users == {"one@example.com": "One (one@example.com)", "two@example.com": "No Name (two@example.com)"}


def test_zone_override_and_default(spark):
    mailboxes = spark.createDataFrame([("a@example.com",), ("b@example.com",), ("c@example.com",), ("d@example.com",)],
                                      "user_email string")
    settings = spark.createDataFrame([
        ("a@example.com", "W. Europe Standard Time", dt.datetime(2026, 1, 1)),
        ("b@example.com", "Pacific Standard Time", dt.datetime(2026, 1, 1)),
        ("c@example.com", "Mars Standard Time", dt.datetime(2026, 1, 1)),
    ], "user_email string, timeZone string, fetched_at timestamp_ntz")
    zone_map = spark.createDataFrame([
        (1, "W. Europe Standard Time", "001", "Europe/Berlin"),
        (2, "Pacific Standard Time", "001", "America/Los_Angeles"),
        (3, "Pacific Standard Time", "CA", "America/Vancouver"),
        (4, "India Standard Time", "001", "Asia/Calcutta"),
    ], "pos long, other string, territory string, type string")
    got = {r["user_email"]: r["iana"] for r in Z.resolve_zones(mailboxes, settings, zone_map, "UTC").collect()}
    assert got == {"a@example.com": "Europe/Amsterdam", "b@example.com": "America/Los_Angeles",
                   "c@example.com": "UTC", "d@example.com": "UTC"}


def test_get_events_argument_checks():
    with pytest.raises(ValueError, match="End date must be after start date"):
        L.check_get_events_args(dt.date(2024, 1, 2), dt.date(2024, 1, 1), None)
    with pytest.raises(ValueError, match="Must provide either date range or category"):
        L.check_get_events_args(None, None, None)
    L.check_get_events_args(dt.date(2024, 1, 1), dt.date(2024, 1, 1), None)
    L.check_get_events_args(None, None, "Work")


def test_unknown_category_gives_no_rows(spark):
    ev = events_df(spark, [dict(event_id="e", start=dt.datetime(2024, 1, 1), end=dt.datetime(2024, 1, 1, 1))])
    cats = categories_df(spark, ["[ACTIVITY] Meetings"])
    links = links_df(spark, [("e", 1)])
    assert L.events_by_category(ev, cats, links, "nothing").count() == 0
    assert L.events_by_category(ev, cats, links, "[activity] meetings  ", "TEST@example.com").count() == 1


def test_sync_can_soft_delete_what_the_latest_fetch_dropped(spark, tmp_path):
    import os
    from timeledger.operators.distribute import fresh_folder
    from timeledger.plans.sync import sync_calendar
    from timeledger.settings import DEFAULT_RUN
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plain = sync_calendar(spark, folder, folder, fresh_folder(spark, "t-sync"), DEFAULT_RUN)
    marked = sync_calendar(spark, folder, folder, fresh_folder(spark, "t-sync"), DEFAULT_RUN, detect_deletions=True)
    from timeledger.plans.sync import deleted_in_latest_fetches, read_landed_inputs
    gone = {r["event_id"] for r in deleted_in_latest_fetches(read_landed_inputs(spark, folder),
                                                             plain.events, DEFAULT_RUN).collect()}
    assert gone
    before = {r["event_id"]: r["is_deleted"] for r in plain.events.collect()}
    after = {r["event_id"]: r["is_deleted"] for r in marked.events.collect()}
    assert all(after[i] for i in gone)
    assert {i for i in after if after[i] != before[i]} == {i for i in gone if not before[i]}


def test_purge_commits_both_tables(spark):
    from timeledger.operators.distribute import fresh_folder
    from timeledger.plans.sync import purge_and_commit
    ev = events_df(spark, [dict(event_id="old", start=dt.datetime(2025, 1, 1), end=dt.datetime(2025, 1, 1, 1),
                                is_deleted=True),
                           dict(event_id="new", start=dt.datetime(2025, 8, 1), end=dt.datetime(2025, 8, 1, 1),
                                is_deleted=True)])
    t = CalendarTables(ev, categories_df(spark, ["A"]), links_df(spark, [("old", 1), ("new", 1), ("gone", 1)]))
    out = purge_and_commit(spark, t, fresh_folder(spark, "t-purge"), dt.datetime(2025, 7, 1))
    assert [r["event_id"] for r in out.events.collect()] == ["new"]
    assert sorted(r["event_id"] for r in out.links.collect()) == ["gone", "new"]
    assert out.categories.count() == 1


def test_sync_of_clean_input_passes_the_audit(spark):
    from timeledger.operators.audit import integrity_violations
    out = sync_pages(spark, empty_store(spark), [
        page(U, 1, 1, [raw_event("k1", "2024-01-15T09:00:00", "2024-01-15T10:00:00", ["A", "a ", "B"]),
                       raw_event("k2", "2024-01-16T09:00:00", "2024-01-16T10:00:00", ["B"])]),
        page(U, 2, 1, [raw_event("k1", "2024-01-15T09:00:00", "2024-01-15T11:00:00", ["C"])]),
    ])
    assert integrity_violations(*out).count() == 0
    assert link_names(out) == {"k1": {"C"}, "k2": {"B"}}
