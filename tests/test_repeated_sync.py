"""Refreshes that follow each other on one state. All events and mailboxes are made up."""

import datetime as dt
import os

from tests.builders import categories_df, directory_df, events_df, links_df, page, pages_df, raw_event
from timeledger import jobs
from timeledger.operators.distribute import fresh_folder
from timeledger.plans.sync import (
    LandedInputs, delete_and_commit, merge_lookalikes_and_commit, purge_and_commit, sync_landed,
)
from timeledger.settings import DEFAULT_RUN, RunSettings
from timeledger.sources.storage import StateStore
from timeledger.sources.tables import CalendarTables

U = "t@x.example"
LATER = RunSettings(as_of=dt.datetime(2026, 1, 19, 7), centre=dt.date(2026, 1, 19))


class State:
    """An empty state that refreshes can run on."""

    def __init__(self, spark):
        self.spark, self.store = spark, StateStore(spark, fresh_folder(spark, "t-repeat"))
        self.start = CalendarTables(events_df(spark, []), categories_df(spark, []), links_df(spark, []))

    def sync(self, pages, settings=DEFAULT_RUN, **options):
        user = {"id": U, "displayName": "T", "mail": U, "userPrincipalName": U}
        landed = LandedInputs(
            directory_df(self.spark, [(1, 1, 200, [user])]),
            self.spark.createDataFrame([], "user_email string, timeZone string, fetched_at timestamp_ntz"),
            self.spark.createDataFrame([], "pos long, other string, territory string, type string"), pages_df(self.spark, pages))
        sync_landed(landed, self.start, self.store, settings, **options)
        return self.events()

    def events(self):
        return {r.event_id: (r.subject, r.is_deleted, r.updated_at) for r in self.store.read().events.collect()}


def event(name, subject, day="2026-01-13", categories=("X",)):
    return raw_event(name, f"{day}T09:00:00", f"{day}T10:00:00", list(categories), subject)


def test_sync_without_new_pages_commits_nothing(spark):
    state, pages = State(spark), [page(U, 1, 1, [event("a", "one")])]
    first = state.sync(pages)
    assert state.sync(pages, LATER) == first == {"a": ("one", False, DEFAULT_RUN.as_of)}
    assert state.sync(pages * 2, LATER, detect_deletions=True) == first
    assert state.store.committed() == {1}


def test_deleted_and_purged_events_stay_away_until_a_newer_version_lands(spark):
    state = State(spark)
    pages = [page(U, 2, 1, [event("kept", "k"), event("deleted", "d"), event("purged", "p"), event("back", "b")])]
    state.sync(pages)
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "event_id string")
    delete_and_commit(state.store, state.start, ids("purged"), DEFAULT_RUN.as_of)
    purge_and_commit(spark, state.start, state.store.root, dt.datetime(2027, 1, 1))
    delete_and_commit(state.store, state.start, ids("deleted", "back"), DEFAULT_RUN.as_of)
    # A late page of an earlier fetch, and a newer fetch with one of the events.
    pages += [page(U, 1, 1, [event(n, "older") for n in ("kept", "deleted", "purged", "only late")]), page(U, 3, 1, [event("back", "newer")])]
    assert state.sync(pages, LATER) == {
        "kept": ("k", False, DEFAULT_RUN.as_of), "deleted": ("d", True, DEFAULT_RUN.as_of),
        "back": ("newer", False, LATER.as_of), "only late": ("older", False, LATER.as_of)}


def test_page_of_a_fetch_with_a_bad_page_taken_before_is_left_out(spark):
    state, bad = State(spark), page(U, 1, 2, None, status=500)
    assert state.sync([bad]) == {}
    assert state.sync([bad, page(U, 1, 1, [event("a", "half")]), page(U, 2, 1, [event("b", "whole")])]).keys() == {"b"}


def test_window_moves_with_the_date_but_taken_pages_do_not_count_again(spark):
    state = State(spark)
    pages = [page(U, 1, 1, [event("far", "f", "2026-04-15")])]
    assert state.sync(pages) == {}
    assert state.sync([*pages, page(U, 2, 1, [event("next", "n", "2026-04-15")])], LATER).keys() == {"next"}


def test_records_in_many_parts_are_written_together(spark, monkeypatch):
    monkeypatch.setattr("timeledger.sources.storage.RECORD_PARTS", 2)
    state, pages = State(spark), []
    for number in range(1, 5):
        pages.append(page(U, number, 1, [event(f"e{number}", "s")]))
        state.sync(pages)
    assert len(state.store.manifest(4)["taken_pages"]) == 2
    assert state.sync(pages, LATER).keys() == {"e1", "e2", "e3", "e4"} and state.store.latest() == 4


def test_version_counts_of_two_refreshes_and_a_repeat(spark, data_dir):
    rows = jobs.sync_versions(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert sorted({r.version for r in rows}) == [1, 2] and len(rows) == 6


def test_lookalike_categories_become_one(spark):
    state = State(spark)
    # The same accent composed and decomposed, other case, outer spaces; the last one has no accent.
    state.sync([page(U, 1, 1, [event("a", "s", categories=["Café"]), event("b", "s", categories=["Caf\u00e9", "Cafe\u0301"]),
                               event("c", "s", categories=[" CAFÉ "]), event("d", "s", categories=["Cafe"])])])
    merged = merge_lookalikes_and_commit(state.store)
    names = {r.category_id: r.name for r in merged.categories.collect()}
    links = sorted((r.event_id, names[r.category_id]) for r in merged.links.collect())
    assert len(names) == 2 and "Cafe" in names.values()
    assert [e for e, _ in links] == ["a", "b", "c", "d"] and len({n for _, n in links[:3]}) == 1
    version = state.store.latest()
    merge_lookalikes_and_commit(state.store)
    assert state.store.latest() == version == 2


def test_a_deletion_writes_only_the_months_of_its_events(spark):
    days = {"a": dt.datetime(2026, 1, 5), "b": dt.datetime(2026, 1, 6), "c": dt.datetime(2026, 3, 1)}
    events = events_df(spark, [dict(event_id=name, start=day, end=day) for name, day in days.items()])
    tables = CalendarTables(events, categories_df(spark, ["[PROJECT] x"]), links_df(spark, [("a", 1), ("c", 1), ("gone", 1)]))
    store = StateStore(spark, fresh_folder(spark, "deletion"))
    store.write(1, tables)
    ids = spark.createDataFrame([("a",), ("a",), ("unknown",)], "event_id string")
    assert delete_and_commit(store, tables, ids, dt.datetime(2026, 1, 12)) == 2
    before, after = store.manifest(1), store.manifest(2)
    assert {name for name in before if before[name] != after[name]} == {"calendar_event"}
    assert before["calendar_event"]["2026-03"] == after["calendar_event"]["2026-03"]
    assert {r.event_id: r.is_deleted for r in store.read().events.collect()} == {"a": True, "b": False, "c": False}
    assert store.read().links.count() == 3
