"""Event history and stored day overview against the committed versions they follow. Made-up events and mailboxes."""

import datetime as dt
import os
from dataclasses import replace

import pytest

from tests.builders import  page, raw_event
from tests.test_repeated_sync import U, State
from timeledger.operators.distribute import key_filter, split_listed
from timeledger.plans import reports
from timeledger.plans.sync import delete_and_commit, purge_and_commit, undo_and_commit
from timeledger.settings import DEFAULT_RUN
from timeledger.sources.storage import StateStore

ZONE = DEFAULT_RUN.report_tz
at = lambda hour, minute=0: dt.datetime(2026, 1, 12, hour, minute)


def expected_history(versions):
    """(event_id, valid_from, valid_to, content) from the contents after each change and the time of the change."""
    rows, current = [], {}
    for when, now in versions:
        for event_id in current.keys() | now.keys():
            since, old = current.get(event_id, (None, None))
            if old == now.get(event_id):
                continue
            if old is not None:
                rows.append((event_id, since, when, old))
            current[event_id] = (when, now.get(event_id))
        current = {e: c for e, c in current.items() if c[1] is not None}
    return sorted(rows + [(e, since, None, now) for e, (since, now) in current.items()], key=repr)


def expected_overview(versions):
    """Key -> (minutes, changed_at) from whole reports after each change."""
    rows = {}
    for when, report in versions:
        new = {tuple(r[c] for c in reports.OVERVIEW_KEY): r.total_minutes for r in report.collect()}
        rows = {key: (minutes, rows[key][1] if key in rows and rows[key][0] == minutes else when) for key, minutes in new.items()}
    return rows


def overview_rows(df):
    return {tuple(r[c] for c in reports.OVERVIEW_KEY): (r.total_minutes, r.changed_at) for r in df.collect()}


def test_key_filter_keeps_every_listed_key(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, concat('k', id)) AS name", "id")
    maybe, others = split_listed(rows, key_filter(rows.where("id % 10 = 0"), "name"), "name")
    found = {r.id for r in maybe.collect()}
    assert found >= {7, *range(0, 20_000, 10)} and len(found) < 2_100
    assert {r.id for r in others.collect()} == set(range(20_000)) - found


def test_undone_sync_takes_its_pages_again(spark):
    state, later = State(spark), replace(DEFAULT_RUN, as_of=at(9))
    event = lambda name, subject: raw_event(name, "2026-01-13T09:00:00", "2026-01-13T10:00:00", ["X", subject], subject)
    pages = [page(U, 1, 1, [event("a", "one"), event("b", "one")])]
    tables = lambda: [sorted(t.collect()) for t in state.store.read()]
    state.sync(pages)
    before = tables()
    pages.append(page(U, 2, 1, [event("a", "two"), event("new", "two")]))
    state.sync(pages, later)
    after = tables()
    undo_and_commit(state.store)
    assert tables() == before != after and state.store.committed() == {1, 2, 3}
    state.sync(pages, later)
    assert tables() == after


def test_record_of_merged_events_does_not_grow_with_repeated_fetches(spark):
    from timeledger.plans.sync import MERGED_EVENTS, MERGED_SCHEMA
    state, pages = State(spark), []
    for number in range(1, 5):
        month = 1 + number % 2
        pages.append(page(U, number, 1, [raw_event(f"e{n}", f"2026-0{month}-13T09:00:00", f"2026-0{month}-13T10:00:00") for n in range(3)]))
        state.sync(pages)
    record = state.store.read_record(4, MERGED_EVENTS, MERGED_SCHEMA).collect()
    assert sorted((r.event_id, r.fetch_seq) for r in record) == [("e0", 4), ("e1", 4), ("e2", 4)]


def test_date_with_z_reaches_the_table(spark):
    state = State(spark)
    state.sync([page(U, 1, 1, [raw_event("z", "2026-01-13Z", "2026-01-14Z"), raw_event("offset", "2026-01-13+02:00", "2026-01-14")])])
    assert [(r.event_id, r.start_date, r.end_date) for r in state.store.read().events.collect()] == [
        ("z", dt.datetime(2026, 1, 13), dt.datetime(2026, 1, 14))]
