"""Reports on how meetings lie in time: hand-written results, and crowded made-up calendars against SQL over pairs and minutes."""

import datetime as dt
import random

import duckdb
import pytest

from tests.builders import categories_df, events_df, links_df
from tests.oracle import assert_same
from timeledger import schemas as S
from timeledger.plans import meetings, reports, suggestions
from timeledger.plans.meetings import common_free_time, event_conflicts, meeting_blocks, project_time_split, recurring_series

ZONE = "Europe/Amsterdam"
at = lambda text: dt.datetime.fromisoformat(text)


def calendar(spark, *rows):
    """Events from (id, start, end) and further columns."""
    return events_df(spark, [dict(event_id=e, start=at(a), end=at(b), **(more[0] if more else {})) for e, a, b, *more in rows])


@pytest.fixture(scope="module")
def crowded(spark):
    """Many events of few mailboxes on few days: equal starts, no length, several days, ends before starts."""
    random.seed(11)
    rows, links = [], []
    for n in range(600):
        start = dt.datetime(2026, 3, 27) + dt.timedelta(minutes=random.randrange(0, 5 * 1440, random.choice([1, 30, 240])), seconds=random.choice([0, 0, 20]))
        length = dt.timedelta(minutes=random.choice([0, 0, 10, 30, 60, 400, 3000, -5]), seconds=random.choice([0, 0, 50]))
        rows.append(dict(event_id=f"e{n}", user_email=f"u{n % 25}@x.example", start=start, end=start + length,
                         subject=random.choice(["A", " a", None, "", "B"]), is_deleted=n % 20 == 0))
        links += [(f"e{n}", c) for c in random.sample([1, 2, 3, 4], random.choice([0, 1, 1, 2]))]
    for n in range(60):  # one mailbox in one place of the week, dates left out at random
        start = dt.datetime(2025, 6, 3, 9) + dt.timedelta(weeks=random.randrange(40), hours=random.choice([0, 1]))
        rows.append(dict(event_id=f"s{n}", user_email="series@x.example", subject="S", start=start, end=start + dt.timedelta(minutes=30)))
    tables = events_df(spark, rows), categories_df(spark, ["[PROJECT] A", "[project] B", "[PROJECT] C", "other"]), links_df(spark, links)
    con = duckdb.connect()
    for name, table in zip(S.STORED_TABLES, tables):
        con.register(f"{name}_rows", table.toArrow())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")
    return tables, con


def test_crowded_calendars_match_sql(crowded):
    tables, con = crowded
    events = tables[0]
    assert_same(event_conflicts(events), con, meetings.EVENT_CONFLICTS_SQL)
    assert_same(meeting_blocks(events), con, meetings.MEETING_BLOCKS_SQL)
    assert_same(recurring_series(events, ZONE), con, meetings.RECURRING_SERIES_SQL)
    assert recurring_series(events, ZONE).count() > 3
    assert_same(project_time_split(*tables, ZONE), con, meetings.PROJECT_TIME_SPLIT_SQL)
    assert_same(common_free_time(*tables, ZONE), con, meetings.COMMON_FREE_TIME_SQL)


def test_conflicts_by_hand(spark):
    events = calendar(spark, ("a", "2026-01-13T09:00", "2026-01-13T10:00"), ("b", "2026-01-13T10:00", "2026-01-13T11:00"),
                      ("point", "2026-01-13T10:30", "2026-01-13T10:30"), ("edge", "2026-01-13T10:00", "2026-01-13T10:00"),
                      ("long", "2026-01-01T00:00", "2026-02-01T00:00"), ("else", "2026-01-13T09:00", "2026-01-13T10:00", {"user_email": "o@x.example"}))
    assert {r.event_id: (r.conflicts, r.first_event_id) for r in event_conflicts(events).collect()} == {
        "a": (1, "long"), "b": (2, "long"), "point": (2, "long"), "edge": (1, "long"), "long": (4, "a")}


def test_blocks_by_hand(spark):
    events = calendar(spark, ("a", "2026-01-13T09:00", "2026-01-13T12:00"), ("b", "2026-01-13T09:30", "2026-01-13T10:00"),
                      ("c", "2026-01-13T12:14:59", "2026-01-13T13:00"), ("d", "2026-01-13T13:15", "2026-01-14T00:10"), ("e", "2026-01-14T00:20", "2026-01-14T00:20"))
    assert sorted((r.block_start, r.block_end, r.events) for r in meeting_blocks(events).collect()) == [
        (at("2026-01-13T09:00"), at("2026-01-13T13:00"), 3), (at("2026-01-13T13:15"), at("2026-01-14T00:20"), 2)]


def test_series_keep_their_local_time_and_share_a_date(spark):
    days = ["2026-03-10T09:00", "2026-03-17T09:00", "2026-03-24T09:00", "2026-03-31T08:00", "2026-04-14T08:00", "2026-04-28T08:00"]  # summer time begins on 29 March
    events = calendar(spark, *((day, day, day[:14] + "30", {"subject": " Jour Fixe"}) for day in days), ("twice", "2026-03-17T09:00:30", "2026-03-17T10:00"))
    events = events.unionByName(calendar(spark, ("again", days[1], "2026-03-17T10:00", {"subject": "jour fixe "})))
    assert sorted((r.subject, r.first_start, r.period_weeks, r.occurrences, r.minutes) for r in recurring_series(events, ZONE).collect()) == [
        ("jour fixe", at("2026-03-10T10:00"), 1, 4, 180), ("jour fixe", at("2026-03-31T10:00"), 2, 3, 90)]


def test_shared_minutes_and_free_time_by_hand(spark):
    events = calendar(spark, ("a", "2026-01-13T08:00", "2026-01-13T10:00"), ("b", "2026-01-13T09:00", "2026-01-13T11:00"),
                      ("none", "2026-01-13T10:30", "2026-01-13T11:30"), ("night", "2026-01-12T00:00", "2026-01-13T08:00", {"user_email": "o@x.example"}),
                      ("o", "2026-01-13T15:30", "2026-01-13T15:30", {"user_email": "o@x.example"}))
    tables = events, categories_df(spark, ["[PROJECT] A", "[PROJECT] B"]), links_df(spark, [("a", 1), ("b", 1), ("b", 2), ("o", 2)])
    split = {r.project_name: r.minutes for r in project_time_split(*tables, ZONE).where("user_email = 'test@example.com'").collect()}
    assert split == {"[PROJECT] A": pytest.approx(120), "[PROJECT] B": pytest.approx(60), None: pytest.approx(30)}
    free = {r.project_name: (r.mailboxes, r.free_from, r.free_minutes) for r in common_free_time(*tables, ZONE).collect()}
    assert free == {"[PROJECT] A": (1, at("2026-01-13T12:30"), 270), "[PROJECT] B": (2, at("2026-01-13T12:30"), 270)}


def test_category_levels_by_hand(spark):
    events = calendar(spark, *((e, "2026-01-13T09:00", "2026-01-13T10:00") for e in "abc"), ("gone", "2026-01-13T09:00", "2026-01-13T10:00", {"is_deleted": True}))
    categories = categories_df(spark, ["Zoo / x/y", "zoo /  / Ape ", "ZOO", "Other", " / "])
    rows = reports.category_tree_hours(events, categories, links_df(spark, [("a", 1), ("a", 2), ("b", 2), ("b", 2), ("c", 3), ("gone", 4), ("c", 5)]))
    assert sorted(tuple(r) for r in rows.collect()) == [("Zoo", 1, 3, 180, 3.0), ("Zoo / x/y", 2, 1, 60, 1.0), ("zoo / Ape", 2, 2, 120, 2.0)]


def test_percentiles_keep_their_bound_when_combined(spark):
    random.seed(4)
    start = dt.datetime(2026, 1, 13)
    lengths = [(f"u{n % 7}", int(random.paretovariate(0.7) * 5) % 5000) for n in range(6000)] + [("one", 7)]
    events = events_df(spark, [dict(event_id=str(n), user_email=u, start=start, end=start + dt.timedelta(minutes=m)) for n, (u, m) in enumerate(lengths)])
    rows = reports.length_percentiles(reports.length_summaries(events, ZONE)).collect()
    assert len(rows) == 9
    for row in rows:
        group = [m for u, m in lengths if row.user_email in (None, u)]
        assert row.events == len(group)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in group and sum(m < v for m in group) <= (q + 0.01) * len(group) and sum(m <= v for m in group) >= (q - 0.01) * len(group)


def test_suggestions_follow_a_telling_word(spark):
    random.seed(6)
    noise, before = ["call", "sync", "review", "plan", "weekly"], dt.datetime(2026, 1, 1)
    rows, links = [], []
    for n in range(900):
        project, start = n % 15, dt.datetime(2025, 12, 1 + n % 28) if n < 600 else dt.datetime(2026, 1, 2)
        subject = " ".join([random.choice(noise), f"Topic{project}:", random.choice(noise)])
        rows.append(dict(event_id=f"e{n}", user_email=f"u{n % 4}", start=start, end=start, subject=subject))
        if n < 800:
            links.append((f"e{n}", project + 1))
    rows += [dict(event_id="plain", start=before, end=before, subject=None), dict(event_id="gone", start=before, end=before, is_deleted=True)]
    tables = events_df(spark, rows), categories_df(spark, [f"[PROJECT] {n:02}" for n in range(15)]), links_df(spark, links)
    found = {r.event_id: r for r in suggestions.suggested_project(*tables, before).collect()}
    assert set(found) == {f"e{n}" for n in range(600, 900)} | {"plain"}
    assert all(found[f"e{n}"].project_name == f"[PROJECT] {n % 15:02}" and found[f"e{n}"].held_out == (n < 800) for n in range(600, 900))
    assert found["plain"].project_name and 0 <= found["plain"].score < found["e700"].score <= 1
    accuracy = suggestions.suggestion_accuracy(suggestions.suggested_project(*tables, before), *tables, before).first()
    assert (accuracy.events, accuracy.right) == (200, 1.0) and accuracy.most_frequent < 0.1
    # No task sorts the words of its events to find the surest.
    assert "SortAggregate" not in suggestions.suggested_project(*tables, before)._jdf.queryExecution().toString()
    nothing = suggestions.suggested_project(*tables, dt.datetime(2020, 1, 1)).where("project_name is not null or score != 0")
    assert nothing.count() == 0
