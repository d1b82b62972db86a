"""Golden edge cases: day overview rules, minutes, zones and windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from timeledger.functions import times as TM
from timeledger.operators import lookups as L
from timeledger.operators.timezones import with_utc_window
from timeledger.plans import reports as R
from tests.builders import categories_df, events_df, links_df

D = dt.datetime
P_APOLLO, P_ZEUS = "[PROJECT] Apollo", "[PROJECT] Zeus"
A_DEV, A_TEST = "[ACTIVITY] Dev", "[ACTIVITY] Test"
BOTH = "Ops [project][activity]"
ANN, BOB = "ann@example.com", "bob@example.com"


@pytest.fixture(scope="module")
def golden(spark):
    names = [P_APOLLO, P_ZEUS, A_DEV, A_TEST, "Billable", BOTH]
    cid = {n: i + 1 for i, n in enumerate(names)}
    rows = [
        ("g01", ANN, "Ann", D(2024, 1, 15, 8), D(2024, 1, 15, 9), False, [P_APOLLO, A_DEV]),
        ("g02", ANN, "Ann", D(2024, 1, 15, 10, 0, 59), D(2024, 1, 15, 10, 8), False, [P_APOLLO, A_DEV]),
        ("g03", ANN, "Bob", D(2024, 1, 15, 11), D(2024, 1, 15, 11, 7), False, [P_APOLLO, A_DEV]),
        ("g04", ANN, "Ann", D(2024, 1, 15, 23, 30), D(2024, 1, 16, 0, 15), False, [P_APOLLO]),
        ("g05", BOB, "Bob", D(2024, 1, 15, 9), D(2024, 1, 15, 9, 30), False, [P_APOLLO, P_ZEUS, A_DEV, A_TEST]),
        ("g06", BOB, "Bob", D(2024, 1, 15, 12), D(2024, 1, 15, 13), True, [P_APOLLO]),
        ("g07", BOB, "Bob", D(2024, 1, 15, 14), D(2024, 1, 15, 15), False, [A_DEV, "Billable"]),
        ("g08", BOB, "Bob", D(2024, 1, 15, 16), D(2024, 1, 15, 17), False, []),
        ("g09", BOB, "Bob", D(2024, 3, 31, 0, 30), D(2024, 3, 31, 1, 30), False, [P_ZEUS]),
        ("g10", BOB, "Bob", D(2024, 1, 17, 22), D(2024, 1, 18, 2), False, [BOTH]),
    ]
    events = events_df(spark, [dict(event_id=i, user_email=u, user_name=n, start=s, end=e, is_deleted=d)
                               for i, u, n, s, e, d, _ in rows])
    # One link repeated on purpose: repeats count once.
    pairs = [(i, cid[c]) for i, *_, cats in rows for c in cats] + [("g01", cid[P_APOLLO])]
    return events, categories_df(spark, names), links_df(spark, pairs)


def test_day_overview_golden(golden):
    events, cats, links = golden
    got = [tuple(r) for r in R.day_overview(events, cats, links, "Europe/Amsterdam").collect()]
    day = dt.date
    assert got == [
        (ANN, "Ann", day(2024, 1, 15), P_APOLLO, A_DEV, 68, 1.25),
        (ANN, "Bob", day(2024, 1, 15), P_APOLLO, A_DEV, 7, 0.0),
        (ANN, "Ann", day(2024, 1, 16), P_APOLLO, None, 45, 0.75),
        (BOB, "Bob", day(2024, 1, 15), P_APOLLO, A_DEV, 30, 0.5),
        (BOB, "Bob", day(2024, 1, 15), P_APOLLO, A_TEST, 30, 0.5),
        (BOB, "Bob", day(2024, 1, 15), P_ZEUS, A_DEV, 30, 0.5),
        (BOB, "Bob", day(2024, 1, 15), P_ZEUS, A_TEST, 30, 0.5),
        (BOB, "Bob", day(2024, 1, 17), BOTH, BOTH, 240, 4.0),
        (BOB, "Bob", day(2024, 3, 31), P_ZEUS, None, 60, 1.0),
    ]


def test_overview_order_is_distributed_rank(golden):
    events, cats, links = golden
    ov = R.day_overview(events, cats, links, "Europe/Amsterdam", ordered=False)
    ranked = [(r["rank"], r["user_email"], r["user_name"], r["event_date"]) for r in R.overview_order(ov).collect()]
    assert [r[0] for r in ranked] == list(range(1, 10))
    assert ranked[1][2] == "Bob" and ranked[2][3] == dt.date(2024, 1, 16)


def test_fan_out_counts(golden):
    events, cats, links = golden
    rows = R.event_project_activity(events, cats, links).collect()
    per_event = {}
    for r in rows:
        per_event[r["event_id"]] = per_event.get(r["event_id"], 0) + 1
    assert per_event["g05"] == 4 and per_event["g08"] == 1 and "g06" not in per_event


def test_range_agenda_and_view(golden, spark):
    events, cats, links = golden
    in_range = {r["event_id"] for r in R.events_in_range(events, D(2024, 1, 15), D(2024, 1, 16)).collect()}
    assert in_range == {"g01", "g02", "g03", "g05", "g06", "g07", "g08"}
    agenda = [r["event_id"] for r in R.day_agenda_json(events, cats, links, dt.date(2024, 1, 15), "Europe/Amsterdam").collect()]
    assert agenda == ["g01", "g05", "g02", "g03", "g07", "g08", "g04"]
    windows = with_utc_window(spark.createDataFrame([(ANN, "Europe/Amsterdam")], "user_email string, iana string"),
                              dt.date(2024, 1, 15), dt.date(2024, 1, 15))
    view = [r["event_id"] for r in L.calendar_view(events, windows).collect()]
    assert view == ["g01", "g02", "g03"]


def test_agenda_json_shape(golden):
    events, cats, links = golden
    by_id = {r["event_id"]: r["categories"] for r in
             R.day_agenda_json(events, cats, links, dt.date(2024, 1, 15), "Europe/Amsterdam").collect()}
    assert by_id["g01"] == '[{"name":"[ACTIVITY] Dev"},{"name":"[PROJECT] Apollo"}]'
    assert by_id["g08"] is None


@pytest.mark.parametrize("zone, day, lo, hi", [
    ("Europe/Amsterdam", dt.date(2024, 1, 15), D(2024, 1, 14, 23), D(2024, 1, 15, 23)),
    ("Europe/Amsterdam", dt.date(2024, 3, 31), D(2024, 3, 30, 23), D(2024, 3, 31, 22)),
    ("America/Los_Angeles", dt.date(2024, 1, 15), D(2024, 1, 15, 8), D(2024, 1, 16, 8)),
    ("Asia/Calcutta", dt.date(2024, 1, 15), D(2024, 1, 14, 18, 30), D(2024, 1, 15, 18, 30)),
    # Midnight does not exist in Havana on 2024-03-10: it moves forward by the gap.
    ("America/Havana", dt.date(2024, 3, 10), D(2024, 3, 10, 5), D(2024, 3, 11, 4)),
])
def test_user_utc_window(spark, zone, day, lo, hi):
    df = spark.createDataFrame([("x@example.com", zone)], "user_email string, iana string")
    r = with_utc_window(df, day, day).first()
    assert (r["window_start"], r["window_end"]) == (lo, hi)


def test_inverted_window_raises(spark):
    df = spark.createDataFrame([("x@example.com", "UTC")], "user_email string, iana string")
    with pytest.raises(ValueError):
        with_utc_window(df, dt.date(2024, 1, 2), dt.date(2024, 1, 1))


@pytest.mark.parametrize("text, expected", [
    ("2024-01-15T09:00:00.1234567", D(2024, 1, 15, 9, 0, 0, 123456)),
    ("2024-01-15T09:00:00Z", D(2024, 1, 15, 9)),
    ("2024-01-15T09:00:00+02:00", D(2024, 1, 15, 9)),
    ("2024-01-15T09:00:00-05:30", D(2024, 1, 15, 9)),
    ("2024-01-15", D(2024, 1, 15)),
    ("2024", None), ("", None), ("junk", None), (None, None), ("2024-02-30T09:00:00", None),
    ("2024-01-15T09:00", None),
])
def test_parse_service_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(TM.parse_service_time("t").alias("v")).first()["v"] == expected


@pytest.mark.parametrize("start, end, boundaries, elapsed", [
    (D(2024, 1, 15, 10, 0, 59), D(2024, 1, 15, 10, 1), 1, 0),
    (D(2024, 1, 15, 10), D(2024, 1, 15, 10, 0, 59), 0, 0),
    (D(2024, 1, 15, 10, 8), D(2024, 1, 15, 10, 0, 59), -8, -7),
    (D(2024, 3, 10, 6, 30), D(2024, 3, 10, 7, 30), 60, 60),
])
def test_minutes_ignore_session_zone(spark, start, end, boundaries, elapsed):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(start.isoformat(" "), end.isoformat(" "))], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        r = df.select(TM.minute_boundaries("a", "b").alias("m"), TM.elapsed_minutes("a", "b").alias("e")).first()
        assert (r["m"], r["e"]) == (boundaries, elapsed)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("minutes, hours", [(7, 0.0), (8, 0.25), (23, 0.5), (60, 1.0), (-8, -0.25), (0, 0.0)])
def test_quarter_hours(spark, minutes, hours):
    df = spark.createDataFrame([(minutes,)], "m long")
    assert df.select(TM.quarter_hours("m").alias("h")).first()["h"] == hours
