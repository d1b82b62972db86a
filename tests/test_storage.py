"""Storage: table lifecycle, versioned state, round trips."""

import datetime as dt

from timeledger.sources import storage as ST
from timeledger.operators.distribute import fresh_folder
from timeledger.sources.tables import CalendarTables
from tests.builders import categories_df, events_df, links_df


def small_tables(spark):
    ev = events_df(spark, [
        dict(event_id="AbC", start=dt.datetime(2025, 3, 1, 9, 0, 0, 123456), end=dt.datetime(2025, 3, 1, 10),
             subject="Réunion 会議 🚀", user_name=None),
        dict(event_id="abc", start=dt.datetime(2025, 4, 1), end=dt.datetime(2025, 4, 1, 1), subject=""),
    ])
    return CalendarTables(ev, categories_df(spark, ["[PROJECT] X", " Leading"]),
                          links_df(spark, [("AbC", 1), ("AbC", 1), ("abc", 2)]))


def test_roundtrip_keeps_rows(spark):
    t = small_tables(spark)
    out = fresh_folder(spark, "test-roundtrip")
    ST.write_tables(t, out)
    back = ST.read_tables(spark, out)
    for a, b in zip(t, back):
        assert sorted(a.collect()) == sorted(b.collect())
        assert a.schema == b.schema


def test_lifecycle_create_twice_and_drop(spark):
    t = small_tables(spark)
    location = fresh_folder(spark, "test-catalog")
    database = "timeledger_lifecycle_test"
    ST.write_tables(t, location)
    ST.create_database(spark, database, location)
    ST.create_tables(spark, location, database)
    ST.create_tables(spark, location, database)
    counts = {r["table_name"]: r["row_count"] for r in ST.table_row_counts(spark, database).collect()}
    assert counts == {"calendar_event": 2, "calendar_category": 2, "calendar_event_calendar_category": 3}
    ST.drop_tables(spark, database)
    ST.drop_tables(spark, database)
    assert [x for x in spark.catalog.listTables(database) if not x.isTemporary] == []
    # External tables: dropping keeps the files, so creating again finds the rows.
    ST.create_tables(spark, location, database)
    assert spark.table(f"{database}.CALENDAR_EVENT").count() == 2


def test_state_store_commits_whole_versions(spark):
    t = small_tables(spark)
    store = ST.StateStore(spark, fresh_folder(spark, "test-state"))
    assert store.latest() is None
    assert store.write(1, t) is True
    assert store.write(1, t) is False
    assert store.latest() == 1
    # An uncommitted, half-written version is invisible to readers.
    t.events.limit(1).write.parquet(store.root + "/v=2-crashed/calendar_event")
    assert store.latest() == 1 and store.read().events.count() == 2


def landed_in_two_parts(spark, folder):
    """Landed inputs with all fetches but the last, with the last one alone, and the stored tables."""
    from timeledger.plans.sync import read_landed_inputs
    from timeledger.sources.tables import read_stored
    landed = read_landed_inputs(spark, folder)
    last = landed.event_pages.agg({"fetch_seq": "max"}).first()[0]
    part = lambda condition: landed._replace(event_pages=landed.event_pages.where(condition))
    return part(f"fetch_seq < {last}"), part(f"fetch_seq = {last}"), read_stored(spark, folder)


def test_second_sync_rewrites_only_touched_months(spark, data_dir):
    import os
    from timeledger.plans.sync import plan_sync, sync_landed
    from timeledger.settings import DEFAULT_RUN
    earlier, last, stored = landed_in_two_parts(spark, os.path.join(data_dir, "sf0.001"))
    store = ST.StateStore(spark, fresh_folder(spark, "test-two-syncs"))
    first = sync_landed(earlier, stored, store, DEFAULT_RUN)
    # A second run over the last fetch with a later clock: its events are
    # merged, everything else is carried over from version 1.
    later = DEFAULT_RUN.__class__(as_of=dt.datetime(2026, 1, 12, 7, 15))
    second = sync_landed(last, stored, store, later)
    assert store.latest() == 2
    m1, m2 = store.manifest(1)["calendar_event"], store.manifest(2)["calendar_event"]
    assert [m for m in m2 if m2[m] == m1.get(m)], "no month was reused"
    assert [m for m in m2 if m2[m] != m1.get(m)], "no month was rewritten"
    l1, l2 = store.manifest(1)["calendar_event_calendar_category"], store.manifest(2)["calendar_event_calendar_category"]
    assert [m for m in l2 if l2[m] == l1.get(m)], "no link month was reused"
    # The same rows as merging the batch into the whole of version 1.
    full = plan_sync(last, first, later).tables
    assert sorted(full.events.collect()) == sorted(second.events.collect())
    assert sorted(full.links.collect()) == sorted(second.links.collect())


def test_range_read_prunes_months(spark):
    t = small_tables(spark)
    store = ST.StateStore(spark, fresh_folder(spark, "test-prune"))
    store.write(1, t)
    march = store.read_events_starting(1, dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1))
    assert [r["event_id"] for r in march.collect()] == ["AbC"]
    assert all("start_month=2025-03" in f for f in march.inputFiles())


def test_landed_json_reads_like_parquet(spark, data_dir, tmp_path):
    import os
    from timeledger.sources.tables import read_landed
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("event_pages", "mailbox_settings", "directory_pages"):
        pq = read_landed(spark, folder, name)
        # Service times carry microseconds; the JSON writer's default keeps milliseconds.
        pq.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(str(tmp_path / f"{name}.json"))
        back = read_landed(spark, str(tmp_path), name, fmt="json")
        assert sorted(pq.collect()) == sorted(back.collect())


def test_zone_map_from_xml(spark, tmp_path):
    from timeledger.sources.landed import scan_zone_map
    from timeledger.sources.tables import read_zone_map_xml
    # A made-up excerpt in the layout of the public Windows zone mapping document.
    (tmp_path / "zones.xml").write_text("""<supplementalData><windowsZones><mapTimezones>
<mapZone other="Pacific Standard Time" territory="001" type="America/Los_Angeles"/>
<mapZone other="Pacific Standard Time" territory="CA" type="America/Vancouver"/>
<mapZone other="AUS Eastern Standard Time" territory="AU" type="Australia/Sydney Australia/Melbourne"/>
<mapZone other="AUS Eastern Standard Time" territory="001" type="Australia/Sydney"/>
<mapZone other="Central Standard Time" territory="001" type="America/Chicago"/>
<mapZone other="Central Standard Time" territory="001" type="America/Winnipeg"/>
</mapTimezones></windowsZones></supplementalData>""")
    zones = read_zone_map_xml(spark, str(tmp_path / "zones.xml"))
    assert [r["pos"] for r in zones.collect()] == [1, 2, 3, 4, 5, 6]
    got = {r["windows_zone"]: r["iana"] for r in scan_zone_map(zones).collect()}
    assert got == {"Pacific Standard Time": "America/Los_Angeles", "AUS Eastern Standard Time": "Australia/Sydney",
                   "Central Standard Time": "America/Chicago"}


def test_incremental_sync_with_deletions_equals_full_merge(spark, data_dir):
    import os
    from timeledger.operators.events import mark_events_deleted
    from timeledger.plans.sync import deleted_in_latest_fetches, plan_sync, sync_landed
    from timeledger.settings import DEFAULT_RUN
    earlier, last, stored = landed_in_two_parts(spark, os.path.join(data_dir, "sf0.001"))
    store = ST.StateStore(spark, fresh_folder(spark, "test-two-syncs-deletes"))
    first = sync_landed(earlier, stored, store, DEFAULT_RUN)
    later = DEFAULT_RUN.__class__(as_of=dt.datetime(2026, 1, 12, 8))
    second = sync_landed(last, stored, store, later, detect_deletions=True)
    full = plan_sync(last, first, later).tables
    gone = deleted_in_latest_fetches(last, full.events, later)
    expected = mark_events_deleted(full.events, gone, later.as_of)
    assert gone.count() > 0
    assert sorted(expected.collect()) == sorted(second.events.collect())
    assert sorted(full.links.collect()) == sorted(second.links.collect())
