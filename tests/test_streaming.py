"""The continuous sync: same result as one batch sync, however pages arrive. All events are made up."""

import datetime as dt
import os

import pytest

from tests.builders import categories_df, directory_df, events_df, links_df, raw_event
from timeledger import jobs
from timeledger.operators.distribute import fresh_folder
from timeledger.plans.sync import LandedInputs, sync_calendar
from timeledger.schemas import EVENT_PAGES
from timeledger.sources.storage import StateStore
from timeledger.sources.tables import CalendarTables

U = "t@x.example"


def mailboxes(spark, *mails):
    users = [{"id": m, "displayName": "T", "mail": m, "userPrincipalName": m} for m in mails]
    return LandedInputs(
        directory_df(spark, [(1, 1, 200, users)]),
        spark.createDataFrame([], "user_email string, timeZone string, fetched_at timestamp_ntz"),
        spark.createDataFrame([], "pos long, other string, territory string, type string"), None)


def new_store(spark):
    store = StateStore(spark, fresh_folder(spark, "t-stream"))
    store.write(0, CalendarTables(events_df(spark, []), categories_df(spark, []), links_df(spark, [])))
    return store


def event(name, day="2026-01-13"):
    return raw_event(name, f"{day}T09:00:00", f"{day}T10:00:00", ["X"])


def ids(store):
    return sorted(r.event_id for r in store.read().events.collect())


@pytest.mark.parametrize("parts", [1, 5])
def test_stream_equals_batch_for_files_and_folders(spark, data_dir, parts):
    source = os.path.join(data_dir, "sf0.001")
    folder = source if parts == 1 else fresh_folder(spark, "t-parts")
    if parts > 1:
        for name in ("directory_pages", "mailbox_settings", "zone_map", "event_pages", "calendar_event", "calendar_category",
                     "calendar_event_calendar_category"):
            table = spark.read.schema(EVENT_PAGES) if name == "event_pages" else spark.read
            table.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    assert sorted(jobs.continuous_sync(spark, folder).collect()) == sorted(jobs.sync_calendar(spark, source).collect())
