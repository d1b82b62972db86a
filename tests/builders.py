"""Small inputs built by the tests. All names, mailboxes and ids here are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from timeledger import schemas as S

T0 = dt.datetime(2024, 1, 1)


def events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for r in rows:
        full.append((
            r["event_id"], r.get("user_email", "test@example.com"), r.get("user_name", "Test User"),
            r.get("subject", "Subject"), r.get("description", ""), r["start"], r["end"],
            r.get("last_modified", T0), r.get("is_deleted", False), r.get("created_at", T0), r.get("updated_at", T0),
        ))
    return spark.createDataFrame(full, S.CALENDAR_EVENT)


def categories_df(spark: SparkSession, names: list[str], first_id: int = 1) -> DataFrame:
    return spark.createDataFrame([(first_id + i, n, T0, T0) for i, n in enumerate(names)], S.CALENDAR_CATEGORY)


def links_df(spark: SparkSession, pairs: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(e, c, T0, T0) for e, c in pairs], S.EVENT_CATEGORY_LINK)


def raw_event(event_id: str | None, start: str | None, end: str | None, categories=None, subject="Meeting",
              organizer="Test User", body="", last_modified=None) -> dict:
    return {
        "id": event_id, "subject": subject, "body": {"content": body, "contentType": "html"},
        "start": None if start is None else {"dateTime": start, "timeZone": "UTC"},
        "end": None if end is None else {"dateTime": end, "timeZone": "UTC"},
        "organizer": {"emailAddress": {"name": organizer}},
        "lastModifiedDateTime": last_modified, "categories": categories,
    }


def page(user: str, seq: int, page_no: int, events: list[dict] | None, status: int = 200,
         fetched_at: dt.datetime = dt.datetime(2026, 1, 12, 6, 0)) -> dict:
    """A landed page; ``events=None`` with status 200 is an empty envelope."""
    if status != 200:
        responses = [{"id": "1", "status": status, "body": None}]
    elif events is None:
        responses = []
    else:
        responses = [{"id": "1", "status": status, "body": {"value": events}}]
    return {"user_email": user, "fetch_seq": seq, "fetched_at": fetched_at, "page_no": page_no,
            "responses": responses}


def pages_df(spark: SparkSession, pages: list[dict]) -> DataFrame:
    return spark.createDataFrame(pages, S.EVENT_PAGES)


def directory_df(spark: SparkSession, listing: list[tuple[int, int, int, list[dict] | None]]) -> DataFrame:
    rows = [{"listing_id": l, "page_no": p, "status": s, "fetched_at": dt.datetime(2026, 1, 12, 5, 30), "value": v}
            for l, p, s, v in listing]
    return spark.createDataFrame(rows, S.DIRECTORY_PAGES)
