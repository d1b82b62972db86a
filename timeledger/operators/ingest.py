"""Turn raw events into rows of the stored event table, or reject them.

Each raw event is flattened with defaults (normalise), then checked by a
fixed list of rules (validate). A rejection carries the first failing rule
and never affects other events. The batch to merge keeps, per event id, the
version that arrived last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from timeledger.functions import text as X
from timeledger.functions import times as TM
from timeledger.sources.landed import ARRIVAL_ORDER, LANDED_CTES, scan_event_pages

RAW_KEY = ["user_email", "fetch_seq", "page_no", "pos"]

# Rules in the order they are checked; the first failing one is the reason.
REJECT_RULES = ("missing_id", "bad_start", "bad_end", "too_long", "end_before_start")


def parse_event_times(raw_events: DataFrame) -> DataFrame:
    """Start and end text of each raw event and their parsed values.

    Columns: user_email, fetch_seq, page_no, pos, start_text, end_text, start_date, end_date.
    """
    return raw_events.select(
        *RAW_KEY,
        F.col("raw.start.dateTime").alias("start_text"),
        F.col("raw.end.dateTime").alias("end_text"),
    ).select(
        "*",
        TM.parse_service_time("start_text").alias("start_date"),
        TM.parse_service_time("end_text").alias("end_date"),
    )


def normalize_events(raw_events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Flatten raw events to the stored columns, with defaults, before validation.

    Missing texts become '', a missing list [], an unusable modification time
    ``as_of``. A null struct on the way to a field counts as missing.
    """
    raw = F.col("raw")
    return raw_events.select(
        *RAW_KEY,
        raw["id"].alias("event_id"),
        F.coalesce(raw["organizer"]["emailAddress"]["name"], F.lit("")).alias("user_name"),
        F.coalesce(raw["subject"], F.lit("")).alias("subject"),
        F.coalesce(raw["body"]["content"], F.lit("")).alias("description"),
        TM.parse_service_time(raw["start"]["dateTime"]).alias("start_date"),
        TM.parse_service_time(raw["end"]["dateTime"]).alias("end_date"),
        F.coalesce(TM.parse_service_time(raw["lastModifiedDateTime"]), TM.ntz(as_of)).alias("last_modified"),
        F.lit(False).alias("is_deleted"),
        F.coalesce(raw["categories"], F.array().cast(T.ArrayType(T.StringType()))).alias("categories"),
    )


def reject_reason(events: DataFrame) -> F.Column:
    """First failing rule of a normalised event, or null when it may be stored."""
    long_text = (X.too_long("event_id") | X.too_long("user_email") | X.too_long("user_name")
                 | X.too_long("subject")
                 | F.coalesce(F.exists("categories", lambda n: F.length(n) > 255), F.lit(False)))
    return (
        F.when(F.col("event_id").isNull() | (F.col("event_id") == ""), F.lit(REJECT_RULES[0]))
        .when(F.col("start_date").isNull(), F.lit(REJECT_RULES[1]))
        .when(F.col("end_date").isNull(), F.lit(REJECT_RULES[2]))
        .when(long_text, F.lit(REJECT_RULES[3]))
        .when(F.col("end_date") < F.col("start_date"), F.lit(REJECT_RULES[4]))
    )


def with_reject_reason(normalised: DataFrame) -> DataFrame:
    return normalised.withColumn("reject_reason", reject_reason(normalised))


def validate_events(normalised: DataFrame) -> DataFrame:
    """Quarantine rows: every event that must not be stored, with its reason.

    Columns: user_email, fetch_seq, page_no, pos, event_id, reject_reason.
    """
    checked = with_reject_reason(normalised)
    return checked.where(F.col("reject_reason").isNotNull()).select(*RAW_KEY, "event_id", "reject_reason")


class IngestResult(NamedTuple):
    valid: DataFrame       # rows that may be stored
    quarantine: DataFrame  # rows that must not, with the reason


INGEST_COLUMNS = ["event_id", "user_email", "fetch_seq", "page_no", "pos", "user_name", "subject",
                  "description", "start_date", "end_date", "last_modified", "is_deleted", "categories"]


def checked_events(event_pages: DataFrame, as_of: dt.datetime, dedupe: bool = True) -> DataFrame:
    """Every raw event of the kept fetches, normalised, with its reject reason (or null).

    Without ``dedupe``, events of repeated pages appear once per copy.
    """
    return with_reject_reason(normalize_events(scan_event_pages(event_pages, dedupe), as_of))


def split_checked(checked: DataFrame) -> IngestResult:
    """Valid rows and quarantine rows of checked events.

    The quarantine is de-duplicated on the raw event key, so it is exact
    also when ``checked`` kept repeated pages (its rows are narrow).
    """
    valid = checked.where(F.col("reject_reason").isNull()).select(*INGEST_COLUMNS)
    quarantine = (checked.where(F.col("reject_reason").isNotNull())
                  .select(*RAW_KEY, "event_id", "reject_reason").dropDuplicates(RAW_KEY))
    return IngestResult(valid, quarantine)


def ingest_event_pages(event_pages: DataFrame, as_of: dt.datetime) -> IngestResult:
    """Unwrap kept fetches, normalise and validate every raw event.

    ``valid`` plus ``quarantine`` covers every raw event of the kept fetches
    exactly once.
    """
    checked = checked_events(event_pages, as_of)
    valid = checked.where(F.col("reject_reason").isNull()).select(*INGEST_COLUMNS)
    quarantine = checked.where(F.col("reject_reason").isNotNull()).select(*RAW_KEY, "event_id", "reject_reason")
    return IngestResult(valid, quarantine)


def sync_summary(normalised: DataFrame) -> DataFrame:
    """Per mailbox and run: events fetched and events that passed validation; events of repeated pages count once.

    Columns: user_email, fetch_seq, fetched, stored.
    """
    checked = with_reject_reason(normalised).select(*RAW_KEY, "reject_reason").dropDuplicates(RAW_KEY)
    return checked.groupBy("user_email", "fetch_seq").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("reject_reason").isNull()).alias("stored"),
    )


def last_arrival_events(valid: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per event id (exact), and per value of the columns ``within``, the valid version that arrived last.

    Arrival is ordered by (fetch_seq, user_email, page_no, pos); landing
    time and the service's modification time play no part. The aggregate
    is partial, so a busy mailbox does not land in one task.
    """
    keys = ["event_id", *within]
    payload = [c for c in valid.columns if c not in keys]
    winner = F.max_by(F.struct(*payload), F.struct(*ARRIVAL_ORDER)).alias("w")
    return valid.groupBy(*keys).agg(winner).select(*keys, "w.*").select(*valid.columns)


def json_fields(raw_events: DataFrame) -> DataFrame:
    """Nested raw fields read with defaults, and categories as a JSON array.

    Columns: user_email, fetch_seq, page_no, pos, organizer_name, body_content, categories_json.
    """
    raw = F.col("raw")
    return raw_events.select(
        *RAW_KEY,
        F.coalesce(raw["organizer"]["emailAddress"]["name"], F.lit("")).alias("organizer_name"),
        F.coalesce(raw["body"]["content"], F.lit("")).alias("body_content"),
        F.coalesce(X.names_as_json(raw["categories"]), F.lit("[]")).alias("categories_json"),
    )


# --- reference SQL (DuckDB, over views named as the tables) used to test these operators ---

def _parse_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{TM.SERVICE_TIME_PATTERN}') "
            f"THEN TRY_CAST(regexp_extract({text}, '{TM.SERVICE_TIME_KEPT}', 1) AS TIMESTAMP) END")


AS_OF_SQL = "TIMESTAMP '2026-01-12 07:00:00'"

# Builds on LANDED_CTES: normalised and checked raw events, valid ones, and the
# last arrival per id among ``valid_source`` rows.
def ingest_ctes(valid_source: str = "valid", before_winners: str = "") -> str:
    return f"""
  normalized AS (
    SELECT user_email, fetch_seq, page_no, pos, raw.id AS event_id,
           coalesce(raw.organizer.emailAddress.name, '') AS user_name,
           coalesce(raw.subject, '') AS subject, coalesce(raw.body.content, '') AS description,
           {_parse_sql('raw."start"."dateTime"')} AS start_date,
           {_parse_sql('raw."end"."dateTime"')} AS end_date,
           coalesce({_parse_sql('raw.lastModifiedDateTime')}, {AS_OF_SQL}) AS last_modified,
           false AS is_deleted, coalesce(raw.categories, []::VARCHAR[]) AS categories
    FROM raw_events),
  checked AS (
    SELECT *, CASE
      WHEN event_id IS NULL OR event_id = '' THEN 'missing_id'
      WHEN start_date IS NULL THEN 'bad_start'
      WHEN end_date IS NULL THEN 'bad_end'
      WHEN length(event_id) > 255 OR length(user_email) > 255 OR length(user_name) > 255
           OR length(subject) > 255
           OR coalesce(list_bool_or(list_transform(categories, lambda x: length(x) > 255)), false) THEN 'too_long'
      WHEN end_date < start_date THEN 'end_before_start' END AS reject_reason
    FROM normalized),
  valid AS (SELECT * EXCLUDE (reject_reason) FROM checked WHERE reject_reason IS NULL),{before_winners}
  winners AS (
    SELECT * FROM {valid_source}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetch_seq DESC, user_email DESC, page_no DESC, pos DESC) = 1)"""


def _ingest(select: str) -> str:
    return f"WITH {LANDED_CTES}, {ingest_ctes()} {select}"


PARSE_EVENT_TIMES_SQL = _ingest(f"""
SELECT user_email, fetch_seq, page_no, pos, raw."start"."dateTime" AS start_text, raw."end"."dateTime" AS end_text,
       {_parse_sql('raw."start"."dateTime"')} AS start_date, {_parse_sql('raw."end"."dateTime"')} AS end_date
FROM raw_events""")
NORMALIZE_EVENTS_SQL = _ingest("SELECT * FROM normalized")
VALIDATE_EVENTS_SQL = _ingest(
    "SELECT user_email, fetch_seq, page_no, pos, event_id, reject_reason FROM checked WHERE reject_reason IS NOT NULL")
SYNC_SUMMARY_SQL = _ingest("""
SELECT user_email, fetch_seq, count(*) AS fetched, count(*) FILTER (WHERE reject_reason IS NULL) AS stored
FROM checked GROUP BY user_email, fetch_seq""")
INGEST_EVENT_PAGES_SQL = _ingest(f"SELECT {', '.join(INGEST_COLUMNS)} FROM valid")
LAST_ARRIVAL_EVENTS_SQL = _ingest(f"SELECT {', '.join(INGEST_COLUMNS)} FROM winners")
JSON_FIELDS_SQL = _ingest("""
SELECT user_email, fetch_seq, page_no, pos,
       coalesce(raw.organizer.emailAddress.name, '') AS organizer_name,
       coalesce(raw.body.content, '') AS body_content,
       CASE WHEN raw.categories IS NULL OR len(raw.categories) = 0 THEN '[]'
            ELSE CAST(to_json(list_transform(raw.categories, lambda x: {'name': x})) AS VARCHAR) END AS categories_json
FROM raw_events""")
