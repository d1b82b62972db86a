"""Explicit schemas of the landed inputs and the stored tables.

Inputs are never read with schema inference: a page whose nested fields are
all null would otherwise change the inferred type.
"""

from pyspark.sql import types as T

STR, LONG, INT, BOOL, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampNTZType()


def _s(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- landed service responses -------------------------------------------------

DIRECTORY_USER = _s(("id", STR), ("displayName", STR), ("mail", STR), ("userPrincipalName", STR))

DIRECTORY_PAGES = _s(
    ("listing_id", LONG), ("page_no", INT), ("status", INT), ("fetched_at", TS),
    ("value", T.ArrayType(DIRECTORY_USER)),
)

MAILBOX_SETTINGS = _s(("user_email", STR), ("timeZone", STR), ("fetched_at", TS))

ZONE_MAP = _s(("pos", LONG), ("other", STR), ("territory", STR), ("type", STR))

_TIME = _s(("dateTime", STR), ("timeZone", STR))

RAW_EVENT = _s(
    ("id", STR), ("subject", STR),
    ("body", _s(("content", STR), ("contentType", STR))),
    ("start", _TIME), ("end", _TIME),
    ("organizer", _s(("emailAddress", _s(("name", STR),)))),
    ("lastModifiedDateTime", STR),
    ("categories", T.ArrayType(STR)),
)

EVENT_PAGES = _s(
    ("user_email", STR), ("fetch_seq", LONG), ("fetched_at", TS), ("page_no", INT),
    ("responses", T.ArrayType(_s(
        ("id", STR), ("status", INT), ("body", _s(("value", T.ArrayType(RAW_EVENT)),)),
    ))),
)

DELETION_REQUESTS = _s(("event_id", STR), ("requested_at", TS), ("requested_by", STR))

# --- stored tables -------------------------------------------------------------

CALENDAR_EVENT = _s(
    ("event_id", STR), ("user_email", STR), ("user_name", STR), ("subject", STR),
    ("description", STR), ("start_date", TS), ("end_date", TS), ("last_modified", TS),
    ("is_deleted", BOOL), ("created_at", TS), ("updated_at", TS),
)

CALENDAR_CATEGORY = _s(("category_id", LONG), ("name", STR), ("created_at", TS), ("updated_at", TS))

EVENT_CATEGORY_LINK = _s(("event_id", STR), ("category_id", LONG), ("created_at", TS), ("updated_at", TS))

EVENT_COLUMNS = [f.name for f in CALENDAR_EVENT.fields]
CATEGORY_COLUMNS = [f.name for f in CALENDAR_CATEGORY.fields]
LINK_COLUMNS = [f.name for f in EVENT_CATEGORY_LINK.fields]

# The nine columns the lookups return (audit columns left out).
EVENT_LOOKUP_COLUMNS = EVENT_COLUMNS[:9]

# Names of the stored tables, in creation order; they are dropped in reverse.
EVENT_TABLE = "calendar_event"
CATEGORY_TABLE = "calendar_category"
LINK_TABLE = "calendar_event_calendar_category"
STORED_TABLES = (EVENT_TABLE, CATEGORY_TABLE, LINK_TABLE)

STORED_SCHEMAS = {EVENT_TABLE: CALENDAR_EVENT, CATEGORY_TABLE: CALENDAR_CATEGORY, LINK_TABLE: EVENT_CATEGORY_LINK}

LANDED_SCHEMAS = {
    "directory_pages": DIRECTORY_PAGES,
    "mailbox_settings": MAILBOX_SETTINGS,
    "zone_map": ZONE_MAP,
    "event_pages": EVENT_PAGES,
    "deletion_requests": DELETION_REQUESTS,
}

# Bounded text columns of the stored event table, and of category names.
MAX_TEXT_LENGTH = 255
