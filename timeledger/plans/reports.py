"""Reports over the stored tables.

The day overview is the flagship: minutes and quarter-rounded hours per
mailbox, organiser, local day, project and activity. Its rules, which users
of the report rely on:

* soft-deleted events are left out;
* the day is the local date of the start in one report zone, and an event
  crossing midnight is not split;
* minutes count minute boundaries crossed on the UTC timeline;
* every (project, activity) pair of an event gets the event's full minutes,
  so a day's total can exceed the time worked; an event without a project
  is left out, one without an activity keeps a null activity;
* ``user_name`` holds the organiser and is a grouping key, so one mailbox's
  day splits by organiser;
* minutes are summed first and rounded to the quarter hour after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from timeledger.functions import text as X
from timeledger.functions import times as TM
from timeledger.operators.categories import category_names, distinct_links, small_categories
from timeledger.operators.categories import event_categories as event_categories_named
from timeledger.operators.distribute import with_row_numbers

OVERVIEW_KEY = ["user_email", "user_name", "event_date", "project_name", "activity_name"]
OVERVIEW_COLUMNS = [*OVERVIEW_KEY, "total_minutes", "total_hours"]
SKETCH_SIZE = 2000  # ranks are then off by about 0.2 %
OVERVIEW_SORT_KEYS = ("user_email", "event_date", "project_name", "activity_name", "user_name")


def overview_sort() -> list:
    """Report order: each key ascending, nulls first."""
    return [F.col(c).asc_nulls_first() for c in OVERVIEW_SORT_KEYS]


def live_events(events: DataFrame) -> DataFrame:
    """Events that are not soft-deleted."""
    return events.where(~F.col("is_deleted"))


def event_minutes(events: DataFrame) -> DataFrame:
    """Minute boundaries of every live event. Columns: event_id, minutes."""
    return live_events(events).select(
        "event_id", TM.minute_boundaries("start_date", "end_date").alias("minutes"))


def tagged_links(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct links with the category name and its project/activity flags,
    keeping only categories that are a project, an activity or both."""
    cats = small_categories(categories.select(
        "category_id", "name", X.is_project("name").alias("p"), X.is_activity("name").alias("a")
    ).where((F.col("p") == 1) | (F.col("a") == 1)))
    return distinct_links(links).join(cats, "category_id")


def _projects_and_activities(links: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = tagged_links(links, categories)
    projects = tagged.where(F.col("p") == 1).select("event_id", F.col("name").alias("project_name"))
    activities = tagged.where(F.col("a") == 1).select("event_id", F.col("name").alias("activity_name"))
    return projects, activities


def project_links(links: DataFrame, categories: DataFrame) -> DataFrame:
    """The projects of every event that has any. Columns: event_id, project_name.

    Repeated links are removed in a step of their own, among links to projects only, so that the
    tasks that join the result to events need no memory for it.
    """
    projects = small_categories(categories.where(X.is_project("name") == 1).select("category_id", F.col("name").alias("project_name")))
    own = links.select("event_id", "category_id").join(projects.select("category_id"), "category_id", "left_semi").distinct()
    return own.join(projects, "category_id").select("event_id", "project_name")


def event_project_activity(events: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Every (project, activity) pair of each live event, null for an empty side.

    p projects and a activities give max(p,1) * max(a,1) rows.
    Columns: event_id, project_name, activity_name.
    """
    projects, activities = _projects_and_activities(links, categories)
    ids = live_events(events).select("event_id")
    return (ids.join(projects, "event_id", "left")
            .join(activities, "event_id", "left")
            .select("event_id", "project_name", "activity_name"))


def overview_rows(events: DataFrame, categories: DataFrame, links: DataFrame, report_tz: str) -> DataFrame:
    """The minutes of each live event in every row of the day overview it counts for. Columns: the report's key, minutes."""
    projects, activities = _projects_and_activities(links, categories)
    live = live_events(events).select(
        "event_id", "user_email", "user_name",
        TM.utc_to_zone("start_date", report_tz).cast("date").alias("event_date"),
        TM.minute_boundaries("start_date", "end_date").alias("minutes"),
    )
    # Inner join to projects: events without a project drop out before the fan-out.
    return live.join(projects, "event_id").join(activities, "event_id", "left").select(*OVERVIEW_KEY, "minutes")


def day_overview(events: DataFrame, categories: DataFrame, links: DataFrame, report_tz: str,
                 ordered: bool = True) -> DataFrame:
    """Minutes and quarter hours per mailbox, organiser, local day, project, activity."""
    grouped = overview_rows(events, categories, links, report_tz).groupBy(*OVERVIEW_KEY).agg(
        F.sum("minutes").cast("long").alias("total_minutes"))
    result = grouped.withColumn("total_hours", TM.quarter_hours("total_minutes")).select(*OVERVIEW_COLUMNS)
    return result.orderBy(*overview_sort()) if ordered else result


def local_day(ts: str, report_tz: str):
    return TM.utc_to_zone(ts, report_tz).cast("date")


def weekly_project_hours(events: DataFrame, categories: DataFrame, links: DataFrame, report_tz: str) -> DataFrame:
    """Timesheet roll-up: minutes and quarter hours per mailbox, local week and project.

    Unlike the day overview, an event counts once per project whatever its
    activities and organiser, so a project's week is the time booked on it.
    The week starts on Monday of the local start day. Columns: user_email,
    week_start, project_name, events, total_minutes, total_hours.
    """
    projects, _ = _projects_and_activities(links, categories)
    day = local_day("start_date", report_tz)
    live = live_events(events).select(
        "event_id", "user_email",
        F.date_sub(day, (F.dayofweek(day) + 5) % 7).alias("week_start"),
        TM.minute_boundaries("start_date", "end_date").alias("minutes"),
    )
    grouped = live.join(projects, "event_id").groupBy("user_email", "week_start", "project_name").agg(
        F.count(F.lit(1)).alias("events"), F.sum("minutes").cast("long").alias("total_minutes"))
    return (grouped.withColumn("total_hours", TM.quarter_hours("total_minutes"))
            .orderBy("user_email", "week_start", "project_name"))


def unassigned_time(events: DataFrame, categories: DataFrame, links: DataFrame, report_tz: str) -> DataFrame:
    """Live time the day overview leaves out: events without any project category.

    Per mailbox and local day: events, total_minutes, total_hours, so users
    can see what still needs a project. Columns: user_email, event_date,
    events, total_minutes, total_hours.
    """
    projects, _ = _projects_and_activities(links, categories)
    live = live_events(events).select(
        "event_id", "user_email", local_day("start_date", report_tz).alias("event_date"),
        TM.minute_boundaries("start_date", "end_date").alias("minutes"))
    missing = live.join(projects.select("event_id"), "event_id", "left_anti")
    grouped = missing.groupBy("user_email", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.sum("minutes").cast("long").alias("total_minutes"))
    return grouped.withColumn("total_hours", TM.quarter_hours("total_minutes")).orderBy("user_email", "event_date")


def day_pieces(events: DataFrame, report_tz: str, *columns: str) -> DataFrame:
    """The minutes that events cover, cut at local midnight. Columns: user_email, event_date, first, end (UTC minutes), ``columns``."""
    zone, last_minute = F.lit(report_tz), F.col("end_date") - F.expr("interval 1 minute")
    covered = events.select(
        "user_email", *columns, TM.minute_index("start_date").alias("first"), TM.minute_index("end_date").alias("end"),
        local_day("start_date", report_tz).alias("first_day"), TM.utc_to_zone(last_minute, report_tz).cast("date").alias("last_day"))
    days = covered.where("first < end").withColumn("event_date", F.explode(F.sequence("first_day", "last_day")))
    midnight = lambda day: TM.minute_index(TM.local_midnight_utc(day, zone))
    return days.select("user_email", *columns, "event_date", F.greatest("first", midnight(F.col("event_date"))).alias("first"),
                       F.least("end", midnight(F.date_add("event_date", 1))).alias("end"))


def busy_time(events: DataFrame, report_tz: str) -> DataFrame:
    """Minutes in which each mailbox was occupied per local day, overlapping events counted once.

    Events are split at local midnight. ``double_booked_minutes`` are those with two or more events,
    ``booked_minutes`` the plain sum over events. Columns: user_email, event_date, busy_minutes,
    double_booked_minutes, booked_minutes.
    """
    pieces = day_pieces(live_events(events), report_tz)
    edges = pieces.select("user_email", "event_date", F.explode(F.array(
        F.struct(F.col("first").alias("minute"), F.lit(1).alias("step")), F.struct(F.col("end").alias("minute"), F.lit(-1).alias("step")))).alias("edge"))
    # Summed per minute first, so a mailbox's day has at most as many rows as minutes, however many events it has.
    steps = edges.groupBy("user_email", "event_date", F.col("edge.minute").alias("minute")).agg(F.sum("edge.step").alias("step"))
    by_minute = Window.partitionBy("user_email", "event_date").orderBy("minute")
    spans = steps.select("user_email", "event_date", F.sum("step").over(by_minute).alias("events"),
                         (F.lead("minute").over(by_minute) - F.col("minute")).alias("minutes"))
    at_least = lambda n: F.sum(F.when(F.col("events") >= n, F.col("minutes")).otherwise(0))
    return spans.groupBy("user_email", "event_date").agg(
        at_least(1).alias("busy_minutes"), at_least(2).alias("double_booked_minutes"),
        F.sum(F.col("events") * F.col("minutes")).alias("booked_minutes"))


def category_usage_by_month(events: DataFrame, categories: DataFrame, links: DataFrame, report_tz: str) -> DataFrame:
    """Live time per category and local month, over all mailboxes.

    Each linked category of an event gets the event's full minutes (repeated
    links count once). Columns: month (first day), category_id, name,
    mailboxes, events, total_minutes, total_hours.
    """
    named = event_categories_named(links, categories)
    live = live_events(events).select(
        "event_id", "user_email", F.trunc(local_day("start_date", report_tz), "month").alias("month"),
        TM.minute_boundaries("start_date", "end_date").alias("minutes"))
    grouped = live.join(named, "event_id").groupBy("month", "category_id", "name").agg(
        F.count_distinct("user_email").alias("mailboxes"), F.count(F.lit(1)).alias("events"),
        F.sum("minutes").cast("long").alias("total_minutes"))
    return grouped.withColumn("total_hours", TM.quarter_hours("total_minutes")).orderBy("month", "name", "category_id")


def category_tree_hours(events: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Live time at every level of category names such as 'A / B / C', each event once per level it reaches.

    Levels are equal if their parts are, case ignored; they are spelled as in the category with the
    smallest id at or below them. Columns: path, level, events, total_minutes, total_hours.
    """
    parts = F.filter(F.transform(F.split("name", " / "), lambda part: F.trim(part)), lambda part: part != "")
    levels = F.transform(F.sequence(F.lit(1), F.size("parts")), lambda n: F.slice("parts", F.lit(1), n))
    nodes = (categories.select("category_id", parts.alias("parts")).where(F.size("parts") > 0)
             .select("category_id", F.explode(levels).alias("parts"))
             .withColumn("node", F.transform("parts", lambda part: F.lower(part))))
    spelled = nodes.groupBy("node").agg(F.min_by("parts", "category_id").alias("parts"))
    live = event_minutes(events)
    # Links are partitioned by event already, so counting an event once per node moves nothing.
    reached = (distinct_links(links).join(small_categories(nodes.select("category_id", "node")), "category_id")
               .select("event_id", "node").distinct().join(live, "event_id"))
    sums = reached.groupBy("node").agg(F.count("*").alias("events"), F.sum("minutes").alias("total_minutes"))
    return (sums.join(spelled, "node").select(F.array_join("parts", " / ").alias("path"), F.size("parts").alias("level"), "events", "total_minutes")
            .withColumn("total_hours", TM.quarter_hours("total_minutes")))


def length_summaries(events: DataFrame, report_tz: str) -> DataFrame:
    """One summary of event lengths per mailbox and local month, to be stored. Columns: user_email, month, events, lengths (a sketch).

    Sketches can be combined: that of a year or of all mailboxes needs no event.
    """
    month = F.trunc(local_day("start_date", report_tz), "month").alias("month")
    return (live_events(events).select("user_email", month, TM.minute_boundaries("start_date", "end_date").alias("minutes"))
            .groupBy("user_email", "month").agg(F.count("*").alias("events"), F.kll_sketch_agg_bigint("minutes", SKETCH_SIZE).alias("lengths")))


def length_percentiles(summaries: DataFrame) -> DataFrame:
    """Median and high event lengths per mailbox and month, and per month for all mailboxes (user_email null).

    Their ranks are off by less than a hundredth. Columns: user_email, month, events, p50, p90, p99.
    """
    together = summaries.groupBy("month").agg(F.sum("events").alias("events"), F.kll_merge_agg_bigint("lengths", SKETCH_SIZE).alias("lengths"))
    every = summaries.unionByName(together.withColumn("user_email", F.lit(None).cast("string")))
    return every.select("user_email", "month", "events", *(
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(q / 100)).alias(f"p{q}") for q in (50, 90, 99)))


def overview_order(overview: DataFrame) -> DataFrame:
    """1-based position of each overview row in the report order (binary strings, nulls first)."""
    numbered = with_row_numbers(overview, overview_sort(), "rank")
    return numbered.select("rank", "user_email", "user_name", "event_date", "project_name", "activity_name")


def with_category_text(events: DataFrame, links: DataFrame, categories: DataFrame,
                       column: str, empty: str | None) -> DataFrame:
    """Add the event's distinct category names, sorted and joined by ', '; ``empty`` when none."""
    names = category_names(links, categories, events)
    joined = events.join(names, "event_id", "left")
    text = F.array_join("names", ", ")
    return joined.withColumn(column, F.coalesce(text, F.lit(empty)) if empty is not None else text).drop("names")


def year_events_with_categories(events: DataFrame, categories: DataFrame, links: DataFrame,
                                year: int) -> DataFrame:
    """All columns of events starting in ``year``, plus their category names (null when none)."""
    lo, hi = TM.year_bounds(year)
    in_year = events.where(TM.in_range("start_date", lo, hi))
    return with_category_text(in_year, links, categories, "categories", None)


def day_agenda_json(events: DataFrame, categories: DataFrame, links: DataFrame, day: dt.date,
                    report_tz: str) -> DataFrame:
    """One UTC day's live events with local times and categories as a JSON array."""
    lo, hi = TM.day_bounds(day)
    todays = live_events(events).where(TM.in_range("start_date", lo, hi))
    names = category_names(links, categories, todays)
    cats_json = F.to_json(F.transform("names", lambda n: F.struct(n.alias("name"))))
    return (todays.join(names, "event_id", "left")
            .select("event_id", "user_email", "user_name", "subject",
                    TM.utc_to_zone("start_date", report_tz).alias("start_local"),
                    TM.utc_to_zone("end_date", report_tz).alias("end_local"),
                    "description", "last_modified", "is_deleted", "created_at", "updated_at",
                    cats_json.alias("categories"), "start_date")
            .orderBy("start_date", "event_id").drop("start_date"))


def events_in_range(events: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Events lying wholly inside [lo, hi] (both inclusive), deleted ones included."""
    lo_c, hi_c = TM.ntz(lo), TM.ntz(hi)
    return events.where((F.col("start_date") >= lo_c) & (F.col("end_date") <= hi_c))


def event_listing(events: DataFrame, categories: DataFrame, links: DataFrame, lo: dt.datetime,
                  hi: dt.datetime, empty: str = X.NO_CATEGORIES, keep_description: bool = False) -> DataFrame:
    """Events inside a range with a readable category string, ordered by start."""
    columns = ["event_id", "user_email", "subject", "start_date", "end_date", "is_deleted"]
    inside = events_in_range(events, lo, hi).select(*columns, "description")
    listed = with_category_text(inside, links, categories, "category_text", empty)
    if not keep_description:
        listed = listed.drop("description")
    return listed.orderBy("start_date", "event_id")


def event_listing_diagnostic(events: DataFrame, categories: DataFrame, links: DataFrame,
                             lo: dt.datetime, hi: dt.datetime, report_tz: str) -> DataFrame:
    """Listing with UTC and local display times and a description preview."""
    listed = event_listing(events, categories, links, lo, hi, empty="None", keep_description=True)
    return listed.select(
        "event_id",
        TM.minute_text("start_date").alias("start_utc_text"),
        TM.minute_text("end_date").alias("end_utc_text"),
        TM.minute_text(TM.utc_to_zone("start_date", report_tz)).alias("start_local_text"),
        X.preview("description").alias("preview"),
        "category_text",
    )


def text_labels(events: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Display texts per event: category list, organiser label, description preview."""
    # The preview is cut first, so that no whole description is shuffled.
    base = events.select("event_id", "user_name", "user_email", X.preview("description").alias("preview"))
    labelled = with_category_text(base, links, categories, "category_text", X.NO_CATEGORIES)
    return labelled.select(
        "event_id", "category_text",
        X.owner_label("user_name", "user_email").alias("owner_label"), "preview",
    )


def recent_events_top5(events: DataFrame, categories: DataFrame, links: DataFrame, n: int = 5) -> DataFrame:
    """The n most recently created events with their category string."""
    top = events.orderBy(F.col("created_at").desc(), F.col("event_id")).limit(n).select(
        "event_id", "subject", "created_at")
    # The top rows are few by construction; their links are found by a semi join.
    top = F.broadcast(top)
    return (with_category_text(top, links, categories, "categories", None)
            .orderBy(F.col("created_at").desc(), F.col("event_id")))


def event_counts(events: DataFrame, month_lo: dt.datetime, month_hi: dt.datetime) -> DataFrame:
    """One summary row: total, live, deleted, distinct mailboxes, events in a month."""
    return events.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("is_deleted")).alias("live"),
        F.count_if(F.col("is_deleted")).alias("deleted"),
        F.count_distinct("user_email").alias("mailboxes"),
        F.count_if(TM.in_range("start_date", month_lo, month_hi)).alias("in_january"),
    )


# --- reference SQL (DuckDB, over views named as the tables) used to test these reports ---

_PAV_SQL = """
  links AS (SELECT DISTINCT event_id, category_id FROM calendar_event_calendar_category),
  tagged AS (
    SELECT l.event_id, c.name,
           CAST(contains(upper(c.name), '[PROJECT]') AS INT) AS p,
           CAST(contains(upper(c.name), '[ACTIVITY]') AS INT) AS a
    FROM links l JOIN calendar_category c USING (category_id)),
  projects AS (SELECT event_id, name AS project_name FROM tagged WHERE p = 1),
  activities AS (SELECT event_id, name AS activity_name FROM tagged WHERE a = 1)"""

PROJECTS_SQL = _PAV_SQL

DAY_OVERVIEW_SQL = f"""
WITH {_PAV_SQL},
  live AS (
    SELECT event_id, user_email, user_name,
           CAST(timezone('Europe/Amsterdam', timezone('UTC', start_date)) AS DATE) AS event_date,
           date_diff('minute', start_date, end_date) AS minutes
    FROM calendar_event WHERE NOT is_deleted),
  g AS (
    SELECT user_email, user_name, event_date, project_name, activity_name,
           CAST(sum(minutes) AS BIGINT) AS total_minutes
    FROM live JOIN projects USING (event_id) LEFT JOIN activities USING (event_id)
    GROUP BY ALL)
SELECT *, CAST(round(total_minutes / 15.0) * 0.25 AS DOUBLE) AS total_hours FROM g
ORDER BY user_email, event_date, project_name NULLS FIRST, activity_name NULLS FIRST, user_name NULLS FIRST
"""

OVERVIEW_ORDER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_email NULLS FIRST, event_date NULLS FIRST,
         project_name NULLS FIRST, activity_name NULLS FIRST, user_name NULLS FIRST) AS BIGINT) AS rank,
       user_email, user_name, event_date, project_name, activity_name
FROM ({DAY_OVERVIEW_SQL})
"""

EVENT_PROJECT_ACTIVITY_SQL = f"""
WITH {_PAV_SQL}
SELECT e.event_id, project_name, activity_name
FROM calendar_event e LEFT JOIN projects USING (event_id) LEFT JOIN activities USING (event_id)
WHERE NOT e.is_deleted
"""

EVENT_MINUTES_SQL = """
SELECT event_id, date_diff('minute', start_date, end_date) AS minutes FROM calendar_event WHERE NOT is_deleted
"""

_NAMES_SQL = """
  names AS (
    SELECT l.event_id, string_agg(c.name, ', ' ORDER BY c.name) AS names, to_json(list({'name': c.name} ORDER BY c.name)) AS names_json
    FROM (SELECT DISTINCT event_id, category_id FROM calendar_event_calendar_category) l
    JOIN calendar_category c USING (category_id) GROUP BY l.event_id)"""

YEAR_EVENTS_WITH_CATEGORIES_SQL = f"""
WITH {_NAMES_SQL}
SELECT e.*, n.names AS categories FROM calendar_event e LEFT JOIN names n USING (event_id)
WHERE e.start_date >= TIMESTAMP '2025-01-01' AND e.start_date < TIMESTAMP '2026-01-01'
"""

DAY_AGENDA_JSON_SQL = f"""
WITH {_NAMES_SQL}
SELECT e.event_id, e.user_email, e.user_name, e.subject,
       timezone('Europe/Amsterdam', timezone('UTC', e.start_date)) AS start_local,
       timezone('Europe/Amsterdam', timezone('UTC', e.end_date)) AS end_local,
       e.description, e.last_modified, e.is_deleted, e.created_at, e.updated_at,
       CAST(n.names_json AS VARCHAR) AS categories
FROM calendar_event e LEFT JOIN names n USING (event_id)
WHERE NOT e.is_deleted AND e.start_date >= TIMESTAMP '2026-01-15' AND e.start_date < TIMESTAMP '2026-01-16'
ORDER BY e.start_date, e.event_id
"""

EVENT_LISTING_SQL = f"""
WITH {_NAMES_SQL}
SELECT e.event_id, e.user_email, e.subject, e.start_date, e.end_date, e.is_deleted,
       coalesce(n.names, 'No categories') AS category_text
FROM calendar_event e LEFT JOIN names n USING (event_id)
WHERE e.start_date >= TIMESTAMP '2026-01-15' AND e.end_date <= TIMESTAMP '2026-01-16'
ORDER BY e.start_date, e.event_id
"""

EVENT_LISTING_DIAGNOSTIC_SQL = f"""
WITH {_NAMES_SQL}
SELECT e.event_id, strftime(e.start_date, '%Y-%m-%d %H:%M') AS start_utc_text,
       strftime(e.end_date, '%Y-%m-%d %H:%M') AS end_utc_text,
       strftime(timezone('Europe/Amsterdam', timezone('UTC', e.start_date)), '%Y-%m-%d %H:%M') AS start_local_text,
       CASE WHEN e.description = '' THEN '' ELSE substr(e.description, 1, 100) || '...' END AS preview,
       coalesce(n.names, 'None') AS category_text
FROM calendar_event e LEFT JOIN names n USING (event_id)
WHERE e.start_date >= TIMESTAMP '2026-01-15' AND e.end_date <= TIMESTAMP '2026-01-16'
ORDER BY e.start_date, e.event_id
"""

TEXT_LABELS_SQL = f"""
WITH {_NAMES_SQL}
SELECT e.event_id, coalesce(n.names, 'No categories') AS category_text,
       coalesce(e.user_name, '') || ' (' || e.user_email || ')' AS owner_label,
       CASE WHEN e.description = '' THEN '' ELSE substr(e.description, 1, 100) || '...' END AS preview
FROM calendar_event e LEFT JOIN names n USING (event_id)
"""

RECENT_EVENTS_TOP5_SQL = f"""
WITH {_NAMES_SQL},
  top AS (SELECT event_id, subject, created_at FROM calendar_event ORDER BY created_at DESC, event_id LIMIT 5)
SELECT t.event_id, t.subject, t.created_at, n.names AS categories
FROM top t LEFT JOIN names n USING (event_id) ORDER BY t.created_at DESC, t.event_id
"""

EVENT_COUNTS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE NOT is_deleted) AS live, count(*) FILTER (WHERE is_deleted) AS deleted,
       count(DISTINCT user_email) AS mailboxes,
       count(*) FILTER (WHERE start_date >= TIMESTAMP '2026-01-01' AND start_date < TIMESTAMP '2026-02-01') AS in_january
FROM calendar_event
"""

WEEKLY_PROJECT_HOURS_SQL = f"""
WITH {_PAV_SQL},
  live AS (
    SELECT event_id, user_email,
           CAST(date_trunc('week', CAST(timezone('Europe/Amsterdam', timezone('UTC', start_date)) AS DATE)) AS DATE) AS week_start,
           date_diff('minute', start_date, end_date) AS minutes
    FROM calendar_event WHERE NOT is_deleted),
  g AS (
    SELECT user_email, week_start, project_name, count(*) AS events, CAST(sum(minutes) AS BIGINT) AS total_minutes
    FROM live JOIN projects USING (event_id) GROUP BY ALL)
SELECT *, CAST(round(total_minutes / 15.0) * 0.25 AS DOUBLE) AS total_hours FROM g
ORDER BY user_email, week_start, project_name
"""

UNASSIGNED_TIME_SQL = f"""
WITH {_PAV_SQL},
  g AS (
    SELECT user_email, CAST(timezone('Europe/Amsterdam', timezone('UTC', start_date)) AS DATE) AS event_date,
           count(*) AS events, CAST(sum(date_diff('minute', start_date, end_date)) AS BIGINT) AS total_minutes
    FROM calendar_event e
    WHERE NOT is_deleted AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.event_id = e.event_id)
    GROUP BY ALL)
SELECT *, CAST(round(total_minutes / 15.0) * 0.25 AS DOUBLE) AS total_hours FROM g
ORDER BY user_email, event_date
"""

CATEGORY_USAGE_BY_MONTH_SQL = """
WITH named AS (
    SELECT DISTINCT l.event_id, l.category_id, c.name
    FROM calendar_event_calendar_category l JOIN calendar_category c USING (category_id)),
  live AS (
    SELECT event_id, user_email,
           CAST(date_trunc('month', CAST(timezone('Europe/Amsterdam', timezone('UTC', start_date)) AS DATE)) AS DATE) AS month,
           date_diff('minute', start_date, end_date) AS minutes
    FROM calendar_event WHERE NOT is_deleted),
  g AS (
    SELECT month, category_id, name, count(DISTINCT user_email) AS mailboxes, count(*) AS events,
           CAST(sum(minutes) AS BIGINT) AS total_minutes
    FROM live JOIN named USING (event_id) GROUP BY ALL)
SELECT *, CAST(round(total_minutes / 15.0) * 0.25 AS DOUBLE) AS total_hours FROM g ORDER BY month, name, category_id
"""

CATEGORY_TREE_HOURS_SQL = """
WITH parts AS (
  SELECT category_id, list_filter(list_transform(string_split(name, ' / '), lambda p: trim(p, ' ')), lambda p: p <> '') AS parts FROM calendar_category),
levels AS (SELECT category_id, parts, unnest(range(1, len(parts) + 1)) AS level FROM parts),
nodes AS (SELECT category_id, level, parts[:level] AS parts, list_transform(parts[:level], lambda p: lower(p)) AS node FROM levels),
reached AS (
  SELECT DISTINCT node, l.event_id FROM nodes JOIN calendar_event_calendar_category l USING (category_id)),
sums AS (
  SELECT node, count(*) AS events, CAST(sum(date_diff('minute', start_date, end_date)) AS BIGINT) AS total_minutes
  FROM reached JOIN calendar_event USING (event_id) WHERE NOT is_deleted GROUP BY node),
spelled AS (SELECT node, arg_min(parts, category_id) AS parts FROM nodes GROUP BY node)
SELECT array_to_string(parts, ' / ') AS path, CAST(len(parts) AS INT) AS level, events, total_minutes,
       CAST(round(total_minutes / 15.0) * 0.25 AS DOUBLE) AS total_hours
FROM sums JOIN spelled USING (node)
"""

# Counts every covered minute on its own.
BUSY_TIME_SQL = """
WITH minutes AS (
  SELECT user_email, unnest(range(date_trunc('minute', start_date), date_trunc('minute', end_date), INTERVAL 1 MINUTE)) AS m
  FROM calendar_event WHERE NOT is_deleted),
counted AS (SELECT user_email, m, count(*) AS n FROM minutes GROUP BY ALL)
SELECT user_email, CAST(timezone('Europe/Amsterdam', timezone('UTC', m)) AS DATE) AS event_date, count(*) AS busy_minutes,
       count(*) FILTER (WHERE n > 1) AS double_booked_minutes, CAST(sum(n) AS BIGINT) AS booked_minutes
FROM counted GROUP BY ALL
"""
