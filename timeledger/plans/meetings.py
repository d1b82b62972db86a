"""How meetings lie in time: double bookings, blocks, shared free time, series, and time split between projects.

A mailbox can hold much of the event table, so nothing here puts a mailbox into one task: what
depends on earlier events is carried over from day to day, and minutes are counted where
something begins or ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from timeledger.functions import times as TM
from timeledger.operators.running import with_earlier
from timeledger.plans.reports import PROJECTS_SQL, day_pieces, live_events, local_day, project_links

BREAK = "15 minutes"
WORK_BEGINS, WORK_ENDS = 9, 17  # local hours, Monday to Friday
SHORTEST_SERIES = 3


def proper_events(events: DataFrame) -> DataFrame:
    """Live events that don't end before they start."""
    return live_events(events).where("end_date >= start_date").select("event_id", "user_email", "start_date", "end_date")


def event_conflicts(events: DataFrame) -> DataFrame:
    """Every event that overlaps others of its mailbox, how many, and the first of them.

    Events that only touch do not overlap; one without length does if it lies inside another. No pair is
    built: an event overlaps all that started before its end, but for those that ended by its start.
    Columns: event_id, user_email, conflicts, first_event_id, first_start.
    """
    live = proper_events(events).withColumn("empty", F.col("start_date") == F.col("end_date"))
    named, one, none = F.struct("start_date", "event_id"), F.lit(1).cast("long"), F.lit(0).cast("long")
    no_name = F.lit(None).cast("struct<start_date:timestamp_ntz,event_id:string>")
    starts = live.select("user_email", F.col("start_date").alias("at"), one.alias("started"), none.alias("ended"),
                         F.col("empty").cast("long").alias("empties"), named.alias("starting"), no_name.alias("ending"))
    ends = live.select("user_email", F.col("end_date").alias("at"), none, one, none, no_name, named)
    points = (starts.union(ends).groupBy("user_email", "at").agg(
        *(F.sum(c).alias(c) for c in ("started", "ended", "empties")), *(F.min(c).alias(c) for c in ("starting", "ending")))
        .withColumn("day", F.to_date("at")))
    points = with_earlier(points, ["user_email"], "day", "at", {"started_before": ("sum", "started"), "ended_before": ("sum", "ended")})
    points = with_earlier(points, ["user_email"], "day", "at", {"next_starting": ("min", "starting"), "still_open": ("min", "ending")}, backwards=True)
    at_start = points.select("user_email", F.col("at").alias("start_date"), "started_before", "empties", "next_starting", "still_open",
                             (F.col("ended_before") + F.col("ended")).alias("ended"))
    at_end = points.select("user_email", F.col("at").alias("end_date"), F.col("started_before").alias("started_by_end"))

    together = Window.partitionBy("user_email", "start_date").orderBy("empty", "event_id")
    beside = F.lead(F.struct("empty", named.alias("event"))).over(together)
    placed = (live.withColumn("beside", beside).join(at_start, ["user_email", "start_date"]).join(at_end, ["user_email", "end_date"]))
    conflicts = F.when(F.col("empty"), F.col("started_before") - F.col("ended") + F.col("empties")).otherwise(F.col("started_by_end") - F.col("ended") - 1)
    # The earliest event still open at the start is the first conflict, unless it is the event itself.
    other = F.when(F.col("still_open.event_id") != F.col("event_id"), F.col("still_open"))
    next_one = F.when(~F.col("beside.empty"), F.col("beside.event")).otherwise(F.col("next_starting"))
    first = F.when(F.col("empty"), F.col("still_open")).otherwise(F.coalesce(other, next_one))
    return (placed.select("event_id", "user_email", conflicts.alias("conflicts"), first.alias("first")).where("conflicts > 0")
            .select("event_id", "user_email", "conflicts", F.col("first.event_id").alias("first_event_id"), F.col("first.start_date").alias("first_start")))


def meeting_blocks(events: DataFrame) -> DataFrame:
    """Stretches of a mailbox's events with less than 15 minutes between them. Columns: user_email, block_start, block_end, events."""
    starts = (proper_events(events).groupBy("user_email", "start_date").agg(F.max("end_date").alias("end_date"), F.count("*").alias("events"))
              .withColumn("day", F.to_date("start_date")))
    known = with_earlier(starts, ["user_email"], "day", "start_date", {"latest_end": ("max", "end_date")})
    joins = F.coalesce(F.col("start_date") < F.col("latest_end") + F.expr(f"interval {BREAK}"), F.lit(False))
    marked = known.withColumn("begins", (~joins).cast("long"))
    numbered = with_earlier(marked, ["user_email"], "day", "start_date", {"begun": ("sum", "begins")})
    return (numbered.groupBy("user_email", (F.col("begun") + F.col("begins")).alias("block"))
            .agg(F.min("start_date").alias("block_start"), F.max("end_date").alias("block_end"), F.sum("events").alias("events")).drop("block"))


def cover(pieces: DataFrame, *keys: str) -> DataFrame:
    """Where the minutes covered by pieces (first, end) begin (change 1) and stop (-1), for each of the keys. Columns: keys, minute, change."""
    edges = pieces.select(*keys, F.inline(F.array(F.struct(F.col("first").alias("minute"), F.lit(1).alias("step")),
                                                  F.struct(F.col("end").alias("minute"), F.lit(-1).alias("step")))))
    steps = edges.groupBy(*keys, "minute").agg(F.sum("step").alias("step"))
    open_now = F.sum("step").over(Window.partitionBy(*keys).orderBy("minute"))
    counted = steps.withColumn("open", open_now)
    change = (F.col("open") > 0).cast("int") - (F.col("open") - F.col("step") > 0).cast("int")
    return counted.select(*keys, "minute", change.alias("change")).where("change != 0")


def project_time_split(events: DataFrame, categories: DataFrame, links: DataFrame, report_tz: str) -> DataFrame:
    """Minutes of each mailbox, local day and project, every covered minute divided among the projects in it.

    Minutes without any project go to the null project. Columns: user_email, event_date, project_name, minutes.
    """
    day, projects = ["user_email", "event_date"], project_links(links, categories)
    booked = live_events(events).select("event_id", "user_email", "start_date", "end_date").join(projects, "event_id", "left")
    changes = cover(day_pieces(booked, report_tz, "project_name"), *day, "project_name")
    in_order = Window.partitionBy(*day).orderBy("minute")
    times = (changes.groupBy(*day, "minute").agg(F.sum(F.when(F.col("project_name").isNotNull(), F.col("change")).otherwise(0)).alias("more"))
             .withColumns({"projects": F.sum("more").over(in_order), "lasts": F.lead("minute").over(in_order) - F.col("minute")}))
    # What one project, and time without any, has collected since the day began.
    shares = {"shared": F.when(F.col("projects") > 0, F.col("lasts") / F.col("projects")), "left": F.when(F.col("projects") == 0, F.col("lasts"))}
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    collected = times.select(*day, "minute", *(F.coalesce(F.sum(share).over(before), F.lit(0)).cast("double").alias(name) for name, share in shares.items()))
    worth = F.when(F.col("project_name").isNull(), F.col("left")).otherwise(F.col("shared"))
    split = changes.join(collected, [*day, "minute"]).groupBy(*day, "project_name").agg(F.sum(-F.col("change") * worth).alias("minutes"))
    return split.where("minutes > 1e-6")  # shares are far larger, errors of rounding far smaller


def common_free_time(events: DataFrame, categories: DataFrame, links: DataFrame, report_tz: str) -> DataFrame:
    """The longest part of a working day in which nobody is booked who has an event of a project that day.

    Columns: project_name, event_date, mailboxes, free_from (local; null if no minute is free), free_minutes.
    """
    zone = F.lit(report_tz)
    at_hour = lambda hour: TM.minute_index(TM.zone_to_utc(F.col("event_date").cast("timestamp_ntz") + F.expr(f"interval {hour} hours"), zone))
    live = live_events(events).select("event_id", "user_email", "start_date", "end_date")
    team = (live.withColumn("event_date", local_day("start_date", report_tz)).where(F.weekday("event_date") < 5)
            .join(project_links(links, categories), "event_id").select("project_name", "event_date", "user_email").distinct())
    working = (day_pieces(live, report_tz).where(F.weekday("event_date") < 5)
               .withColumns({"first": F.greatest("first", at_hour(WORK_BEGINS)), "end": F.least("end", at_hour(WORK_ENDS))}).where("first < end"))
    booked = cover(working, "user_email", "event_date")
    group = ["project_name", "event_date"]
    sizes = team.groupBy(*group).agg(F.count("*").alias("mailboxes"))
    bounds = sizes.select(*group, F.explode(F.array(at_hour(WORK_BEGINS), at_hour(WORK_ENDS))).alias("minute"), F.lit(0).alias("change"))
    steps = (team.join(booked, ["user_email", "event_date"]).select(*group, "minute", "change").union(bounds)
             .groupBy(*group, "minute").agg(F.sum("change").alias("change")))
    in_order = Window.partitionBy(*group).orderBy("minute")
    gaps = steps.select(*group, "minute", F.sum("change").over(in_order).alias("booked"), (F.lead("minute").over(in_order) - F.col("minute")).alias("lasts"))
    free = gaps.where("booked = 0 and lasts > 0").groupBy(*group).agg(F.max(F.struct("lasts", (-F.col("minute")).alias("earlier"))).alias("longest"))
    begins = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=(-F.col("longest.earlier")).cast("int"))
    return sizes.join(free, group, "left").select(
        *group, "mailboxes", TM.utc_to_zone(begins, zone).alias("free_from"), F.coalesce("longest.lasts", F.lit(0)).cast("long").alias("free_minutes"))


def recurring_series(events: DataFrame, report_tz: str) -> DataFrame:
    """Events that recur at one local time and weekday, under one subject, at equal gaps; three dates or more.

    A date where the gap changes can belong to two series. Columns: user_email, subject (lower case, no outer
    spaces), first_start (local), period_weeks, occurrences, minutes (of all events on these dates).
    """
    local = TM.utc_to_zone("start_date", report_tz)
    slots = (live_events(events).select("user_email", F.lower(F.trim(F.coalesce("subject", F.lit("")))).alias("subject"), local.alias("local"),
                                        TM.minute_boundaries("start_date", "end_date").alias("minutes"))
             .select("user_email", "subject", F.to_date("local").alias("day"), (F.hour("local") * 60 + F.minute("local")).alias("clock"), "minutes")
             .groupBy("user_email", "subject", "clock", F.weekday("day").alias("weekday"), "day").agg(F.sum("minutes").alias("minutes")))
    slot = ["user_email", "subject", "clock", "weekday"]
    in_order = Window.partitionBy(*slot).orderBy("day")
    gaps = slots.select("*", F.datediff(F.lead("day").over(in_order), F.col("day")).alias("gap"), F.lead("minutes").over(in_order).alias("next_minutes"))
    changed = F.coalesce((F.col("gap") != F.lag("gap").over(in_order)).cast("int"), F.lit(0))
    runs = gaps.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_order)).where("gap is not null")
    series = runs.groupBy(*slot, "run").agg(F.min("day").alias("day"), F.first("gap").alias("gap"), (F.count("*") + 1).alias("occurrences"),
                                            (F.sum("minutes") + F.max_by("next_minutes", "day")).alias("minutes"))
    return series.where(F.col("occurrences") >= SHORTEST_SERIES).select(
        "user_email", "subject", (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("clock"))).alias("first_start"),
        (F.col("gap") / 7).cast("int").alias("period_weeks"), "occurrences", "minutes")


# --- reference SQL (DuckDB, over views named as the tables): pairs, single minutes, plain windows ---

EVENT_CONFLICTS_SQL = """
WITH live AS (SELECT event_id, user_email, start_date, end_date FROM calendar_event WHERE NOT is_deleted AND end_date >= start_date)
SELECT a.event_id, a.user_email, count(*) AS conflicts, arg_min(b.event_id, {'s': b.start_date, 'e': b.event_id}) AS first_event_id,
       min(b.start_date) AS first_start
FROM live a JOIN live b ON a.user_email = b.user_email AND a.event_id <> b.event_id AND a.start_date < b.end_date AND b.start_date < a.end_date
GROUP BY a.event_id, a.user_email
"""

MEETING_BLOCKS_SQL = """
WITH ends AS (
  SELECT *, max(end_date) OVER (PARTITION BY user_email ORDER BY start_date, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM calendar_event WHERE NOT is_deleted AND end_date >= start_date),
blocks AS (
  SELECT *, sum(CASE WHEN start_date < latest + INTERVAL 15 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY user_email ORDER BY start_date, event_id) AS block
  FROM ends)
SELECT user_email, min(start_date) AS block_start, max(end_date) AS block_end, count(*) AS events FROM blocks GROUP BY user_email, block
"""

_MINUTES_SQL = f"""
  {PROJECTS_SQL},
  minutes AS (
    SELECT event_id, user_email, unnest(range(date_trunc('minute', start_date), date_trunc('minute', end_date), INTERVAL 1 MINUTE)) AS m
    FROM calendar_event WHERE NOT is_deleted)"""

PROJECT_TIME_SPLIT_SQL = f"""
WITH {_MINUTES_SQL},
  named AS (SELECT DISTINCT user_email, m, project_name FROM minutes LEFT JOIN projects USING (event_id)),
  counted AS (SELECT *, count(project_name) OVER (PARTITION BY user_email, m) AS n FROM named)
SELECT user_email, CAST(timezone('Europe/Amsterdam', timezone('UTC', m)) AS DATE) AS event_date, project_name,
       sum(1.0::DOUBLE / greatest(n, 1)) AS minutes
FROM counted WHERE project_name IS NOT NULL OR n = 0 GROUP BY ALL
"""

COMMON_FREE_TIME_SQL = f"""
WITH {_MINUTES_SQL},
  team AS (
    SELECT DISTINCT project_name, CAST(timezone('Europe/Amsterdam', timezone('UTC', start_date)) AS DATE) AS event_date, user_email
    FROM calendar_event JOIN projects USING (event_id)
    WHERE NOT is_deleted AND isodow(timezone('Europe/Amsterdam', timezone('UTC', start_date))) <= 5),
  days AS (SELECT project_name, event_date, count(*) AS mailboxes FROM team GROUP BY ALL),
  booked AS (SELECT DISTINCT user_email, timezone('Europe/Amsterdam', timezone('UTC', m)) AS l FROM minutes),
  taken AS (SELECT DISTINCT project_name, event_date, l FROM team JOIN booked b ON b.user_email = team.user_email AND CAST(l AS DATE) = event_date),
  slots AS (SELECT project_name, event_date, unnest(range(event_date + INTERVAL 9 HOUR, event_date + INTERVAL 17 HOUR, INTERVAL 1 MINUTE)) AS l FROM days),
  free AS (SELECT * FROM slots ANTI JOIN taken USING (project_name, event_date, l)),
  runs AS (SELECT *, l - INTERVAL 1 MINUTE * row_number() OVER (PARTITION BY project_name, event_date ORDER BY l) AS run FROM free),
  lengths AS (SELECT project_name, event_date, min(l) AS free_from, count(*) AS free_minutes FROM runs GROUP BY project_name, event_date, run),
  longest AS (SELECT * FROM lengths QUALIFY row_number() OVER (PARTITION BY project_name, event_date ORDER BY free_minutes DESC, free_from) = 1)
SELECT project_name, event_date, mailboxes, free_from, coalesce(free_minutes, 0) AS free_minutes FROM days LEFT JOIN longest USING (project_name, event_date)
"""

RECURRING_SERIES_SQL = """
WITH local AS (
  SELECT user_email, lower(trim(coalesce(subject, ''), ' ')) AS subject, date_diff('minute', start_date, end_date) AS minutes,
         date_trunc('minute', timezone('Europe/Amsterdam', timezone('UTC', start_date))) AS s
  FROM calendar_event WHERE NOT is_deleted),
days AS (
  SELECT user_email, subject, s, sum(minutes) AS minutes, isodow(s) AS weekday, strftime(s, '%H:%M') AS clock FROM local GROUP BY user_email, subject, s),
gaps AS (
  SELECT *, date_diff('day', lag(s) OVER w, s) AS gap, date_diff('day', s, lead(s) OVER w) AS next_gap, row_number() OVER w AS place FROM days
  WINDOW w AS (PARTITION BY user_email, subject, weekday, clock ORDER BY s)),
-- A series begins where the next gap differs from the last one, and ends where the next gap is another.
firsts AS (SELECT * FROM gaps WHERE next_gap IS NOT NULL AND gap IS DISTINCT FROM next_gap),
series AS (
  SELECT f.user_email, f.subject, f.s AS first_start, f.next_gap AS gap, f.weekday, f.clock, f.place,
         (SELECT min(g.place) FROM gaps g WHERE g.user_email = f.user_email AND g.subject = f.subject AND g.weekday = f.weekday AND g.clock = f.clock
            AND g.place > f.place AND g.next_gap IS DISTINCT FROM f.next_gap) AS last_place
  FROM firsts f)
SELECT s.user_email, s.subject, s.first_start, CAST(s.gap // 7 AS INT) AS period_weeks, count(*) AS occurrences, CAST(sum(g.minutes) AS BIGINT) AS minutes
FROM series s JOIN gaps g ON g.user_email = s.user_email AND g.subject = s.subject AND g.weekday = s.weekday AND g.clock = s.clock
  AND g.place BETWEEN s.place AND s.last_place
GROUP BY s.user_email, s.subject, s.first_start, s.gap HAVING count(*) >= 3
"""
