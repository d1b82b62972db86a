"""Suggest a project for events that have none, learned from those that have one.

The words of an event are those of its subject, its mailbox, and one that all events share. Every
word stands for the project that most surely goes with it: that with the highest share of the word's
events, judged by the lower bound of the share, so that few events prove little. The surest word of an
event decides. Where no word tells more, that is the one all share, and the most frequent project is suggested.
Everything learned comes from grouped counts, one row per word; events of one mailbox and subject are judged once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from timeledger.functions import times as TM
from timeledger.operators.distribute import join_skewed, with_row_numbers
from timeledger.plans.reports import live_events, project_links

DEVIATIONS = 3.0  # how far the lower bound lies below the share, in standard deviations
BROADCAST_WORDS = 100_000
CASE = ["user_email", "subject"]


def words(subject: Column) -> Column:
    """Different words, once as they stand between spaces and once without punctuation."""
    text = F.lower(subject)
    return F.array_remove(F.array_distinct(F.concat(F.split(text, r"\s+"), F.split(text, r"[^\p{L}\p{N}]+"))), "")


def with_words(cases: DataFrame) -> DataFrame:
    """One row per word of a case; those of the mailbox and of all events begin with a space."""
    own = F.array(F.lit(" "), F.concat(F.lit(" "), "user_email"))
    return cases.withColumn("word", F.explode(F.concat(words(F.col("subject")), own)))


def lower_bound(n: Column, of: Column) -> Column:
    """The share n / of, less what chance may add to it (Wilson's score interval)."""
    share, spread = n / of, F.lit(DEVIATIONS ** 2) / of
    return (share + spread / 2 - F.sqrt(spread * (share * (1 - share) + spread / 4))) / (1 + spread)


def suggested_project(events: DataFrame, categories: DataFrame, links: DataFrame, learn_before: dt.datetime) -> DataFrame:
    """A likely project for live events without one, and for later events that have one, to see how often it is right.

    Learns from live events with a project that start before ``learn_before``; without any, all suggestions are null.
    Columns: event_id, held_out (has a project, but started later), project_name, score (0 to 1, higher is surer).
    """
    projects = project_links(links, categories)
    live = live_events(events).select("event_id", "user_email", F.coalesce("subject", F.lit("")).alias("subject"), "start_date")
    early = F.col("start_date") < TM.ntz(learn_before)
    owned = projects.select("event_id").distinct().withColumn("held_out", F.lit(True))
    asked = (live.join(owned, "event_id", "left").withColumn("held_out", F.coalesce("held_out", F.lit(False)))
             .where(~F.col("held_out") | ~early).drop("start_date"))

    learned = live.where(early).join(projects, "event_id").groupBy(*CASE, "project_name").agg(F.count("*").alias("n"))
    uses = with_words(learned).groupBy("word", "project_name").agg(F.sum("n").alias("n"))
    # Of equally frequent projects the first by name.
    most = uses.groupBy("word").agg(F.sum("n").alias("size"), F.min(F.struct((-F.col("n")).alias("n"), "project_name")).alias("most"))
    by_word = most.select("word", F.struct(lower_bound(-F.col("most.n"), F.col("size")).alias("score"), "most.project_name").alias("choice"))
    # The surer a choice, the higher its place. Numbers are compared in a hash table of one row per case, while
    # choices themselves would have to be sorted, all words of all cases.
    placed = with_row_numbers(by_word, [F.col("choice.score"), F.col("choice.project_name")], "place")
    # Every case has the word that all share, and many have the same common words.
    surest = (join_skewed(with_words(asked.select(*CASE).distinct()), placed.select("word", "place"), "word", BROADCAST_WORDS)
              .groupBy(*CASE).agg(F.max("place").alias("place")))
    answers = join_skewed(surest, placed.select("place", F.col("choice").alias("best")), "place", BROADCAST_WORDS)
    return asked.join(answers, CASE, "left").select(
        "event_id", "held_out", "best.project_name", F.coalesce("best.score", F.lit(0.0)).alias("score"))


def suggestion_accuracy(suggested: DataFrame, events: DataFrame, categories: DataFrame, links: DataFrame, learn_before: dt.datetime) -> DataFrame:
    """How often suggestions for held-out events are right, and how often the most frequent project would have been.

    One row: events, right, most_frequent (both as shares, null without events).
    """
    projects = project_links(links, categories)
    learned = live_events(events).where(F.col("start_date") < TM.ntz(learn_before)).select("event_id").join(projects, "event_id")
    top = learned.groupBy("project_name").count().agg(F.max_by("project_name", F.struct("count", "project_name"))).first()[0]
    owned = projects.groupBy("event_id").agg(F.collect_set("project_name").alias("own"))
    share = lambda name: F.avg(F.array_contains("own", name).cast("int"))
    return suggested.where("held_out").join(owned, "event_id").agg(
        F.count("*").alias("events"), share(F.col("project_name")).alias("right"), share(F.lit(top).cast("string")).alias("most_frequent"))
