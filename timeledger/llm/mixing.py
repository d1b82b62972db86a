"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a size in words. The wanted total is shared out by
weight, but no source may be repeated more than ``max_epochs`` times: a source at that
limit is clamped, and what it could not take goes to the others by their weights, until no
source is above its limit.

A source then gives each document as many whole times as its target holds the source,
and the rest from documents in the order of a seeded hash. The rest is cut off where the
next document would exceed it; shorter ones after that document fill what is left, in a few
rounds, and a last one is added if that brings the source nearer to its target, though above it.
What is kept of that is three numbers per round and source, so the decision for a
document is an expression over its own row: texts are neither joined with each other nor
shuffled. Rows equal in id and text are therefore taken together or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from timeledger.llm.expressions import word_count
from timeledger.llm.tables import read_table
from timeledger.operators.distribute import broadcast_if_small, shared_root, with_row_numbers

WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
ROUNDS = 4
SLICE_BITS = 12  # the hash order is first summed in so many (2^12) slices per source
BROADCAST_SOURCES = 100_000


def place(seed: int) -> Column:
    """A document's place in the hash order, from 0 to 2^63 - 1; the text tells documents with the same or no id apart."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add source_no, weight and target to (source, source_size).

    Sources by code point, null last, take the weights in turn. The targets add up to the size
    of all sources, if ``max_epochs`` is at least 1.
    """
    ranked = with_row_numbers(sizes, [F.col("source").asc_nulls_last()], "source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(max_epochs))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    share, clamped = 0.0, -1
    while True:  # what clamped sources leave goes to the others, so the share of a weight only grows
        above = F.col("weight") * share >= F.col("limit") if clamped >= 0 else F.lit(False)
        now, left, weight = ranked.agg(F.count_if(above), F.lit(float(total)) - F.coalesce(F.sum(F.when(above, F.col("limit"))), F.lit(0.0)),
                                       F.sum(F.when(~above, F.col("weight")))).first()
        if now == clamped or not weight:
            break
        share, clamped = left / weight, now
    return ranked.withColumn("target", F.least("limit", F.col("weight") * share) if clamped >= 0 else F.lit(0.0)).drop("limit")


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """What each source takes: (source, source_size, target, whole, cuts).

    ``sized``: source, size, place. ``whole`` is how often every document is taken; one of at most
    ``room`` words whose place is above ``after`` and at most ``last``, for any of the ``cuts``, is taken once more.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("int"))
    plan = plan.withColumn("room", F.greatest(F.lit(0), F.round(F.col("target") - F.col("whole") * F.col("source_size"))).cast("long"))
    no_cuts = F.array().cast("array<struct<room:bigint,after:bigint,last:bigint>>")
    plan = plan.withColumns({"cuts": no_cuts, "after": F.lit(-1).cast("long")}).checkpoint()
    rows = sized.withColumn("slice", F.shiftright("place", 63 - SLICE_BITS))
    for _ in range(ROUNDS):
        state = plan.select(F.col("source").alias("of"), "source_no", "room", "after")
        open_rows = (rows.join(broadcast_if_small(state, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("of")))
                     .where((F.col("size") > 0) & (F.col("size") <= F.col("room")) & (F.col("place") > F.col("after"))))
        slices = open_rows.groupBy("source_no", "slice").agg(F.sum("size").alias("inside"), F.first("room").alias("room"))
        so_far = Window.partitionBy("source_no").orderBy("slice")
        slices = slices.withColumn("before", F.sum("inside").over(so_far) - F.col("inside"))
        # All slices before the first that does not fit are taken whole, and that one up to the last fitting document.
        edge = (slices.where(F.col("before") + F.col("inside") > F.col("room")).groupBy("source_no")
                .agg(F.min("slice").alias("slice"), F.min("before").alias("before")))
        within = Window.partitionBy("source_no").orderBy("place")
        fits = F.col("taken") <= F.col("room")
        fitting = (open_rows.join(edge, ["source_no", "slice"]).withColumn("taken", F.col("before") + F.sum("size").over(within))
                   .groupBy("source_no").agg(F.max(F.when(fits, F.col("place"))).alias("last_fit"), F.max(F.when(fits, F.col("taken"))).alias("taken"),
                                             F.min(F.when(~fits, F.col("place"))).alias("too_much")))
        whole_slices = slices.groupBy("source_no").agg(F.sum("inside").alias("all"))
        found = (whole_slices.join(edge, "source_no", "left").join(fitting, "source_no", "left")
                 .select("source_no", F.coalesce("too_much", F.lit((1 << 63) - 1)).alias("next_after"),
                         F.when(F.col("slice").isNull(), F.lit((1 << 63) - 1))
                         .otherwise(F.coalesce("last_fit", F.shiftleft(F.col("slice"), 63 - SLICE_BITS) - 1)).alias("last"),
                         F.when(F.col("slice").isNull(), F.col("all")).otherwise(F.coalesce("taken", "before")).alias("used")))
        cut = F.array(F.struct("room", "after", "last"))
        plan = (plan.join(found, "source_no", "left")
                .withColumn("cuts", F.when(F.col("last").isNull(), F.col("cuts")).otherwise(F.concat("cuts", cut)))
                .withColumn("room", F.col("room") - F.coalesce("used", F.lit(0)))
                .withColumn("after", F.coalesce("next_after", "after")).drop("last", "used", "next_after").checkpoint())
    # Of the documents left, the smallest exceeds the target least.
    state = plan.select(F.col("source").alias("of"), "source_no", "room", "cuts")
    nearer = (sized.join(broadcast_if_small(state, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("of")))
              .where((F.col("size") > 0) & (F.col("size") < 2 * F.col("room")) & ~once_more(F.col("cuts")))
              .groupBy("source_no").agg(F.min(F.struct("size", "place")).alias("last")))
    cut = F.array(F.struct(F.col("last.size").alias("room"), (F.col("last.place") - 1).alias("after"), F.col("last.place").alias("last")))
    plan = plan.join(nearer, "source_no", "left").withColumn("cuts", F.when(F.col("last").isNull(), F.col("cuts")).otherwise(F.concat("cuts", cut)))
    return plan.select("source", "source_size", "target", "whole", "cuts")


def once_more(cuts: Column) -> Column:
    """Whether one of the cuts takes the document, by its columns size and place."""
    return F.exists(cuts, lambda cut: (F.col("size") <= cut["room"]) & (F.col("place") > cut["after"]) & (F.col("place") <= cut["last"]))


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's source_size and target, and ``copies``: how often the mix takes each document."""
    plan = plan.withColumnRenamed("source", "planned_source")
    joined = sized.join(broadcast_if_small(plan, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("planned_source")))
    extra = ((F.col("size") > 0) & once_more(F.col("cuts"))).cast("int")
    return joined.withColumn("copies", F.col("whole") + extra).drop("planned_source", "place", "whole", "cuts")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 11) -> DataFrame:
    """The documents of the mix: each as many times as its source's target asks for, columns unchanged.

    ``docs`` has doc_id, source and text. Null sources count as one source; null and empty texts have no size and
    are taken as often as every document of their source. The same input gives the same mix.
    """
    shared_root(docs.sparkSession)
    sized = ["source", word_count(F.col("text")).alias("size"), place(seed).alias("place")]
    packed = docs.select(*sized, F.struct("*").alias("doc"))
    copied = with_copies(packed, plan_mix(docs.select(*sized).checkpoint(), weights, max_epochs)).where("copies > 0")
    return copied.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def document_mix(spark: SparkSession, folder: str, seed: int = 11) -> DataFrame:
    """How many words of every document the mix takes, beside the size and target of its source."""
    shared_root(spark)
    docs = read_table(spark, folder, "documents", "doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place(seed).alias("place")).checkpoint()
    mixed = with_copies(sized, plan_mix(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
