"""Link maintenance: batch events end with exactly the categories they list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from timeledger.functions import times as TM

PAIR = ["event_id", "category_id"]
LINK_OUTPUT = ["event_id", "category_id", "created_at", "updated_at"]


def prune_event_links(links: DataFrame, batch_ids: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop links of batch events to categories they no longer list.

    Links of other events (orphans and repeats included) stay as they are;
    a batch event with an empty list loses all its links.
    """
    others = links.join(batch_ids, "event_id", "left_anti")
    still_wanted = links.join(wanted.select(*PAIR), PAIR, "left_semi")
    return others.unionByName(still_wanted).select(*LINK_OUTPUT)


def insert_event_links(links: DataFrame, wanted: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add wanted links that do not exist; existing links keep their timestamps."""
    new = wanted.select(*PAIR).distinct().join(links.select(*PAIR), PAIR, "left_anti")
    stamped = new.select(*PAIR, TM.ntz(as_of).alias("created_at"), TM.ntz(as_of).alias("updated_at"))
    return links.select(*LINK_OUTPUT).unionByName(stamped)


def link_event_categories(links: DataFrame, batch_ids: DataFrame, wanted: DataFrame,
                          as_of: dt.datetime) -> DataFrame:
    """Prune, then insert, then collapse exact repeats: one row per pair.

    Done in one pass over the link table: stored and wanted pairs are
    hash-partitioned once on event_id, grouped per pair and joined to the
    batch ids on that same partitioning. A batch event keeps a pair only if
    it is wanted (stored timestamps kept, new pairs stamped ``as_of``);
    other events keep all their pairs.
    """
    none = F.lit(None).cast("timestamp_ntz")
    stored = links.select(*PAIR, "created_at", "updated_at", F.lit(False).alias("_wanted"))
    listed = wanted.select(*PAIR, none.alias("created_at"), none.alias("updated_at"), F.lit(True).alias("_wanted"))
    pairs = stored.unionByName(listed).repartition("event_id").groupBy(*PAIR).agg(
        F.min("created_at").alias("created_at"), F.min("updated_at").alias("updated_at"),
        F.max("_wanted").alias("_wanted"))
    in_batch = batch_ids.select("event_id").distinct().withColumn("_in_batch", F.lit(True))
    now = TM.ntz(as_of)
    return (pairs.join(in_batch, "event_id", "left")
            .where(F.col("_in_batch").isNull() | F.col("_wanted"))
            .select(*PAIR, F.coalesce("created_at", now).alias("created_at"),
                    F.coalesce("updated_at", now).alias("updated_at")))
