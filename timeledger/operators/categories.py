"""Categories: flags, per-event name lists, staging and the insert-only merge."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from timeledger.functions import text as X
from timeledger.functions import times as TM
from timeledger.operators.distribute import CATEGORY_BROADCAST_ROWS, broadcast_if_small, with_row_numbers
from timeledger.sources.landed import ARRIVAL_ORDER

CATEGORY_OUTPUT = ["category_id", "name", "is_project", "is_activity", "created_at", "updated_at"]


def small_categories(categories: DataFrame) -> DataFrame:
    """The category table, broadcast when its row count is within the bound."""
    return broadcast_if_small(categories, CATEGORY_BROADCAST_ROWS)


def classify_categories(categories: DataFrame) -> DataFrame:
    """Project and activity flags from tags anywhere in the name, case ignored."""
    return categories.select(
        "category_id", "name", X.is_project("name").alias("is_project"),
        X.is_activity("name").alias("is_activity"), "created_at", "updated_at",
    )


def distinct_links(links: DataFrame) -> DataFrame:
    """One (event_id, category_id) per link, however often it is repeated.

    Partitioned by event_id: the de-duplication needs no shuffle of its own,
    and the joins to events on event_id reuse this partitioning.
    """
    return links.select("event_id", "category_id").repartition("event_id").distinct()


def event_categories(links: DataFrame, categories: DataFrame) -> DataFrame:
    """(event_id, category_id, name) of every link whose category exists.

    Orphan links to missing events are kept; to missing categories dropped.
    """
    cats = small_categories(categories.select("category_id", "name"))
    return distinct_links(links).join(cats, "category_id").select("event_id", "category_id", "name")


def category_names(links: DataFrame, categories: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Per event, the array of its distinct existing category names, sorted.

    With ``events`` given, only links of those events are read, so a report
    over a day or a year does not aggregate every link. Columns: event_id, names.
    """
    if events is not None:
        links = links.join(events.select("event_id"), "event_id", "left_semi")
    named = event_categories(links, categories)
    return named.groupBy("event_id").agg(F.array_sort(F.collect_set("name")).alias("names"))


def used_categories(categories: DataFrame, links: DataFrame) -> DataFrame:
    """Categories with at least one link (orphan links count)."""
    used = links.select("category_id").distinct()
    return categories.join(used, "category_id", "left_semi").select("category_id", "name")


# --- staging names from a batch ----------------------------------------------------

def stage_event_categories(batch: DataFrame) -> DataFrame:
    """Distinct (event, name key) pairs of each batch event's category list.

    The name is the element at the smallest list position with that key.
    Null or empty lists give no rows; null elements are skipped.
    Columns: event_id, name_key, name, plus the event's arrival columns and
    ``list_pos`` of the chosen element.
    """
    listed = batch.select(
        "event_id", *ARRIVAL_ORDER, F.posexplode("categories").alias("list_pos", "name")
    ).where(F.col("name").isNotNull())
    keyed = listed.withColumn("name_key", X.name_key("name"))
    first = keyed.groupBy("event_id", "name_key").agg(
        F.min_by(F.struct("name", "list_pos", *ARRIVAL_ORDER), F.col("list_pos")).alias("f")
    )
    return first.select("event_id", "name_key", "f.*")


def distinct_staged_names(staged: DataFrame) -> DataFrame:
    """One spelling per name key: the first seen in arrival order, then list order.

    Columns: name_key, name.
    """
    order = F.struct(*ARRIVAL_ORDER, "list_pos")
    return staged.groupBy("name_key").agg(F.min_by("name", order).alias("name"))


def upsert_categories(categories: DataFrame, staged_names: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Insert-only merge of staged names into the category table.

    Stored rows never change. A staged key that matches no stored key gets
    id = largest stored id + its rank among the new keys in ascending key
    order, and created_at = updated_at = as_of. Flags are computed from the
    name for every row.
    """
    stored = categories.select(*[c for c in categories.columns if c in ("category_id", "name", "created_at", "updated_at")])
    stored_keys = small_categories(stored.select(X.name_key("name").alias("name_key")))
    new_names = staged_names.join(stored_keys, "name_key", "left_anti")
    top = stored.agg(F.coalesce(F.max("category_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = with_row_numbers(new_names, [F.col("name_key")], "category_id", start=int(top))
    created = numbered.select(
        "category_id", "name", TM.ntz(as_of).alias("created_at"), TM.ntz(as_of).alias("updated_at")
    )
    return classify_categories(stored.unionByName(created)).select(*CATEGORY_OUTPUT)


def categories_union(categories: DataFrame, upserted: DataFrame) -> DataFrame:
    """All categories after the merge, marking those it created, ordered by name."""
    old_ids = small_categories(categories.select("category_id", F.lit(False).alias("is_new")))
    return (upserted.join(old_ids, "category_id", "left")
            .select("category_id", "name", F.coalesce("is_new", F.lit(True)).alias("is_new"))
            .orderBy("name", "category_id"))


def get_or_create_categories(upserted: DataFrame, staged_names: DataFrame) -> DataFrame:
    """(category_id, name) for each requested name key, after the merge, ordered by name.

    An existing category answers with its stored spelling.
    """
    keyed = small_categories(upserted.select("category_id", "name", X.name_key("name").alias("name_key")))
    requested = staged_names.select("name_key").distinct()
    return requested.join(keyed, "name_key").select("category_id", "name").orderBy("name", "category_id")


def wanted_links(staged: DataFrame, upserted: DataFrame) -> DataFrame:
    """(event_id, category_id) each batch event lists, after the category merge."""
    keyed = small_categories(upserted.select("category_id", X.name_key("name").alias("name_key")))
    return staged.select("event_id", "name_key").join(keyed, "name_key").select("event_id", "category_id").distinct()


# --- names that look the same --------------------------------------------------------

@F.arrow_udf(T.StringType())
def look(names: pa.Array) -> pa.Array:
    """A name as readers see it: no outer spaces, lower case, accents composed. Spark has no function to compose them."""
    composed = lambda text: unicodedata.normalize("NFC", text)
    return pa.array([None if n is None else composed(composed(n.strip(" ")).lower()) for n in names.to_pylist()], pa.string())


def lookalike_categories(categories: DataFrame) -> DataFrame:
    """Categories whose name looks like that of one with a smaller id. Columns: category_id, kept_id."""
    looks = categories.select("category_id", look(F.col("name")).alias("look"))
    kept = looks.groupBy("look").agg(F.min("category_id").alias("kept_id"))
    return looks.join(kept, "look").where("category_id != kept_id").select("category_id", "kept_id")


def relink_categories(links: DataFrame, replaced: DataFrame) -> DataFrame:
    """Links with each replaced category_id changed to its kept_id.

    Links that become one have the earliest creation and the latest update of them; links to
    missing events and categories stay.
    """
    moved = links.join(broadcast_if_small(replaced, CATEGORY_BROADCAST_ROWS), "category_id", "left")
    return (moved.groupBy("event_id", F.coalesce("kept_id", "category_id").alias("category_id"))
            .agg(F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at")))
