"""Integrity audit: the key, uniqueness, not-null and reference rules of the
stored tables, which Parquet itself does not enforce. An empty result means
the tables are sound."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from timeledger.functions import text as X
from timeledger.schemas import CATEGORY_TABLE, EVENT_TABLE, LINK_TABLE


def _rows(df: DataFrame, table: str, rule: str, key) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     key.cast("string").alias("key_text"))


def _repeated(df: DataFrame, key) -> DataFrame:
    return df.groupBy(key.alias("k")).count().where(F.col("count") > 1)


def integrity_violations(events: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Columns: table_name, rule, key_text (one row per distinct violation)."""
    pair = F.concat(F.col("event_id"), F.lit("|"), F.col("category_id").cast("string"))
    event_nulls = events.where(F.col("event_id").isNull() | F.col("user_email").isNull()
                               | F.col("start_date").isNull() | F.col("end_date").isNull())
    known_events = events.select("event_id").where(F.col("event_id").isNotNull())
    known_cats = categories.select("category_id").where(F.col("category_id").isNotNull())
    link_keys = links.select("event_id", "category_id").distinct()
    parts = [
        _rows(_repeated(events.where(F.col("event_id").isNotNull()), F.col("event_id")), EVENT_TABLE, "duplicate_key", F.col("k")),
        _rows(event_nulls, EVENT_TABLE, "null_column", F.coalesce(F.col("event_id"), F.lit(""))),
        _rows(_repeated(categories.where(F.col("category_id").isNotNull()), F.col("category_id")), CATEGORY_TABLE, "duplicate_key", F.col("k")),
        _rows(categories.where(F.col("name").isNotNull()).groupBy(X.name_key("name").alias("k"))
              .agg(F.count_distinct("category_id").alias("n")).where(F.col("n") > 1),
              CATEGORY_TABLE, "duplicate_name", F.col("k")),
        _rows(categories.where(F.col("name").isNull()), CATEGORY_TABLE, "null_column",
              F.coalesce(F.col("category_id").cast("string"), F.lit(""))),
        _rows(_repeated(links, pair), LINK_TABLE, "duplicate_key", F.col("k")),
        _rows(link_keys.join(known_events, "event_id", "left_anti"), LINK_TABLE, "orphan_event", pair),
        _rows(link_keys.join(known_cats, "category_id", "left_anti"), LINK_TABLE, "orphan_category", pair),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# Reference SQL (DuckDB, over views named as the tables) used to test the audit.
INTEGRITY_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'calendar_event' AS table_name, 'duplicate_key' AS rule, event_id AS key_text
  FROM calendar_event WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
  UNION ALL
  SELECT 'calendar_event', 'null_column', coalesce(event_id, '') FROM calendar_event
  WHERE event_id IS NULL OR user_email IS NULL OR start_date IS NULL OR end_date IS NULL
  UNION ALL
  SELECT 'calendar_category', 'duplicate_key', CAST(category_id AS VARCHAR) FROM calendar_category
  WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
  UNION ALL
  SELECT 'calendar_category', 'duplicate_name', lower(rtrim(name, ' ')) FROM calendar_category
  WHERE name IS NOT NULL GROUP BY lower(rtrim(name, ' ')) HAVING count(DISTINCT category_id) > 1
  UNION ALL
  SELECT 'calendar_category', 'null_column', coalesce(CAST(category_id AS VARCHAR), '') FROM calendar_category
  WHERE name IS NULL
  UNION ALL
  SELECT 'calendar_event_calendar_category', 'duplicate_key', event_id || '|' || CAST(category_id AS VARCHAR)
  FROM calendar_event_calendar_category GROUP BY event_id, category_id HAVING count(*) > 1
  UNION ALL
  SELECT 'calendar_event_calendar_category', 'orphan_event', event_id || '|' || CAST(category_id AS VARCHAR)
  FROM calendar_event_calendar_category l
  WHERE NOT EXISTS (SELECT 1 FROM calendar_event e WHERE e.event_id = l.event_id)
  UNION ALL
  SELECT 'calendar_event_calendar_category', 'orphan_category', event_id || '|' || CAST(category_id AS VARCHAR)
  FROM calendar_event_calendar_category l
  WHERE NOT EXISTS (SELECT 1 FROM calendar_category c WHERE c.category_id = l.category_id))
"""
