"""Let users run their own read-only SQL against the stored tables by name."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from timeledger.schemas import STORED_TABLES
from timeledger.sources.tables import CalendarTables


def register_views(tables: CalendarTables) -> None:
    """Expose the three tables to SQL under their stored names (session temp views)."""
    for name, df in zip(STORED_TABLES, tables):
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: CalendarTables, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Register the views and run ``text``; named parameters go in ``args``."""
    register_views(tables)
    return spark.sql(text, args=args)
