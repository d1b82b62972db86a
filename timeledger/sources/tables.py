"""Read landed inputs and stored tables from a folder, with explicit schemas.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from timeledger import schemas as S


class CalendarTables(NamedTuple):
    """The three stored tables, as DataFrames."""

    events: DataFrame
    categories: DataFrame
    links: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One landed input (directory_pages, mailbox_settings, zone_map, event_pages, deletion_requests).

    ``fmt`` "json" reads JSON Lines responses (``<table>.json``, a file or a
    folder of files) with the same explicit schema; times are ISO text.
    """
    schema = S.LANDED_SCHEMAS[name]
    if fmt == "json":
        return (spark.read.schema(schema).option("mode", "PERMISSIVE")
                .json(f"{folder.rstrip('/')}/{name}.json"))
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_zone_map_xml(spark: SparkSession, path: str) -> DataFrame:
    """The Windows-to-IANA zone map from its XML document (``mapZone`` elements).

    Columns as the landed zone map: pos (document order), other, territory,
    type. The document is small and read as one file, so the row order of
    the single partition is the document order.
    """
    rows = (spark.read.format("xml").option("rowTag", "mapZone")
            .schema("_other STRING, _territory STRING, _type STRING").load(path).coalesce(1))
    return rows.select(
        (F.monotonically_increasing_id() + 1).alias("pos"),
        F.col("_other").alias("other"), F.col("_territory").alias("territory"), F.col("_type").alias("type"))


def read_stored(spark: SparkSession, folder: str) -> CalendarTables:
    """The stored event, category and link tables of a folder."""
    return CalendarTables(
        *(spark.read.schema(S.STORED_SCHEMAS[n]).parquet(table_path(folder, n)) for n in S.STORED_TABLES)
    )


def read_event_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(S.CALENDAR_EVENT).parquet(table_path(folder, S.EVENT_TABLE))
