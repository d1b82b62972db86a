"""Bulk-load the event table into a relational database table and read it back.

The reader asks for ``timestamp_ntz`` columns, so stored UTC values come back
without a zone shift; empty strings stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timeledger import schemas as S

EVENT_COLUMN_TYPES = ("event_id VARCHAR(255), user_email VARCHAR(255), user_name VARCHAR(255), "
                      "subject VARCHAR(255), description CLOB")


def write_events_jdbc(events: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Replace ``table`` with the event rows, written by parallel batched inserts."""
    df = events.select(*S.EVENT_COLUMNS)
    if partitions is not None:
        df = df.repartition(partitions)
    (df.write.mode("overwrite")
     .option("batchsize", batch_size)
     .option("createTableColumnTypes", EVENT_COLUMN_TYPES)
     .jdbc(url, table, properties=properties or {}))


def read_events_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                     partitions: int = 1, bounds: tuple[str, str] | None = None) -> DataFrame:
    """Scan ``table`` back with the stored event schema.

    With ``bounds`` (lowest and highest start_date as text) and several
    ``partitions``, the scan is split into ranges of start_date.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true").options(**(properties or {})))
    if bounds is not None and partitions > 1:
        reader = (reader.option("partitionColumn", "start_date").option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", partitions))
    return reader.load().select(*S.EVENT_COLUMNS).to(S.CALENDAR_EVENT)
