"""Reading the text tables: ``<folder>/<table>.parquet``, only the named columns; batches for Python functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
NOT_SET = "1"  # no useful bound, so nobody sets it


def bound_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Let batches for Python functions hold about ``size`` bytes, unless the session sets another bound.

    By default a batch holds up to 64 MB of texts, which exist several times at once in every task.
    """
    if spark.conf.get(BATCH_BYTES, NOT_SET) == NOT_SET:
        spark.conf.set(BATCH_BYTES, str(size))
