"""Distribution helpers: size-checked broadcasts and distributed numbering."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Upper bounds for dimension tables that are broadcast after a row-count check.
CATEGORY_BROADCAST_ROWS = 200_000
ZONE_BROADCAST_ROWS = 50_000
FREQUENT_KEYS = 10_000
FILTER_BITS = 2 ** 27  # of a key filter: 16 MB, whatever the number of keys
BITMAP_BITS = 32_768  # of one bitmap that bitmap_construct_agg makes


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the table has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unhinted, so the join falls back to a shuffle (or to the adaptive
    planner's own size-checked broadcast at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """A filter for ``split_listed``: bitmaps with a bit set for the hash of every key. Columns: bitmap_no, bits."""
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    return (keys.select(F.floor(place / BITMAP_BITS).alias("bitmap_no"), (place % BITMAP_BITS).alias("position"))
            .groupBy("bitmap_no").agg(F.bitmap_construct_agg("position").alias("bits")))


def split_listed(rows: DataFrame, listed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be among those of ``listed``, a ``key_filter``, and rows whose key surely is not.

    No row is shuffled, so a join on the key needs to shuffle the first part only. It has all rows with a listed
    key or none, and about one in 40 of the others at 3 million keys.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    position = (place % BITMAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    maybe = F.col(key).isNull() | F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False))
    marked = rows.join(F.broadcast(listed), F.floor(place / BITMAP_BITS) == F.col("bitmap_no"), "left")
    return marked.where(maybe).select(*rows.columns), marked.where(~maybe).select(*rows.columns)


def join_skewed(rows: DataFrame, lookup: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Inner join of rows with a lookup table of one row per key, where a few keys may hold most of the rows.

    A lookup table of over ``max_rows`` rows has to be shuffled, and all rows of a key then meet in one task.
    So the most frequent keys are looked up by broadcast, where their rows are, and only the others are
    shuffled: no task gets more than one ``FREQUENT_KEYS``-th of all rows for one key.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return rows.join(F.broadcast(lookup), key)
    frequent = F.broadcast(rows.groupBy(key).count().orderBy(F.desc("count"), key).limit(FREQUENT_KEYS).select(key))
    in_place = rows.join(F.broadcast(lookup.join(frequent, key, "left_semi")), key)
    shuffled = rows.join(frequent, key, "left_anti").join(lookup, key)
    return in_place.unionByName(shuffled)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Also makes it the checkpoint folder of the context if none is set yet.
    Only a local-mode session without the setting gets a new temporary
    folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="timeledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/timeledger/{kind}-{uuid.uuid4().hex}"


def with_row_numbers(df: DataFrame, order: list[Column], name: str, start: int = 0) -> DataFrame:
    """Add ``name`` = start + 1-based position of each row in ``order``.

    A global ``row_number()`` window would move every row into one task.
    Instead the rows are range-partitioned and sorted, checkpointed to the
    shared folder (which fixes each partition's contents and order, and cuts
    the lineage so a lost executor cannot renumber them), and each row gets
    the count of rows in earlier partitions plus its place in its own
    partition. Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    shared_root(spark)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    part = F.spark_partition_id()
    sizes = dict(fixed.groupBy(part.alias("p")).count().collect())
    n_parts = (max(sizes) + 1) if sizes else 1
    offsets, running = [], start
    for p in range(n_parts):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), part + 1)
    # monotonically_increasing_id is (partition << 33) + place in partition.
    place = F.monotonically_increasing_id() - part.cast("long") * F.lit(1 << 33)
    return fixed.withColumn(name, offset + place + 1)
