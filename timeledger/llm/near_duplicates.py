"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

1. Every text becomes its set of distinct word shingles. Documents with equal sets
   are one *text* from here on, named by their smallest id.
2. MinHash samples of the set give band keys. Texts that share a band are possible
   partners; each band's texts are tied to its smallest, never to each other. The ties'
   connected components are *clusters*: no link can leave one.
3. Inside a cluster, odd sketches sort out the pairs: the same MinHash samples folded
   into a parity bitmap, in which the number of differing bits of two texts tells their
   similarity, most precisely where it is high. The remaining pairs are confirmed on the full sets.

A text is compared only with texts that no link has reached yet, so a cluster of n close
copies takes about n comparisons, not n squared. A cluster too large for one task is
split into blocks that share some of its texts; what these leave apart meets every block
in a second step. Rows move at most as texts and hashes, never as pairs of a group.

With 32 bands of 5 samples, two texts of similarity 0.8 share no band in 3 of a million
cases, those of 0.9 practically never.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from timeledger.llm.components import connected_components
from timeledger.llm.tables import read_table
from timeledger.llm.words import mix, shingle_set
from timeledger.operators.distribute import broadcast_if_small, shared_root

BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
LEAST_PERCENT = 80  # the similarity from which on texts practically always share a band
SKETCH_BITS = 512
SKETCH_MARGIN = 0.25  # a pair is confirmed unless its sketches put it this far below the threshold
BLOCK_SHINGLES = 2_000_000  # per task, about 10 MB of text
SHARED_TEXTS = 64  # of a split cluster, in each of its blocks
BROADCAST_ROWS = 100_000  # of about 100 bytes

SEEDS = np.random.default_rng(29).integers(0, 1 << 32, (2, SAMPLES), np.uint32)
SEEDS[1] |= np.uint32(1)
FILLER = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)

SIGNATURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])
SIGNATURES_DDL = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the SAMPLES hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):  # so that the table of values stays in the cache
        values = (low[None, at:at + 2048] ^ SEEDS[0][:, None]) * SEEDS[1][:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def odd_sketch(least: np.ndarray) -> bytes:
    """The samples folded into a bitmap: a bit is set if an odd number of samples fall on it."""
    places = mix(FILLER + least) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def most_differing_bits(similarity: float) -> float:
    """Expected number of differing sketch bits of two texts of this similarity."""
    return SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, set fingerprint, band keys and odd sketch of each (doc_id, text)."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = shingle_set(text.as_py(), shingle_words)
                if len(found):
                    least = min_hashes(found)
                    spread = mix(found + np.uint64(0x51))
                    rows.append((doc_id, len(found), int(found.sum().view(np.int64)), int(spread.sum().view(np.int64)),
                                 band_keys(least), odd_sketch(least)))
                else:
                    rows.append((doc_id, 0, None, None, None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SIGNATURES)] if rows else
                                             [pa.array([], f.type) for f in SIGNATURES], schema=SIGNATURES)

    return docs.select("doc_id", "text").mapInArrow(per_batch, SIGNATURES_DDL)


def link_texts(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> np.ndarray:
    """For each text the first text (by position) it is linked to, directly or over others.

    Takes one text after the other of a growing component and compares it with the
    texts not yet in any; a text leaves the comparison as soon as a link reaches it.
    """
    sizes = np.array([len(s) for s in sets])
    bits = most_differing_bits(percent / 100 - SKETCH_MARGIN)
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    parts = np.split(numbers, np.cumsum(sizes)[:-1])
    present = np.zeros(numbers.max() + 1, bool)
    first, apart = np.arange(len(sets)), np.arange(len(sets))
    while len(apart):
        root, apart = apart[0], apart[1:]
        queue = [root]
        while queue and len(apart):
            own = queue.pop()
            small, large = np.minimum(sizes[apart], sizes[own]), np.maximum(sizes[apart], sizes[own])
            near = (100 * small >= percent * large) & (np.bitwise_count(sketches[apart] ^ sketches[own]).sum(axis=1) <= bits)
            if not near.any():
                continue
            present[parts[own]] = True
            linked = np.zeros(len(apart), bool)
            for k in np.flatnonzero(near):
                both = np.count_nonzero(present[parts[apart[k]]])
                linked[k] = 100 * both >= percent * (sizes[own] + sizes[apart[k]] - both)
            present[parts[own]] = False
            first[apart[linked]] = root
            queue += apart[linked].tolist()
            apart = apart[~linked]
    return first


def confirmed_links(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) found among the members of each task and cluster, as few as connect them.

    ``members``: doc_id, cluster, task, sketch; ``texts``: doc_id, text.
    """
    def per_task(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        ids, cluster = table["doc_id"].to_numpy(), table["cluster"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        links = []
        for rows in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(cluster)) + 1):
            rows = rows[np.concatenate([[True], np.diff(ids[rows]) > 0])]
            if len(rows) > 1:
                sets = [shingle_set(table["text"][int(r)].as_py(), shingle_words) for r in rows]
                first = link_texts(sets, sketches[rows], percent)
                links += [(ids[rows[k]], ids[rows[f]]) for k, f in enumerate(first) if k != f]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (texts.join(broadcast_if_small(members, BROADCAST_ROWS), "doc_id")
            .groupBy("task").applyInArrow(per_task, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document.

    ``docs`` has a unique long doc_id and a text; other columns are not read. Two
    documents are linked if 100 * shared shingles >= percent * all shingles of both.
    component_id is the smallest doc_id reachable over links, the own one included.
    Texts with fewer words than a shingle have one shingle, the whole text. Null and empty texts
    have none and are linked with nothing. Upper-case A-Z count as lower case. ``percent`` is at
    least LEAST_PERCENT, as the bands would miss links of less similar texts.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent is {percent}, but must be at least {LEAST_PERCENT}")
    shared_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = signatures(docs, shingle_words).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    texts = (signed.where("n_shingles > 0").groupBy(*same)
             .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                  F.first("bands").alias("bands"), F.first("sketch").alias("sketch")).checkpoint())

    banded = texts.select("doc_id", F.explode("bands").alias("band"))
    meeting = (banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
               .where("first < last").select("band", "first"))
    ties = banded.join(meeting, "band").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(ties)
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF("doc_id", "cluster")
    members = clusters.join(texts.select("doc_id", "n_shingles", "sketch"), "doc_id").checkpoint()

    load = members.groupBy("cluster").agg(F.sum("n_shingles").alias("load"))
    tasks = math.ceil((load.agg(F.sum("load")).first()[0] or 0) / block_shingles) or 1
    small = members.join(load.where(F.col("load") <= block_shingles), "cluster")
    small = small.withColumn("task", F.pmod(F.xxhash64("cluster"), F.lit(tasks)).cast("string"))
    links = confirmed_links(small.select("doc_id", "cluster", "task", "sketch"), docs, shingle_words, percent)
    large = load.where(F.col("load") > block_shingles)
    if not large.isEmpty():
        links = links.union(_links_of_large(members, large, docs, shingle_words, percent, block_shingles))
    linked = connected_components(links)

    copies = (texts.where("copies > 1 or n_shingles > 0").select(*same, F.col("doc_id").alias("first"))
              .join(linked.toDF("first", "root"), "first", "left")
              .select(*same, F.coalesce("root", "first").alias("component")))
    return (signed.select("doc_id", *same).join(copies, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _links_of_large(members: DataFrame, large: DataFrame, docs: DataFrame, shingle_words: int, percent: int,
                    block_shingles: int) -> DataFrame:
    """Links inside clusters that are too large for one task."""
    rows = members.join(large, "cluster").withColumn("blocks", F.ceil(F.col("load") / block_shingles).cast("int"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).checkpoint()
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    columns = ["doc_id", "cluster", "sketch", "block"]

    order = Window.partitionBy("cluster").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    shared = (rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SHARED_TEXTS)
              .select("doc_id", "cluster", "sketch", every_block))
    first = rows.select(*columns).union(shared).distinct()
    task = F.concat_ws("/", "cluster", "block").alias("task")
    links = confirmed_links(first.select("doc_id", "cluster", task, "sketch"), docs, shingle_words, percent).checkpoint()

    found = connected_components(links).toDF("doc_id", "root")
    named = rows.join(found, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    sizes = named.groupBy("cluster", "root").count()
    main = sizes.groupBy("cluster").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    # Any link still missing has an end outside the largest component: these texts meet every block.
    rest = named.join(main, "cluster").where("root != main").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("blocks")).cast("int"))
    parts = rest.select("cluster", "part").distinct()
    visitors = rest.select("doc_id", "cluster", "sketch", every_block, "part")
    hosts = rows.select(*columns).join(parts, "cluster").select(*columns, "part")
    task = F.concat_ws("/", "cluster", "block", "part").alias("task")
    second = hosts.union(visitors).distinct().select("doc_id", "cluster", task, "sketch")
    return links.union(confirmed_links(second, docs, shingle_words, percent))


def document_duplicates(spark: SparkSession, folder: str, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """Component of near-duplicates of every document, and whether it is the one to keep of its component."""
    found = near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"), shingle_words, percent)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
