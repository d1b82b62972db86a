"""Exact top-k search by inner product over vectors grouped by length.

A product is at most the product of the two lengths. So the vectors are range-partitioned
by length into *buckets* of bounded size, and every query first meets the bucket of the
longest vectors. Its k-th best product there is a lower bound of its final k-th. In each other
bucket this bound becomes a local cosine threshold: how well a vector of that length
would have to point the query's way.

- Above 1, the whole bucket is left out.
- If it is high, *coordinate pruning* applies: the products over the coordinates that carry most of
  the queries' length, plus the most that the others can add, already rule out most vectors.
- Otherwise *length pruning* applies: only vectors long enough to reach the bound are multiplied.

What remains is verified by the full product. Queries and vectors travel in blocks; no
task holds more than one bucket and one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from timeledger.llm.tables import read_table
from timeledger.operators.distribute import shared_root

BUCKET_ROWS, QUERY_ROWS = 4096, 512
HIGH_COSINE = 0.5  # from this local threshold on, coordinates are pruned
FOCUS = 0.25  # the share of coordinates looked at first

BLOCK = pa.schema([("block", pa.int64()), ("longest", pa.float64()), ("width", pa.int32()), ("ids", pa.binary()), ("rows", pa.binary())])
BLOCK_DDL = "block long, longest double, width int, ids binary, rows binary"


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Whole-number components floor(scale * x), so that products are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def pack(ids: np.ndarray, rows: list[np.ndarray], number: int) -> tuple:
    """One block: its vectors by falling length, shorter ones filled with zeros."""
    table = np.zeros((len(rows), max(map(len, rows))))
    for k, row in enumerate(rows):
        table[k, :len(row)] = row
    lengths = np.sqrt((table ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return number, float(lengths.max()), table.shape[1], ids[order].tobytes(), table[order].tobytes()


def in_blocks(vectors: DataFrame, rows_per_block: int) -> DataFrame:
    """(vec_id, vector) packed into blocks of neighbours in length; equal lengths are spread by id."""
    parts = max(1, -(-vectors.count() // rows_per_block))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    ranged = vectors.withColumn("length", length).repartitionByRange(parts, F.desc("length"), "vec_id").drop("length")

    def per_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, rows, blocks = TaskContext.get().partitionId() << 32, [], [], []
        for batch in batches:
            ids += batch["vec_id"].to_pylist()
            rows += [np.array(v.values, float) for v in batch["vector"]]
            while len(rows) >= 2 * rows_per_block:
                blocks.append(pack(np.array(ids[:rows_per_block]), rows[:rows_per_block], number + len(blocks)))
                ids, rows = ids[rows_per_block:], rows[rows_per_block:]
        if rows:
            blocks.append(pack(np.array(ids), rows, number + len(blocks)))
        for block in blocks:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(block, BLOCK)], schema=BLOCK)

    return ranged.mapInArrow(per_part, BLOCK_DDL).checkpoint()


def unpack(width: int, ids: bytes, rows: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(rows, float).reshape(-1, width)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    first = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff([*first, len(order)]))
    return order[place < k]


def search_bucket(queries: np.ndarray, own: np.ndarray, bounds: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, vector id, product) of what this bucket may add to each query's k best."""
    queries, rows = same_width(queries, rows)
    q_length, length = np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1)
    cosine = np.divide(bounds, q_length * length[0], out=np.full(len(bounds), -np.inf), where=q_length * length[0] > 0)
    found = []
    high = np.flatnonzero((cosine >= HIGH_COSINE) & (cosine <= 1 + 1e-9))
    if len(high):
        focus = np.argsort(-(queries[high] ** 2).sum(axis=0))
        head, tail = np.split(focus, [max(1, int(FOCUS * len(focus)))])
        most = queries[np.ix_(high, head)] @ rows[:, head].T
        most += np.outer(np.linalg.norm(queries[np.ix_(high, tail)], axis=1), np.linalg.norm(rows[:, tail], axis=1))
        for at in range(0, len(high), 64):
            a, b = np.nonzero(most[at:at + 64] >= bounds[high[at:at + 64], None] - 1e-6)
            a = high[at + a]
            for part in range(0, len(a), 1 << 17):
                x, y = a[part:part + (1 << 17)], b[part:part + (1 << 17)]
                found.append((x, y, np.einsum("ij,ij->i", queries[x], rows[y])))
    low = np.flatnonzero(cosine < HIGH_COSINE)
    if len(low):
        needed = np.divide(bounds[low], q_length[low], out=np.full(len(low), -np.inf), where=q_length[low] > 0).min()
        long_enough = int(np.searchsorted(-length, -needed + 1e-6, side="right"))
        products = queries[low] @ rows[:long_enough].T
        least = bounds[low]
        if long_enough > k + 1:  # one of them may be the query itself
            least = np.maximum(least, np.partition(products, long_enough - k - 1, axis=1)[:, long_enough - k - 1])
        a, b = np.nonzero(products >= least[:, None])
        found.append((low[a], b, products[a, b]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    query, place, score = map(np.concatenate, zip(*found))
    vector = ids[place]
    use = (vector != own[query]) & (score >= bounds[query])
    query, vector, score = query[use], vector[use], score[use]
    chosen = best(query, vector, score, k)
    return query[chosen], vector[chosen], score[chosen]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, ties to the smaller vec_id.

    Both tables have vec_id and embedding; a query never finds its own vec_id. Components are scaled to whole
    numbers, floor(scale * x); products are exact below 2^53. Vectors that are null or hold null or non-finite
    components take no part. Vectors of different length count as filled with zeros. A query with fewer than k
    other vectors gets all of them.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    ready = lambda df: df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", scaled(F.col("embedding"), scale).alias("vector"))
    buckets, blocks = in_blocks(ready(vectors), BUCKET_ROWS), in_blocks(ready(queries), QUERY_ROWS)
    # Two numbers per bucket, and the bucket of the longest vectors itself: at most 2 * BUCKET_ROWS of them.
    lengths = sorted((tuple(r) for r in buckets.select("longest", "block").collect()), reverse=True)
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    first = spark.sparkContext.broadcast(tuple(buckets.where(F.col("block") == lengths[0][1]).select("width", "ids", "rows").first()))
    order = spark.sparkContext.broadcast(lengths)

    def with_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = unpack(*first.value)
        for batch in batches:
            for block in batch.to_pylist():
                own, queries = unpack(block["width"], block["ids"], block["rows"])
                none = np.full(len(own), -np.inf)
                query, _, score = search_bucket(queries, own, none, ids, rows, k)
                full = np.bincount(query, minlength=len(own)) >= k
                bounds = np.full(len(own), np.inf)
                np.minimum.at(bounds, query, score)
                bounds = np.where(full, bounds, -np.inf)
                length = np.linalg.norm(queries, axis=1)
                needed = np.divide(bounds, length, out=none, where=length > 0).min()
                reached = [b for longest, b in order.value if longest >= needed - 1e-6]
                yield pa.RecordBatch.from_pydict({
                    "q_width": pa.array([block["width"]], pa.int32()), "q_ids": [block["ids"]], "q_rows": [block["rows"]],
                    "bounds": [bounds.tobytes()], "reached": pa.array([reached], pa.list_(pa.int64()))})

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                own, queries = unpack(pair["q_width"], pair["q_ids"], pair["q_rows"])
                query, vector, score = search_bucket(queries, own, np.frombuffer(pair["bounds"]),
                                                     *unpack(pair["width"], pair["ids"], pair["rows"]), k)
                yield pa.RecordBatch.from_pydict({"query_id": own[query], "vec_id": vector, "score": score.astype(np.int64)})

    bounded = blocks.mapInArrow(with_bounds, "q_width int, q_ids binary, q_rows binary, bounds binary, reached array<long>")
    pairs = bounded.select("q_width", "q_ids", "q_rows", "bounds", F.explode("reached").alias("block")).join(buckets, "block")
    found = pairs.drop("block", "longest").mapInArrow(verified, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest product for every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return top_products(vectors.where("vec_id % 20 = 0"), vectors)
