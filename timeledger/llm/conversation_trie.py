"""The tree of shared beginnings of conversations, and what sharing them saves.

Conversations that begin with the same turns share the nodes of these turns; a model that
keeps its state at such a node reads their text once. Different conversations are sorted
by the digests of their turns, which puts shared beginnings side by side, and dealt out in that order.
Each task writes the tree of a stretch of them as balanced parentheses, one pair per node in
preorder: where a pair closes, found over blocks of minimal excess, delimits its subtree; counting the
pairs without inner ones gives its leaves, and running totals its conversations and savings.

Only nodes on the way to a stretch's first and last conversation can lie in several stretches. Each
stretch counts what it adds to them, and these counts are summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from timeledger.operators.distribute import broadcast_if_small, fresh_folder, shared_root

MARK = 16  # bytes of a turn's digest
NODES_AT_ONCE = 200_000
ID_BITS = 12  # ids that differ in these bits alone are joined together
BROADCAST_NODES = 200_000  # of about 50 bytes
NONE = np.iinfo(np.int64).max


class Minima:
    """Minima of an array over blocks of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.size = 1 << max(1, int(len(values)).bit_length())
        self.least = np.full(2 * self.size, NONE, np.int64)
        self.least[self.size:self.size + len(values)] = values
        level = self.size // 2
        while level:
            self.least[level:2 * level] = self.least[2 * level:4 * level].reshape(-1, 2).min(axis=1)
            level //= 2

    def first_at_most(self, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The first place from ``start`` on whose value is at most ``limit``; there has to be one."""
        block = self.size + start
        block //= block & -block  # the largest block that begins there
        while (above := self.least[block] > limit).any():
            after = block[above] + 1
            block[above] = after // (after & -after)
        while (inner := block < self.size).any():
            left = 2 * block[inner]
            block[inner] = left + (self.least[left] > limit[inner])
        return block - self.size

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value from ``start`` to before ``end``."""
        left, right, least = self.size + start, self.size + end, np.full(len(start), NONE, np.int64)
        while (open_ := left < right).any():
            odd = open_ & (left & 1 == 1)
            least[odd] = np.minimum(least[odd], self.least[left[odd]])
            left = left + odd
            odd = open_ & (right & 1 == 1)
            right = right - odd
            least[odd] = np.minimum(least[odd], self.least[right[odd]])
            left, right = left >> 1, right >> 1
        return least


class Sequence(NamedTuple):
    """Conversations with the same turns."""

    marks: bytes
    sizes: np.ndarray  # bytes of each turn's text
    n: int
    first_id: int
    ids_digest: str

    @property
    def depth(self) -> int:
        return len(self.marks) // MARK


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two conversations begin with together."""
    size = min(len(one), len(other))
    differ = np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size)
    return (int(differ.argmax()) if differ.any() else size) // MARK


def prefix_digests(marks: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``depth`` turns."""
    running, out = hashlib.sha256(), []
    for k in range(depth + 1):
        out.append(running.digest())
        running.update(marks[k * MARK:(k + 1) * MARK])
    return out


NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ids_digest string, node binary, parent_node binary")


def tree_nodes(stretch: list[Sequence], shared_before: int, shared_after: int) -> pa.RecordBatch:
    """The nodes of a sorted stretch of conversations.

    ``shared_before`` and ``shared_after`` say how many turns the first one shares with the conversation before
    the stretch, and the last one with that after it; -1 if there is none. Nodes that other stretches have
    too are named by their digest (``node``), and so are parents of that kind (``parent_node``).
    """
    depths = np.array([s.depth for s in stretch], np.int64)
    common = np.array([0, *(shared_turns(a.marks, b.marks) for a, b in zip(stretch, stretch[1:]))], np.int64)
    opened, closed = depths - common, np.concatenate([[0], depths[:-1]]) - common
    signs = np.repeat(np.tile([-1, 1], len(stretch)), np.stack([closed, opened], axis=1).ravel())
    parens = np.concatenate([[1], signs, np.full(depths[-1] + 1, -1)])
    excess = np.cumsum(parens)
    opens = np.flatnonzero(parens == 1)
    depth, size = excess[opens] - 1, len(opens)
    closes = Minima(excess).first_at_most(opens + 1, depth)
    subtree_end = np.cumsum(parens == 1)[closes]
    node = np.arange(size)
    # The parent is the last node before this one that is one level higher.
    levels = np.sort(depth * size + node)
    parent = np.where(depth > 0, levels[np.searchsorted(levels, (depth - 1) * size + node) - 1] % size, -1)
    last = np.cumsum(opened)  # where each conversation ends

    in_subtree = lambda values: (total := np.concatenate([[0], np.cumsum(values)]))[subtree_end] - total[node]
    ends, first_ids, text = np.zeros(size, np.int64), np.full(size, NONE, np.int64), np.zeros(size, np.int64)
    ends[last], first_ids[last] = [s.n for s in stretch], [s.first_id for s in stretch]
    text[1:] = np.concatenate([s.sizes[c:] for s, c in zip(stretch, common)])
    digests = np.full(size, None, object)
    digests[last] = [s.ids_digest for s in stretch]

    new = node > shared_before  # the first conversation's nodes come first; earlier stretches count those they have
    leaf = closes == opens + 1
    leaf[last[-1]] &= shared_after < depths[-1]
    n_convs = in_subtree(ends)
    conv_id = Minima(first_ids).between(node, subtree_end)
    columns = {"conv_id": conv_id, "depth": depth, "n_convs": n_convs, "n_leaves": in_subtree(leaf),
               "n_children": np.bincount(parent[new & (parent >= 0)], minlength=size), "saved_tokens": in_subtree((n_convs - new) * text)}

    names = np.full(size, None, object)
    names[:max(0, shared_before) + 1] = prefix_digests(stretch[0].marks, max(0, shared_before))
    way = [int(last[-1])]
    while way[-1]:
        way.append(int(parent[way[-1]]))
    way = way[::-1][:max(0, shared_after) + 1]
    names[way] = prefix_digests(stretch[-1].marks, len(way) - 1)
    parent_names = np.where(parent >= 0, names[parent], None)
    known = (parent >= 0) & np.array([name is None for name in parent_names])
    columns |= {"parent_conv_id": pa.array(conv_id[parent], pa.int64(), mask=~known), "ids_digest": pa.array(digests, pa.string()),
                "node": pa.array(names, pa.binary()), "parent_node": pa.array(parent_names, pa.binary())}
    order = [field.split()[0] for field in NODES.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c := columns[name], pa.Array) else pa.array(c.astype(np.int64)) for name in order], order)


def read_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Sequence]]:
    for batch in batches:
        part, marks, sizes, n, first_id, digest = (batch.column(c) for c in ("part", "marks", "sizes", "n", "first_id", "ids_digest"))
        for k in range(batch.num_rows):
            yield part[k].as_py(), Sequence(marks[k].as_py(), np.asarray(sizes[k].values, np.int64), n[k].as_py(), first_id[k].as_py(), digest[k].as_py())


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each group of conversations; the rows come by group, then in order of the ids."""
    current, running = None, None
    for batch in batches:
        groups, digests = [], []
        for group, ids in zip(batch.column("ending").to_pylist(), batch.column("ids").to_pylist()):
            if group == current:
                running.update(b"," + ids.encode())
                continue
            if current is not None:
                groups.append(current)
                digests.append(running.hexdigest())
            current, running = group, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pydict({"ending": pa.array(groups, pa.binary()), "ids_digest": pa.array(digests, pa.string())})
    if current is not None:
        yield pa.RecordBatch.from_pydict({"ending": pa.array([current], pa.binary()), "ids_digest": [running.hexdigest()]})


def different_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per sequence of turns. Columns: marks, sizes, n, first_id, ids_digest."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    # The role's length keeps role and text apart.
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), F.concat(role, text)), 256), 1, 2 * MARK)
    listed = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("mark"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        nothing = F.lit(None).cast(listed.schema["turn"].dataType)
        listed = listed.union(conversations.where("conv_id is not null").select("conv_id", nothing))
    ordered = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    sequences = ordered.select("conv_id", F.unhex(F.array_join("turns.mark", "")).alias("marks"), F.col("turns.size").alias("sizes"))
    sequences = sequences.withColumn("ending", F.unhex(F.sha2("marks", 256)))
    folder = fresh_folder(turns.sparkSession, "conversations")
    sequences.write.parquet(folder)
    sequences = turns.sparkSession.read.parquet(folder)
    ids = (sequences.groupBy("ending", F.shiftright("conv_id", ID_BITS).alias("block"))
           .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    digests = ids.repartition("ending").sortWithinPartitions("ending", "block").select("ending", "ids").mapInArrow(hash_ids, "ending binary, ids_digest string")
    return (sequences.groupBy("ending").agg(F.first("marks").alias("marks"), F.first("sizes").alias("sizes"), F.count("*").alias("n"),
                                            F.min("conv_id").alias("first_id")).join(digests, "ending").drop("ending"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of shared beginnings: a different sequence of first turns (role and text).

    ``turns`` has the columns conv_id, turn, role and text. Turns are ordered by ``turn``, null first, equal ones by
    content; null roles and texts count as empty; turns without a conversation id take no part; other columns do
    no harm. ``conversations`` may name all conversations in column conv_id, so that those without turns count too:
    they end at the root. Without any conversation there are no rows. The digests of a conversation's turns have to
    fit a task, its texts need not.

    Columns: conv_id (smallest one that begins so), depth (number of turns), parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (nodes without children in the subtree, itself included), saved_tokens (bytes of
    text that need no second reading: over the subtree, all conversations of a node but one), ends_sha256 (digest
    of the ids, ascending and comma-joined, of conversations that end here).
    """
    shared_root(turns.sparkSession)
    # Fixed in place and order, so that the neighbours found next stay neighbours.
    dealt = different_conversations(turns, conversations).repartitionByRange("marks").sortWithinPartitions("marks").checkpoint()
    dealt = dealt.withColumn("part", F.spark_partition_id())
    # Two conversations per task, to see what it shares with its neighbours.
    edges = [r for r in dealt.groupBy("part").agg(F.min("marks").alias("first"), F.max("marks").alias("last")).orderBy("part").collect()]
    between = [-1, *(shared_turns(bytes(a["last"]), bytes(b["first"])) for a, b in zip(edges, edges[1:])), -1]
    shared = {edge["part"]: between[k:k + 2] for k, edge in enumerate(edges)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, nodes, before, part = [], 0, -1, None
        for at, sequence in read_sequences(batches):
            if part is None:
                part, before = at, shared[at][0]
            if nodes > NODES_AT_ONCE:
                after = shared_turns(stretch[-1].marks, sequence.marks)
                yield tree_nodes(stretch, before, after)
                stretch, nodes, before = [], 0, after
            stretch.append(sequence)
            nodes += sequence.depth + 1
        if stretch:
            yield tree_nodes(stretch, before, shared[part][1])

    folder = fresh_folder(turns.sparkSession, "nodes")
    dealt.mapInArrow(build, NODES).write.parquet(folder)
    nodes = turns.sparkSession.read.parquet(folder)
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = (nodes.where("node is not null").groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in counts), F.max("ids_digest").alias("ids_digest"),
        F.max("parent_node").alias("parent_node"), F.max("parent_conv_id").alias("parent_conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", *counts, "ids_digest", "parent_node"]
    every = nodes.where("node is null").select(*columns).union(merged.select(*columns))
    parents = broadcast_if_small(merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("found")), BROADCAST_NODES)
    named = every.where("parent_node is not null").join(parents, "parent_node").withColumn("parent_conv_id", F.col("found"))
    complete = every.where("parent_node is null").select(*columns).union(named.select(*columns))
    return complete.select("conv_id", "depth", "parent_conv_id", *counts,
                           F.coalesce("ids_digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
