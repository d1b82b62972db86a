"""How the sources of a language differ in the words they use.

Texts are split at white space into chunks. Most chunks of a corpus are copies of few
different ones, so each task first counts its chunks, every different chunk of the corpus is
taken apart into terms once, and the terms are joined back to the counts. A term is a run
of ASCII letters and characters beyond ASCII, with A-Z in lower case.

A language keeps the terms that at least ``MIN_DOCUMENTS`` of its documents hold. Few of them need
a closer look: one chunk of a term may have so many documents, or all its chunks together too few. Only for
other terms the documents of their chunks, which are few, are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from timeledger.llm.tables import read_table
from timeledger.operators.distribute import broadcast_if_small, fresh_folder

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_DOCUMENTS = 30
TOP_TERMS = 50
SHARES = 1_000_000_000  # shares of a term are whole numbers out of so many
SMOOTHING = 5  # added to the count of every kept term
BYTES_AT_ONCE = 32 << 20  # of the documents that a task counts together
COUNTS_AT_ONCE = 200_000  # counts of terms that are compared in one task
CELLS_AT_ONCE = 2_000_000
LONG_CHUNK = 200  # bytes
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_TERMS = 500_000  # of about 50 bytes

CHUNKS = ("lang string, chunk string, documents long, counts array<struct<source: string, n: long>>, members array<long>")


def chunks_of(texts: pa.Array) -> pa.ListArray:
    """Each text split at the white space of ASCII. A text with a very long chunk is cut between all its terms instead."""
    chunks = pc.ascii_split_whitespace(texts)
    long = np.unique(pc.list_parent_indices(chunks).filter(pc.greater(pc.binary_length(chunks.flatten()), LONG_CHUNK)))
    if not len(long):
        return chunks
    has_long = np.zeros(len(texts), bool)
    has_long[long] = True
    return pc.ascii_split_whitespace(pc.if_else(pa.array(has_long), pc.replace_substring_regex(texts, BETWEEN_TERMS, " "), texts))


def runs(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and how often each occurs or the sum of its weights."""
    order = None if weights is None else np.argsort(values)
    values = np.sort(values) if order is None else values[order]
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return values[starts], np.diff(starts, append=len(values)) if order is None else np.add.reduceat(weights[order], starts)


def starts_of(rows: np.ndarray, size: int) -> pa.Array:
    """Where the values of each of ``size`` rows begin, for values sorted by row."""
    return pa.array(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=size))]).astype(np.int32))


def chunk_rows(lang: str, docs: pa.Table) -> pa.RecordBatch:
    """The chunks of some documents (number, text, source) of one language.

    ``counts`` says how often each source has a chunk, ``members`` names the documents if these are few.
    The row of the empty chunk names all sources, also those whose documents have no words.
    """
    chunks = chunks_of(docs.column("text").combine_chunks())
    # An empty chunk at the end of every text, so that each source has one.
    coded = pa.concat_arrays([chunks.flatten(), pa.repeat(pa.scalar(""), len(docs))]).dictionary_encode()
    place = np.asarray(coded.indices, np.int64)
    document = np.concatenate([np.asarray(pc.list_parent_indices(chunks), np.int64), np.arange(len(docs))])
    named = docs.column("source").combine_chunks().dictionary_encode()
    source, numbers, size = np.asarray(named.indices, np.int64), np.asarray(docs.column("number")), len(coded.dictionary)
    pairs, times = runs(place * len(docs) + document)
    held, by = np.divmod(pairs, len(docs))
    documents = np.bincount(held, minlength=size)
    few = documents[held] < MIN_DOCUMENTS
    used, n = runs(held * len(named.dictionary) + source[by], times)
    used, of = np.divmod(used, len(named.dictionary))
    counts = pa.StructArray.from_arrays([named.dictionary.take(pa.array(of)), pa.array(n.astype(np.int64))], ["source", "n"])
    return pa.RecordBatch.from_arrays([
        pa.repeat(pa.scalar(lang), size), coded.dictionary, pa.array(documents.astype(np.int64)),
        pa.ListArray.from_arrays(starts_of(used, size), counts),
        pa.ListArray.from_arrays(starts_of(held[few], size), pa.array(numbers[by[few]]))], ["lang", "chunk", "documents", "counts", "members"])


def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = pa.Table.from_batches(waiting)
        for lang in docs.column("lang").unique():
            yield chunk_rows(lang.as_py(), docs.filter(pc.equal(docs.column("lang"), lang)))

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if waiting and sum(b.nbytes for b in waiting) + batch.nbytes > BYTES_AT_ONCE:
            yield from counted(waiting)
            waiting = []
        waiting.append(batch)
    if waiting:
        yield from counted(waiting)


def terms_of_chunks(chunks: DataFrame) -> DataFrame:
    """The terms of every different chunk, by the languages that have it.

    Columns: lang, chunk, term, times (how often the chunk holds it), documents (that hold the chunk).
    """
    by_lang = chunks.select("lang", "chunk", "documents").repartition("chunk").groupBy("chunk", "lang").agg(F.sum("documents").alias("documents"))
    different = by_lang.groupBy("chunk").agg(F.collect_list(F.struct("lang", "documents")).alias("langs"))
    found = F.regexp_extract_all(F.translate("chunk", UPPER, LOWER), F.lit(TERM), F.lit(0))
    terms = different.select("chunk", "langs", found.alias("found")).select("chunk", "langs", "found", F.explode(F.array_distinct("found")).alias("term"))
    times = F.size(F.filter("found", lambda t: t == F.col("term"))).alias("times")
    return terms.select("chunk", "term", times, F.inline("langs"))


def possible_terms(terms: DataFrame) -> DataFrame:
    """Terms whose chunks have enough documents together. ``certain``: one chunk alone has. Columns: lang, term, certain."""
    bounds = terms.groupBy("lang", "term").agg(F.max("documents").alias("least"), F.sum("documents").alias("most"))
    return bounds.where(F.col("most") >= MIN_DOCUMENTS).select("lang", "term", (F.col("least") >= MIN_DOCUMENTS).alias("certain"))


def share(count: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term among all kept ones; counts may be too large to multiply as long numbers."""
    whole = F.lit(SHARES).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return 1 + F.call_function("div", whole, (total + SMOOTHING * kept).cast("decimal(20,0)"))


DISTANCES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def distances(table: pa.Table) -> pa.Table:
    """Summed differences between the shares of all sources, over some terms of one language.

    Rows without a term give every source and the share of a term that it does not use.
    """
    has_term = np.asarray(table.column("term").is_valid())
    sources, unused = table.column("source").filter(pa.array(~has_term)), np.asarray(table.column("share").filter(pa.array(~has_term)))
    names = sources.to_pylist()
    place = {name: k for k, name in enumerate(names)}
    used = table.filter(pa.array(has_term))
    rows = np.array([place[name] for name in used.column("source").to_pylist()], np.int64)
    columns = np.asarray(used.column("term").combine_chunks().dictionary_encode().indices, np.int64)
    shares, terms = np.asarray(used.column("share"), np.int64), int(columns.max(initial=-1)) + 1
    total, width = np.zeros((len(names), len(names)), np.int64), max(1, CELLS_AT_ONCE // max(1, len(names)))
    for start in range(0, terms, width):
        inside = (columns >= start) & (columns < start + width)
        cells = np.repeat(unused.astype(np.int64)[:, None], min(width, terms - start), axis=1)
        cells[rows[inside], columns[inside] - start] = shares[inside]
        for k in range(len(names)):
            total[k] += np.abs(cells - cells[k]).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    named = np.array(names, object)
    lang = table.column("lang")[0].as_py()
    return pa.table([pa.array([lang] * len(one), pa.string()), pa.array(named[one], pa.string()), pa.array(named[other], pa.string()),
                     pa.array(total[one, other])], schema=DISTANCES)


def compare_sources(docs: DataFrame) -> DataFrame:
    """How far every source of a language is from the others, and the terms it uses more than its language does.

    ``docs`` has the columns text, lang and source; nulls count as empty, every row is a document, and
    other columns play no part. An empty table has no rows, a language's only source no pairs. Results, with
    shares out of ``SHARES``:

    - part ``pair``: ``item`` is another source, ``value`` the summed difference over all kept terms;
    - part ``term``: ``item`` is a term with a larger share than in the language, ``value`` the
      difference; the ``TOP_TERMS`` largest.

    Columns: lang, source, part, item, value, rank (from 1 per lang, source and part; ties by item).
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "terms")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    read = docs.select(F.monotonically_increasing_id().alias("number"),
                       *(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    chunks = written(read.mapInArrow(count_chunks, CHUNKS), "chunks")
    terms = written(terms_of_chunks(chunks), "terms")
    possible = written(possible_terms(terms), "possible")
    unsure = written(terms.join(broadcast_if_small(possible.where("not certain"), BROADCAST_TERMS), ["lang", "term"])
                     .select("lang", "chunk", "term"), "unsure")
    members = (chunks.select("lang", "chunk", "members").join(broadcast_if_small(unsure, BROADCAST_TERMS), ["lang", "chunk"])
               .select("lang", "term", F.explode("members").alias("number")).distinct().groupBy("lang", "term").count())
    kept = written(possible.where("certain").select("lang", "term")
                   .union(members.where(F.col("count") >= MIN_DOCUMENTS).select("lang", "term")), "kept")
    wanted = terms.join(broadcast_if_small(kept, BROADCAST_TERMS), ["lang", "term"]).select("lang", "chunk", "term", "times")
    counts = written(chunks.select("lang", "chunk", "counts").join(wanted, ["lang", "chunk"]).select("lang", "term", "times", F.inline("counts"))
                     .groupBy("lang", "source", "term").agg(F.sum(F.col("n") * F.col("times")).alias("count")), "counts")
    of_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = of_lang.groupBy("lang").agg(F.sum("lang_count").alias("lang_total"), F.count("*").alias("kept"))
    sums = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = written(chunks.where("chunk = ''").select("lang", F.inline("counts")).select("lang", "source").distinct()
                     .join(sums, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0), "groups")

    group, shares = ["lang", "source"], counts.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("total"), F.col("kept")))
    more = (shares.join(of_lang, ["lang", "term"])
            .withColumn("value", F.col("share") - share(F.col("lang_count"), F.col("lang_total"), F.col("kept")))
            .where("value > 0").select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    parts = max(1, -(-counts.count() // COUNTS_AT_ONCE))
    unused = (groups.where("kept > 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
              .select(*group, "part", F.lit(None).cast("string").alias("term"), share(F.lit(0), F.col("total"), F.col("kept")).alias("share")))
    dealt = shares.select(*group, F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("part"), "term", "share").union(unused)
    apart = dealt.groupBy("lang", "part").applyInArrow(distances, "lang string, source string, item string, value long")
    alike = groups.where("kept = 0").select(*group)  # no terms to tell these apart by
    alike = alike.join(alike.select("lang", F.col("source").alias("item")), "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = (apart.union(alike.select(*group, "item", "value")).groupBy(*group, "item").agg(F.sum("value").alias("value"))
             .select(*group, F.lit("pair").alias("part"), "item", "value"))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "item")))
    return ranked(pairs).union(ranked(more).where(F.col("rank") <= TOP_TERMS))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """``compare_sources`` over all documents."""
    return compare_sources(read_table(spark, folder, "documents", "text", "lang", "source"))
