"""From raw documents to token ids: the corpus preparation pipeline.

Each stage takes the documents its predecessor kept and returns documents with the same
columns, the last one token ids. ``run`` writes what each stage returns as Parquet to
the shared folder and goes on from there, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from timeledger.llm.bpe import decode_ids, encode_text, load_vocabulary
from timeledger.llm.mixing import mix_sources
from timeledger.llm.near_duplicates import near_duplicates
from timeledger.llm.quality_model import THRESHOLD, quality_score, train_on_folder
from timeledger.llm.secret_scan import redact_secrets
from timeledger.llm.tables import bound_batches, read_table
from timeledger.operators.distribute import broadcast_if_small, fresh_folder, with_row_numbers

BROADCAST_IDS = 1_000_000  # of 8 bytes


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; those without words are among them if the labels say so."""
    bound_batches(spark)
    model = train_on_folder(spark, sf_dir, docs)
    return docs.where(quality_score(F.col("text"), model) >= THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Documents without words are in no group and stay, as do rows without an id. Of rows equal in id
    and text one stays; different texts with the same id are documents of their own.
    """
    bound_batches(spark)
    columns, key = docs.columns, "doc_id"
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        key = "number_by_id"
        numbered = with_row_numbers(docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]), [F.col("doc_id"), F.col("text")], key)
        docs = numbered.unionByName(docs.where("doc_id is null"), allowMissingColumns=True).checkpoint()
    found = near_duplicates(docs.select(F.col(key).cast("long").alias("doc_id"), "text"))
    surplus = found.where("doc_id != component_id").select(F.col("doc_id").alias(key)).checkpoint()
    return docs.join(broadcast_if_small(surplus, BROADCAST_IDS), key, "left_anti").select(*columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays. ``n_chars`` follows the new text."""
    bound_batches(spark)
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text they decode to."""
    bound_batches(spark)
    vocabulary = load_vocabulary()
    encoded = docs.select("doc_id", "source", encode_text(F.col("text"), vocabulary).alias("ids"))
    return encoded.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(decode_ids(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scan", remove_secrets),
    ("source mixing", mix_to_weights),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
