"""Quality rules as a short-circuit cascade.

Each rule rejects documents. Rules differ in what they cost (a comparison of two
counts, or a pattern over the whole text) and in how many documents they reject. A
document rejected by one rule needs no other. So the rules are first tried on a sample:
the time of each and its share of rejections are measured, and the rules run in the
order of rejections per cost. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from timeledger.llm.expressions import WORD, free_name, let, words_of
from timeledger.llm.tables import read_table

WINDOW = 5
SAMPLE_DOCS = 2_000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """A document is rejected where ``rejects`` is true; it may use the text and the measures."""

    name: str
    rejects: Column


def repeated_words(words: Column) -> Column:
    """How many words stand in a run of WINDOW words that occurs twice or more in the text."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        widths = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def repeats(ordered: Column) -> Column:
        twice = lambda run, k: (F.coalesce(F.get(ordered, k - 1)["run"] == run["run"], F.lit(False))
                                | F.coalesce(F.get(ordered, k + 1)["run"] == run["run"], F.lit(False)))
        return let(F.sort_array(F.transform(F.filter(ordered, twice), lambda run: run["place"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), repeats))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(runs, count)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the MEASURES of column ``text``, all long. Null and empty texts have zeros."""
    text = F.col("text")
    by_word = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    symbols = F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")
    packed = free_name("by_word", docs.columns)
    measured = docs.withColumns({packed: by_word, "n_symbols": symbols, "n_dup_lines": duplicate_lines(text)})
    return measured.withColumns({name: F.col(packed)[name] for name in ("n_words", "word_chars", "n_repeat_words")}).drop(packed)


def base_rule() -> Column:
    """Too short, or more than a fifth of the words in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def default_rules() -> list[Rule]:
    """Rules for web text; each leaves normal prose far from its limit."""
    text = F.col("text")
    return [
        Rule("symbols", F.col("n_symbols") * 10 > F.col("n_words") * 3),
        Rule("word_length", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
        Rule("repeated_lines", (F.col("n_dup_lines") >= 3)
             & (F.col("n_dup_lines") * 10 > 3 * (F.regexp_count(text, F.lit("\n")) + 1))),
        Rule("capitals", F.regexp_count(text, F.lit(r"\p{Lu}")) * 2 > F.col("word_chars")),
        Rule("exclamations", F.regexp_count(text, F.lit("!!+")) * 5 > F.col("n_words")),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_docs: int = SAMPLE_DOCS, seed: int = 3) -> list[Rule]:
    """The rules by rejections per second on a sample of about ``sample_docs`` documents.

    Every rule runs over the same kept sample, without documents that the base rule rejects, since no rule
    sees them; the time of a pass without a rule is taken off.
    """
    total = docs.count()
    sample = with_measures(docs.select("text").sample(min(1.0, sample_docs / max(total, 1)), seed)).where(~base_rule()).persist()
    try:
        def timed(rejects: Column) -> tuple[float, int]:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects), F.max(F.length("text"))).first()[0]
            return time.perf_counter() - began, rejected

        timed(F.lit(False))
        idle = timed(F.lit(False))[0]
        tried = [(rule, *timed(rule.rejects)) for rule in rules]
    finally:
        sample.unpersist()
    return [rule for rule, cost, rejected in sorted(tried, key=lambda t: -t[2] / max(t[1] - idle, 0.001))]


def cascade(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects; a rule is evaluated only where those before it passed."""
    verdict = None
    for rule in rules:
        verdict = (F if verdict is None else verdict).when(rule.rejects, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Add the MEASURES, ``base_failed`` and ``kept`` to documents with a column ``text``.

    Columns of these names are replaced. Null and empty texts fail the base rule. The
    rules of the cascade see only what the base rule passed.
    """
    measured = with_measures(docs)
    chosen = order_rules(docs, default_rules() if rules is None else rules, sample_docs)
    judged = measured.withColumn("base_failed", base_rule())
    return judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(cascade(chosen)))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = apply_rules(read_table(spark, folder, "documents", "doc_id", "text"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")
