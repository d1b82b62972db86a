"""Comparison of sources against a plain count over small made-up documents."""

import random
import re
from collections import Counter, defaultdict

from timeledger.llm import source_terms
from timeledger.llm.source_terms import SHARES, compare_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(source_terms.UPPER, source_terms.LOWER)
SCHEMA = "doc_id long, text string, lang string, source string, number string, chunk int"


def plain(rows, least=30, top=50):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents:
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + SHARES * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            more = [(q[t] - p[s][t], t.encode(), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", o, -v, k) for k, (v, _, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t, -v, k) for k, (v, _, t) in enumerate(sorted(more)[:top], 1)}
    return out


def documents(seed, size):
    random.seed(seed)
    # The same term in several chunks, terms within one chunk, letters beyond ASCII, white space that is part of a term.
    words = ["The", "the,", "(the)", "a-b", "B", "É", "é", "x y", "1", "--", "word\x1cword", "İ", "🙂ok", *(f"w{chr(97 + k)}." for k in range(26))]
    rows = []
    for n in range(size):
        text = " ".join(random.choices(words, k=random.choice([0, 1, 5, 40])))
        rows.append((n % 50, random.choice([text, text, text, text + "\n\t" + text, None]), random.choice(["en", "en", "de", None]),
                     random.choice(["s1", "s1", "s1", "s2", "é", "", None]), "x", 1))
    rows += [(1, "rare text", "fr", "one", None, None), (2, "", "fr", "two", None, None), (3, None, "es", "only", None, None)]
    return rows


def test_equals_plain_count(spark, monkeypatch):
    rows = documents(1, 400)
    result = compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows)
    # Few words at once and few counts a task: documents of one chunk meet only after the tasks.
    monkeypatch.setattr(source_terms, "COUNTS_AT_ONCE", 7)
    monkeypatch.setattr(source_terms, "CELLS_AT_ONCE", 12)
    many = compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(60))
    assert {tuple(r) for r in many.collect()} == set(found)


def test_long_text_and_empty_table(spark):
    texts = ["long " * 300_000, "long/Short-" * 100_000, "é" * 100_000 + " short"]
    rows = [(k, (texts + ["long short"] * 30)[k], "en", f"s{k % 2}", None, None) for k in range(33)]
    assert {tuple(r) for r in compare_sources(spark.createDataFrame(rows, SCHEMA)).collect()} == plain(rows)
    assert compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []
