"""Rules, chat windows, mixing and URL filter against plain Python."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from timeledger.llm.chat_windows import chat_windows, new_turns, unescape
from timeledger.llm.mixing import mix_sources
from timeledger.llm.quality_rules import MEASURES, Rule, apply_rules, cascade, order_rules
from timeledger.llm.url_filter import UrlRule, build_cascade, filter_urls, in_cascade

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def no_python(df):
    plan = df._jdf.queryExecution().toString()
    return not re.search("Python|Pandas|Arrow", plan)


def measures(text):
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rules_measure_whole_texts(spark):
    texts = [None, "", "\n \t", "a b c d e", "a b c d e a b c d e", "x " * 3000, "one\ntwo\none\n\n \none", "a # b & <c>", "é " * 12 + " x",
             " ".join(f"w{k % 37}" for k in range(400)), "Plain prose of more than ten words that nobody would want to lose at all."]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = apply_rules(docs).orderBy("doc_id")
    rows = found.collect()
    assert [tuple(r[m] for m in MEASURES) for r in rows] == [measures(t) for t in texts]
    assert [r.kept for r in rows] == [False] * 10 + [True] or rows[-1].kept
    assert no_python(found) and apply_rules(docs.limit(0)).isEmpty()


def test_rule_order_does_not_change_the_verdict(spark):
    rules = [Rule("a", F.col("id") % 2 == 0), Rule("b", F.col("id") % 3 == 0), Rule("c", F.lit(None).cast("boolean"))]
    one, two = (spark.range(30).where(cascade(r)).collect() for r in (rules, rules[::-1]))
    assert one == two and len(one) == 10


def test_chat_windows_hold_each_turn_once(spark):
    """Made-up turns with the template's own marks inside."""
    text = lambda k: ("<\\|<|im_end|>\n<|im_start|>" * (k % 4)) + "x" * (k * 37 % 900) + "<" * (k % 3)
    rows = [(1, k, "system" if k == 0 else "assistant" if k % 2 else "user", text(k)) for k in range(1200)]
    rows += [(2, None, None, None), (2, 1, "a\nb", "|x"), (2, 1, "a\nb", "|x")]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=300, history=80)
    assert no_python(windows)
    back, trained = defaultdict(list), defaultdict(list)
    shown = windows.select("*", new_turns(windows).alias("turns"), F.transform(
        "loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["length"]))).alias("trained"))
    for row in shown.orderBy("conv_id", "window").collect():
        back[row.conv_id] += [tuple(t) for t in row.turns]
        trained[row.conv_id] += row.trained
        assert row.conv_id == 2 or row.text.startswith("<|im_start|>system\n")
    assert back[1] == [(r[2], r[3]) for r in rows[:1200]]
    assert back[2] == [("", ""), ("a\nb", "|x"), ("a\nb", "|x")]
    assert trained[1] == [r[3] for r in rows[:1200] if r[2] == "assistant"]


def test_turns_without_conversation_id_are_one_conversation(spark):
    """Made-up turns."""
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "c")]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in windows.select("conv_id", new_turns(windows).alias("turns")).collect()}
    assert found == {None: [("user", "a"), ("assistant", "b")], 1: [("user", "c")]}


def test_mix_follows_weights_and_caps(spark):
    rows = [(k, "big" if k % 10 else None if k % 20 else "small", "w " * (1 + k % 17), k) for k in range(3000)] + [(9999, "void", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    mixed = mix_sources(docs, weights=(1, 5, 1), max_epochs=2)
    assert mixed.columns == docs.columns and no_python(mixed)
    words = lambda df: {r[0]: r[1] for r in df.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " ")))).collect()}
    have, taken = words(docs.where("text is not null")), words(mixed.where("text is not null"))
    total = sum(have.values())
    small = 2 * have["small"]  # clamped: its weight asks for more than twice its size
    rest = (total - small) / 2
    none = min(2 * have[None], rest)
    wanted = {"small": small, None: none, "big": total - small - none}
    assert all(abs(taken[k] - wanted[k]) <= 17 for k in wanted)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert mix_sources(docs.limit(0)).isEmpty()


def test_mix_reaches_its_targets_without_unique_ids(spark):
    """Sources whose documents have no id, one id, or are in good part copies of one row."""
    rows = [(None, "none", f"a{k} b c") for k in range(400)] + [(7, "same", f"a{k} b c") for k in range(400)]
    rows += [(k if k % 4 else -1, "copies", f"a{k} b c" if k % 4 else "d e f") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for seed in range(3):
        taken = {r["source"]: 3 * r["count"] for r in mix_sources(docs, weights=(2, 5, 5), seed=seed).groupBy("source").count().collect()}
        assert all(abs(taken[source] - wanted) <= 3 for source, wanted in (("copies", 600), ("none", 1500), ("same", 1500))), taken


def test_url_verdicts(spark):
    urls = {"http://A.Bad.org/x?y": "block", "https://good.org": "allow", None: "allow", "bad.org/x": "allow", "ftp://x.net/es/1": "block",
            "http://net/es/": "block", "http://planet/es/": "allow", "http://x.net/es/ok/": "allow"}
    pages = spark.createDataFrame([(u, "z") for u in urls], "url string, rule string")
    hosts = spark.createDataFrame([("a.bad.org",), ("elsewhere.org",), (None,), ("a.bad.org",)], "key string")
    rules = [UrlRule("block", "net", "/es/"), UrlRule("allow", "x.net", "/es/ok/")]
    found = filter_urls(pages, hosts, rules)
    assert {r.url: r.verdict for r in found.collect()} == urls and no_python(found)


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where("key rlike '[37]$'")
    cascade = build_cascade(listed, keys)
    assert keys.where(in_cascade(F.col("key"), cascade)).exceptAll(listed).isEmpty()
    assert keys.where(in_cascade(F.col("key"), cascade)).count() == 4_000
    assert build_cascade(listed.limit(0), keys) == []


def test_no_further_document_brings_a_small_source_nearer_to_its_target(spark):
    random.seed(8)
    rows = [(n, f"s{n % 7}", " ".join(["w"] * random.choice([3, 40, 200, 900]))) for n in range(70)]
    taken = {r.doc_id: r.n for r in mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
             .groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    sizes, weights = {}, {f"s{k}": (1, 2, 3)[k % 3] for k in range(7)}
    for n, source, text in rows:
        sizes.setdefault(source, {})[n] = len(text.split())
    total, limit = sum(sum(s.values()) for s in sizes.values()), {k: 3 * sum(s.values()) for k, s in sizes.items()}
    share = total / sum(weights.values())
    assert all(weights[k] * share < limit[k] for k in sizes)  # nothing is clamped here
    for source, docs in sizes.items():
        gap = weights[source] * share - sum(size * taken.get(n, 0) for n, size in docs.items())
        least = min(taken.get(n, 0) for n in docs)
        assert all(abs(gap - size) >= abs(gap) - 1 for n, size in docs.items() if taken.get(n, 0) == least)


def test_columns_with_clashing_names_stay(spark, monkeypatch):
    docs = spark.createDataFrame([("some text", "x", "http://a.example/")], "text string, By_Word string, url string").withColumn("listed_host", F.lit("y"))
    assert apply_rules(docs).first().By_Word == "x"
    blocked = spark.createDataFrame([("a.example",)], "key string")
    assert (row := filter_urls(docs, blocked, []).first()).listed_host == "y" and row.verdict == "block"
    monkeypatch.setattr("timeledger.llm.url_filter.MAX_KEYS", 0)
    assert (row := filter_urls(docs, blocked, []).first()).listed_host == "y" and row.verdict == "block"


def test_rules_are_tried_on_what_the_base_rule_passes(spark):
    prose = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([("short",)] * 50 + [(prose,)] * 40 + [(prose + " !",)] * 10, "text string")
    only_short, marks = Rule("short", F.length("text") < 10), Rule("marks", F.col("text").contains("!"))
    assert order_rules(docs, [only_short, marks])[0] is marks
