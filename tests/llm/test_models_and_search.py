"""Quality model, page extraction and top products, on rows made for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from timeledger.llm.main_text import main_text, node_labels, text_of, training_page
from timeledger.llm.page_tree import read_page
from timeledger.llm.quality_model import quality_score, train
from timeledger.llm.top_products import top_products


def test_quality_model_on_held_out_documents(spark):
    rng = random.Random(4)
    words = ["alpha", "beta", "gamma", "delta", "of", "the", "and", "river"]
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."
    # Half of the poor documents are poor in one part only.
    poor = lambda: rng.choice(["", prose(100) + "\n"]) + " ".join(f"{w}***" for w in rng.choices(words, k=90))
    rows = [(k, prose(rng.randint(5, 300)) if k % 3 else poor(), int(k % 3 > 0)) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.where("doc_id < 600").select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (5, None), (7, 9)], "a long, b int"))
    scored = docs.where("doc_id >= 600").withColumn("score", quality_score(F.col("text"), train(docs, labels)))
    assert scored.where((F.col("score") >= 0.3) == (F.col("quality") == 1)).count() >= 294
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("x" * 3_000_000,)], "text string")
    assert odd.where(quality_score(F.col("text"), train(docs, labels)).between(0, 1)).count() == 4
    assert train(docs, labels.limit(0)) is None


def test_main_text_of_pages(spark):
    pages = {
        "<html><body><nav><a href=/>Home</a></nav><article><h1>T</h1><p>One &amp; two<br>three<p>Four.</article><footer>&copy; me and others 2020</footer>":
            "T\n\nOne & two three\n\nFour.",
        "plain text": "plain text", None: "", "": "", "<p": "", "<script>var p = '<p>x</p>'</script>": "",
    }
    found = spark.createDataFrame([(p,) for p in pages], "html string").select("html", main_text(F.col("html")).alias("text")).collect()
    assert {r.html: r.text for r in found} == pages


@pytest.mark.parametrize("icon", ['<svg class="icon"/>', "<svg/>", '<SVG class="icon" />', '<svg class="icon"><path d="M0"/></svg>'])
@pytest.mark.parametrize("later", ["", "<svg><text>drawn</text></svg>"])
def test_svg_ahead_of_the_article(icon, later):
    tree = read_page(f"<body>{icon}<article><p>One</p><p>Two</p></article>{later}</body>")
    assert [piece[2] for piece in tree.pieces] == ["One", "Two"]


def test_main_text_on_unseen_layouts(spark):
    rng = random.Random(123)
    pages = [training_page(rng) for _ in range(200)]
    wanted = [text_of(t, [bool(x) for x in node_labels(t)]) for t in map(read_page, pages)]
    found = [r[0] for r in spark.createDataFrame([(k, p) for k, p in enumerate(pages)], "k int, html string")
             .orderBy("k").select(main_text(F.col("html"))).collect()]
    assert np.mean([a == b for a, b in zip(found, wanted)]) >= 0.9


@pytest.mark.parametrize("same_length", [True, False])
def test_top_products_match_all_products(spark, same_length):
    rng = np.random.default_rng(2)
    table = rng.normal(size=(9_000, 12))
    table = table / np.linalg.norm(table, axis=1)[:, None] if same_length else table * rng.integers(1, 9, (9_000, 1))
    table[1000:2000] = table[1000]  # copies: ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(table)]
    odd = [(20_000, None), (20_001, [float("nan")] * 12), (20_002, [None]), (20_003, [float("inf")])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(vectors.where("vec_id % 500 = 0"), vectors, k=5).collect()}
    whole, ids, wanted = np.floor(64 * table), np.arange(len(table)), {}
    for query in range(0, 9_000, 500):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        wanted.update({(query, n + 1): (int(i), int(scores[i])) for n, i in enumerate(order)})
    assert found == wanted


def test_top_products_of_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, []), (2, [0.0])], "vec_id long, embedding array<double>")
    assert top_products(vectors, vectors).count() == 6
    assert top_products(vectors.limit(0), vectors.limit(0)).isEmpty()
