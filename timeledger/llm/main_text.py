"""Main text of web pages by boosted trees over the nodes of the page's tree.

Each block element is described by itself, its subtree and its siblings: how much text
and how much of it in links, how dense it is, words in its class and id, its depth and place.
Gradient-boosted trees give the odds that it belongs to the main text. Choosing nodes
one by one could keep a paragraph of a dropped sidebar; so the choice is made for the tree as a
whole: of all choices in which everything below a dropped node is dropped too, the
likeliest one, found from the leaves up.

No page comes with labels. The trees are trained on pages written for the purpose, in many layouts, with parts
of known kind (``training_page``).
"""

from __future__ import annotations

import html as markup
import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from timeledger.llm.boosting import Forest, fit_forest, predict
from timeledger.llm.page_tree import Tree, read_page
from timeledger.llm.tables import read_table

TRAINING_PAGES = 900
PAGES_AT_ONCE = 400

#: Words in class, id and role that speak for one part of a page.
NAME_GROUPS = (
    frozenset("nav navbar navigation menu breadcrumb breadcrumbs toolbar tabs pagination pager toc".split()),
    frozenset("header masthead footer copyright legal topbar bottom contentinfo".split()),
    frozenset("sidebar aside side widget widgets related recommended more complementary rail".split()),
    frozenset("ad ads advert advertisement adverts banner promo sponsor sponsored promotion".split()),
    frozenset("cookie cookies consent notice alert popup modal overlay gdpr warning message".split()),
    frozenset("comment comments reply replies disqus discussion respond feedback review".split()),
    frozenset("share social subscribe newsletter login signup search form follow".split()),
    frozenset("article content main post entry story text body maincontent page".split()),
)
TAG_GROUPS = (("nav", "menu"), ("header",), ("footer", "address"), ("aside",), ("article", "main"),
              ("form", "button", "select", "fieldset", "label", "dialog"), ("h1", "h2", "h3", "h4", "h5", "h6"),
              ("p", "blockquote", "pre", "figure", "figcaption"), ("ul", "ol", "dl", "li", "dt", "dd"),
              ("table", "tr", "td", "th", "tbody", "thead"), ("body", "html", "page"))
TAG_NUMBER = {tag: k for k, tags in enumerate(TAG_GROUPS) for tag in tags}


def node_features(tree: Tree) -> np.ndarray:
    """One row per node: tag, names, depth, text of the subtree, and how it compares with its siblings."""
    n = len(tree.nodes)
    parent = np.array([node.parent for node in tree.nodes])
    parent[0] = 0
    depth = np.array([node.depth for node in tree.nodes], float)
    tags, names = np.zeros((n, len(TAG_GROUPS))), np.zeros((n, len(NAME_GROUPS)))
    for k, node in enumerate(tree.nodes):
        if (group := TAG_NUMBER.get(node.tag)) is not None:
            tags[k, group] = 1
        if node.names:
            names[k] = [not node.names.isdisjoint(group) for group in NAME_GROUPS]
    own = np.zeros((n, 4))  # text, text in links, sentence ends, nodes
    own[:, 3] = 1
    for node, _, text, linked in tree.pieces:
        size = len(text)
        own[node, 0] += size
        own[node, 1] += size * linked
        own[node, 2] += text.count(". ") + text.count(".\n") + text.endswith(".")
    below = own.copy()
    for k in range(n - 1, 0, -1):  # children stand after their parents
        below[parent[k]] += below[k]
    text, links, ends, count = below.T
    children = np.bincount(parent[1:], minlength=n)
    place = np.zeros(n)
    seen = [0] * n
    for k in range(1, n):
        place[k] = seen[parent[k]]
        seen[parent[k]] += 1
    siblings = np.maximum(children[parent], 1)
    share = text / np.maximum(text[parent], 1)
    rest = np.stack([depth, np.log1p(text), links / np.maximum(text, 1), np.log1p(text / count), np.log1p(ends), children, np.log1p(count),
                     place, place / siblings, siblings, share, np.log1p(own[:, 0]), text / max(text[0], 1)], axis=1)
    return np.hstack([tags, names, tags[parent], names[parent], rest])


def likeliest_choice(parent: list[int], odds: np.ndarray) -> list[bool]:
    """Which nodes to keep so that no kept node lies below a dropped one, as likely as possible."""
    keep = -np.logaddexp(0, -odds)
    drop = -np.logaddexp(0, odds)
    keep[0], n = keep[0] + 1e6, len(parent)  # the page itself is never dropped
    keep, drop = keep.tolist(), drop.tolist()
    for k in range(n - 1, 0, -1):
        keep[parent[k]] += max(keep[k], drop[k])
        drop[parent[k]] += drop[k]
    kept = [True] * n
    for k in range(1, n):
        kept[k] = kept[parent[k]] and keep[k] > drop[k]
    return kept


def text_of(tree: Tree, kept: list[bool]) -> str:
    """The text of the kept nodes: one line of words per block, blocks divided by an empty line."""
    blocks: dict[int, list[str]] = {}
    for node, block, text, _ in tree.pieces:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(markup.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def main_texts(pages: list[str | None], forest: Forest) -> list[str]:
    trees = [read_page(page or "") for page in pages]
    if not trees:
        return []
    odds = np.split(predict(forest, np.concatenate([node_features(t) for t in trees])), np.cumsum([len(t.nodes) for t in trees])[:-1])
    return [text_of(t, likeliest_choice([node.parent for node in t.nodes], o)) for t, o in zip(trees, odds)]


# --- training pages: KEEP marks the main text, DROP marks parts of other kinds inside it ---

KEEP, DROP = "data-keep", "data-drop"


def training_page(rng: random.Random) -> str:
    """A page in a random layout. Its words are made up."""
    syllables = ["ba", "den", "ki", "lo", "mur", "ne", "sti", "tor", "vel", "wa"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    words = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))).capitalize()
    sentences = lambda low, high: " ".join(words(2, 14) + "." for _ in range(rng.randint(low, high)))
    named = lambda kind: rng.choice(['class="{}"', 'id="{}"', 'class="x-{} wide"']).format(rng.choice(sorted(NAME_GROUPS[kind])))
    links = lambda low, high: "".join(f'<li><a href="/{word()}">{words(1, 3)}</a></li>' for _ in range(rng.randint(low, high)))

    def part(kind: int, tag: str | None, inner: str, mark: str = "") -> str:
        plain = tag and rng.random() < 0.6
        name = tag if plain else "div"
        return f"<{name} {mark} {'' if plain else named(kind)}>{inner}</{name}>"

    other = {
        "nav": lambda: part(0, "nav", f"<ul>{links(3, 9)}</ul>"),
        "header": lambda: part(1, "header", rng.choice([f"<h1>{words(1, 4)}</h1>", ""]) + f"<p>{words(1, 8)}</p>"),
        "notice": lambda: part(4, None, f"<p>{sentences(1, 3)}</p><button>{words(1, 2)}</button>"),
        "ad": lambda: part(3, None, rng.choice(["{}", "<p>{}</p>", "<a href='/x'>{}</a>"]).format(sentences(1, 12))),
        "side": lambda: part(2, "aside", f"<h3>{words(1, 3)}</h3>" + rng.choice([f"<ul>{links(2, 6)}</ul>", f"<p>{sentences(1, 5)}</p>"])),
        "form": lambda: part(6, "form", f"<label>{words(1, 3)}</label><input name=q><button>{words(1, 2)}</button>"),
        "comments": lambda: part(5, None, f"<h3>{words(1, 2)}</h3>" + "".join(
            f"<div {named(5)}><p>{sentences(1, 6)}</p></div>" for _ in range(rng.randint(1, 5)))),
        "footer": lambda: part(1, "footer", rng.choice(["&copy; {} {}", "<p>&copy; {}</p><p>{}</p>"]).format(words(1, 4), sentences(1, 4))),
    }

    def paragraph() -> str:
        kind = rng.random()
        if kind < 0.15:
            return f"<p>{words(1, 3)}.</p>"
        if kind < 0.7:
            return f"<p>{sentences(1, 12)}</p>"
        if kind < 0.8:
            return f"<p><b>{words(1, rng.choice([2, 12]))}<br>"  # left open, as many pages do
        if kind < 0.9:
            return f"<h2>{words(1, 8)}</h2>"
        return rng.choice([f"<ul><li>{sentences(1, 2)}</li><li>{sentences(1, 2)}</li></ul>", f"<blockquote>{sentences(1, 4)}</blockquote>",
                           f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>", f"<div>{sentences(1, 5)}</div>"])

    body = [paragraph() for _ in range(rng.choice([1, 2, 3, 5, 8, 14, 25]))]
    if rng.random() < 0.04:  # nothing but text
        return "".join(p.replace(">", f" {KEEP}>", 1) for p in body)
    for kind in rng.sample(["ad", "side", "form", "comments", "nav"], rng.choice([0, 0, 0, 1, 2])):
        body.insert(rng.randint(0, len(body)), other[kind]().replace("<", f"<div {DROP}><", 1) + "</div>")
    title = rng.choice([f"<h1>{words(1, 14)}</h1>", f"<h1>{words(1, 14)}</h1>", ""])
    tag = rng.choice(["article", "article", "main", None])
    main = part(7, tag, title + "".join(body), KEEP) if rng.random() < 0.95 else f"<div {KEEP}>{title}{''.join(body)}</div>"
    if rng.random() < 0.3:
        main = f"<div {rng.choice(['', named(7)])}>{main}{other['side']() if rng.random() < 0.5 else ''}</div>"
    before = [other[k]() for k in ("header", "nav", "notice", "ad", "form", "side") if rng.random() < (0.7 if k in ("nav", "ad") else 0.35)]
    after = [other[k]() for k in ("side", "ad", "comments", "form", "nav", "footer") if rng.random() < (0.7 if k == "footer" else 0.3)]
    rng.shuffle(before)
    return f"<html><body>{''.join(before)}{main}{''.join(after)}</body></html>"


def node_labels(tree: Tree) -> np.ndarray:
    """1 for nodes of the main text and those around it, 0 for all others."""
    labels = np.zeros(len(tree.nodes))
    for k, node in enumerate(tree.nodes):
        inside = k and labels[node.parent] == 2
        labels[k] = 2 * (DROP not in node.attributes and (KEEP in node.attributes or bool(inside)))
        if KEEP in node.attributes:
            above = node.parent
            while above >= 0:
                labels[above], above = 1, tree.nodes[above].parent
    return np.minimum(labels, 1)


@lru_cache(maxsize=1)
def trained_forest(pages: int = TRAINING_PAGES, seed: int = 7) -> Forest:
    rng = random.Random(seed)
    trees = [read_page(training_page(rng)) for _ in range(pages)]
    return fit_forest(np.concatenate([node_features(t) for t in trees]), np.concatenate([node_labels(t) for t in trees]))


def main_text(html: Column, forest: Forest | None = None) -> Column:
    """The main text of a column of pages; empty for null and empty pages and for pages without one."""
    chosen = forest or trained_forest()

    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        texts: list[str] = []
        for at in range(0, len(pages), PAGES_AT_ONCE):
            texts += main_texts(pages[at:at + PAGES_AT_ONCE].to_pylist(), chosen)
        return pa.array(texts, pa.string())

    return extract(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
