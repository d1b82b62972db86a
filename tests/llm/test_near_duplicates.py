import random
import re

import pytest

from timeledger.llm.components import connected_components
from timeledger.llm.near_duplicates import near_duplicates


def shingle_sets(docs, size):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    return sets


def components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: unrelated ones, exact copies, and a long chain of slightly changed copies."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    text = [rng.choice(words) for _ in range(120)]
    rows = [(k, " ".join(rng.choices(words, k=40))) for k in range(100, 140)]
    for k in range(60):
        text[rng.randrange(120)] = rng.choice(words)
        rows.append((k, " ".join(text)))
    copied = rows[0][1]
    return rows + [(200 + k, copied) for k in range(30)] + [(300, None), (301, ""), (302, " \n"), (303, "One two"), (304, "one  TWO"), (305, "é")]


@pytest.mark.parametrize("block_shingles", [2_000_000, 1_000])
def test_components_match_all_pairs(spark, docs, block_shingles):
    sets = shingle_sets(docs, 4)
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = components(sets, links)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as task", "1 as cluster")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, 4, 80, block_shingles).collect()}
    assert found == {k: (len(s), root[k]) for k, s in sets.items()}


def test_similarity_that_the_bands_would_miss_is_refused():
    with pytest.raises(ValueError, match="at least 80"):
        near_duplicates(None, percent=79)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_connected_components(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, 90), (90, 95), (95, 95), (None, 3), (100, 90)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 51)}, 95: 90, 100: 90}
