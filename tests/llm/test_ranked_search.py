"""Ranked search against a plain loop over all documents, on small rows made up for these tests."""

import math
import random
import re

import pytest

from cornerstat.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs, items, places=10):
    terms = [TERM.findall((t or "").translate(LOWER)) for _, t in docs]
    n_docs, total = sum(map(bool, terms)), sum(map(len, terms))
    out = []
    for item, text in items:
        query, scored = TERM.findall((text or "").translate(LOWER)), []
        for (doc, _), own in zip(docs, terms):
            score = 0
            for t in query:
                df, tf = sum(t in o for o in terms), own.count(t)
                m = 25 + 75 * len(own) * n_docs // total
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10 ** 9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:places], 1)]
    return sorted(out, key=str)


def got(spark, docs, items):
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string, score int"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    return sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()), key=str)


@pytest.mark.parametrize("range_docs, block_bytes", [(20_000, 8_000_000), (30, 150)])
def test_search_matches_a_plain_loop(spark, monkeypatch, range_docs, block_bytes):
    monkeypatch.setattr(ranked_search, "RANGE_DOCS", range_docs)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Élan", "ÉLAN", "x_y", "THE", "the"]
    pick = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, pick(rng.randint(1, 40))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "?!"), (203, pick(3000)), (None, docs[5][1]), (5, docs[5][1])]
    docs += [(300 + i, "w40 w41 twin") for i in range(15)]  # more equal scores than places
    items = [(i, pick(12)) for i in range(8)] + [(20, "twin twin w40"), (21, None), (22, "..."), (23, "unseen"), (24, docs[5][1])]
    assert got(spark, [(*d, 0) for d in docs], items) == brute(docs, items)


def test_empty_tables_give_no_hits(spark):
    assert got(spark, [], [(1, "a b")]) == [] and got(spark, [(1, "a b", 0)], []) == []
