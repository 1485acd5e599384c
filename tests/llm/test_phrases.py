"""Collocations against plain counts of all phrases, on small rows made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cornerstat.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs, least, top):
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[i:i + n]) for n in range(1, 6) for i in range(len(w) - n + 1))
    for lang, f in counts.items():
        full = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:i + n] for p, a in full.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if a >= full[p[i:i + n]]}
        rows = []
        for p in full.keys() - held:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top, span", [(2_000, 8), (7, 2)])
def test_collocations_match_plain_counts(spark, monkeypatch, top, span):
    monkeypatch.setattr(phrases, "MIN_COUNT", 4)
    monkeypatch.setattr(phrases, "FIRST_SPAN", span)
    monkeypatch.setattr(phrases, "PART_WORDS", 100 * span)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(80)] + ["É", "é", "THE"]
    fixed = ["new york city hall", "of the United states", "a a a a a a", "w1 w2 w3 w4 w5 w6 w7", "Ünit-x\ty"]
    text = lambda: " ".join(rng.choice(fixed) if rng.random() < 0.1 else rng.choices(words, [1 / (i + 1) for i in range(83)])[0]
                            + rng.choice(["", "", "", ",", ".\n", "?!"]) for _ in range(60))
    docs = [(lang, text()) for lang in ("en", "en", "en", "de", None, "") for _ in range(25)]
    docs += [("en", None), ("de", ""), ("xx", "few words"), ("en", " ,. "), docs[0], docs[0]]
    df = spark.createDataFrame([(*d, 0) for d in docs], "lang string, text string, n int")
    got = phrases.collocations(df, top=top).collect()
    assert sorted(map(tuple, got)) == brute(docs, 4, top)


def test_texts_without_frequent_phrases_give_nothing(spark):
    df = spark.createDataFrame([("en", "some words here")], "lang string, text string")
    assert phrases.collocations(df).isEmpty() and phrases.collocations(df.limit(0)).isEmpty()
