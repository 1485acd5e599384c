"""Corpus jobs from stored tables to their final columns, against plain loops over small made-up texts."""

import hashlib
import itertools
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from cornerstat.llm import decontaminate, simhash
from cornerstat.session import stored

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
BENCHMARK = "item_id long, text string"
WORDS = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ITEMS = [(1, prose(101, 30)), (2, prose(102, 13)), (3, "Short item"), (4, None), (5, ""), (12, prose(101, 30))]
TEXTS = [
    prose(1, 60), prose(1, 60), prose(1, 60) + " more", prose(2, 80), None, "", " \t\n", "one", "Short Item",
    prose(3, 20) + " " + prose(101, 30).upper() + ". " + prose(4, 20), prose(5, 900) + " " + prose(102, 13),
    "a short item, here", prose(6, 5_000), "é " * 40, prose(102, 12),
]


@pytest.fixture
def root(spark, tmp_path):
    rows = [(i, t, None if i == 3 else "en", None if i == 2 else f"s{i % 3}", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame([*rows, rows[3]], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(ITEMS, BENCHMARK).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def benchmark_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contaminated_documents_match_a_plain_search(spark, root):
    windows = {}
    for item, text in ITEMS:
        w = benchmark_words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    got = {r.doc_id: r for r in decontaminate.contaminated_documents(spark, root).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        w, hit, items = benchmark_words(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    items |= owners
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(items)), i
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_document_groups_match_all_pairs(spark, root):
    def bits(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [bits(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in itertools.combinations(range(len(TEXTS)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_groups(spark, root).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_pipeline_keeps_clean_texts_once(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "stage")
        assert docs.columns == columns, name
    clean = sorted(r.doc_id for r in docs.where("doc_id != 2").select("doc_id").collect())
    assert clean == [0, 3, 10, 12, 14]  # 2 differs from 0 by a word, which may or may not move over three bits
    mixed = {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").collect()}
    assert mixed and mixed <= {2, *clean}


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], BENCHMARK).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
