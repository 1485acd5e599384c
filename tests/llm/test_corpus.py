"""The corpus operators against brute-force versions on small rows made up for these tests."""

import itertools
import re

import numpy as np
import pytest

from cornerstat.llm import (
    decontaminate, mixing, quality_classifier, quality_rules, repeated_lines, simhash, surrogates,
    url_reputation, warc,
)

WORDS = "red blue fox runs over a lazy river stone bridge while nine small birds sing loud songs at dawn".split()
LONG = " ".join(f"{a}{b}" for a, b in itertools.product(WORDS, WORDS))
PROSE = " ".join(a + b for a, b in zip(WORDS, WORDS[3:]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, PROSE, "a"), (2, PROSE, "b"), (2, PROSE, "b"), (3, None, "a"), (4, "", None), (None, "few words", "a"),
        (5, LONG, "c"), (6, LONG + " end", "c"), (7, "same line here\n" * 30, "c"), (8, "### *** " * 40, None),
    ]
    # The extra columns carry names that the operators use for results.
    return spark.createDataFrame([(*r, "x", 0) for r in rows],
                                 "doc_id long, text string, source string, fingerprint string, n_words int")


def test_quality_rules_keep_prose_and_all_columns(spark, docs):
    kept = quality_rules.filter_by_rules(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 2, 5, 6]
    assert quality_rules.filter_by_rules(docs.limit(0)).isEmpty()


def test_quality_rules_reject_piped_lists(spark):
    words = PROSE.split()
    # Made-up lists: a symbol for every second word, and one symbol in a whole text.
    texts = [" | ".join(f"{a} {b}" for a, b in zip(words[::2], words[1::2])), PROSE + " & more"]
    kept = quality_rules.filter_by_rules(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r.text for r in kept.collect()] == texts[1:]


def test_repeated_window_words(spark):
    from pyspark.sql import functions as F

    from cornerstat.llm.words import words

    def brute(text):
        w = text.split()
        at = {}
        for i in range(len(w) - 4):
            at.setdefault(tuple(w[i:i + 5]), []).append(i)
        return len({j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 5)})

    texts = ["", "a b c", "a a a a a a", "a b c d e x a b c d e", "a b " * 50, LONG, LONG + " " + PROSE + " " + PROSE]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(quality_rules.n_repeat_words(words(F.col("text")))).collect()]
    assert got == [brute(t) for t in texts]


def test_near_duplicates_match_all_pairs(spark, docs):
    rng = np.random.default_rng(5)
    base = LONG.split()[:150]
    rows = [(i, " ".join(w if rng.random() > 0.02 * (i % 3) else "odd" for w in base)) for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    own = [(r.doc_id, simhash.fingerprint(None if r.text is None else r.text.encode())) for r in df.collect()]
    group = list(range(len(own)))
    for i, j in itertools.combinations(range(len(own)), 2):
        if bin((own[i][1] ^ own[j][1]) & (2 ** 64 - 1)).count("1") <= 3:
            group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((o[0] for o, h in zip(own, group) if h == g and o[0] is not None), default=None) for g in group}
    want = sorted(((o[0], o[1], first[g]) for o, g in zip(own, group)), key=str)
    assert sorted((tuple(r) for r in simhash.near_duplicates(df).collect()), key=str) == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IN (1, 2)").collect()) == [1]
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()
    # One id with two texts: the copy goes, the other text stays; so does the only one of the copies without an id.
    odd = spark.createDataFrame([(1, PROSE), (2, PROSE), (2, LONG), (None, LONG), (None, "odd one"), (None, "odd one")],
                                "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one_of_each(odd).collect()), key=str) == sorted(
        [(1, PROSE), (2, LONG), (None, "odd one")], key=str)


@pytest.mark.parametrize("block_bytes", [32_000_000, 60])
def test_contamination_covers_every_window(spark, docs, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    items = [(1, PROSE), (2, "Few, WORDS"), (3, None), (4, "!!"), (None, "unseen item text")]
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.row.doc_id, r.n_words): (r.spans, r["items"]) for r in found.collect()}
    n = len(PROSE.split())
    assert got[1, n] == ([[0, n]], [1]) and got[None, 2] == ([[0, 2]], [2]) and got[3, 0] == ([], [])
    left = decontaminate.remove_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6, 7, 8]
    nothing = decontaminate.remove_contaminated(docs, spark.createDataFrame([], "item_id long, text string"))
    assert nothing.count() == docs.count()


def test_surrogates_keep_format_and_identity(spark):
    # Invented contact details and a made-up password.
    text = ("Write to ann.7@mail.example.com or ANN.7@mail.example.com, call +1 (743) 555-3824, pay 4111 1111 1111 1111, "
            "from 227.5.221.1; password=hunter2hunter. Mrs. Anna Smith left. Smith came back.")
    df = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, None, "y"), (3, "Version 2.0 of 12 birds", "z")],
                               "doc_id long, text string, safe_text string")
    out = surrogates.without_personal_data(df, b"key")
    rows = sorted(out.collect(), key=str)
    assert out.columns == df.columns and rows[0] == rows[1]
    new = rows[0].text
    for old in ("ann.7@", "555-3824", "4111 1111 1111 1111", "227.5.221.1", "hunter2", "Anna", "Smith"):
        assert old.lower() not in new.lower()
    mails = re.findall(r"\S+@[\w.]+\w", new)
    assert len(mails) == 2 and mails[0] == mails[1]
    assert surrogates.luhn(re.search(r"pay ([\d ]+)", new)[1].replace(" ", "")) % 10 == 0
    assert re.search(r"Mrs\. \w+a (\w+) left\. \1 came", new)
    assert {r.text for r in rows[2:]} == {None, "Version 2.0 of 12 birds"}


@pytest.mark.parametrize("entity", [
    # Made-up numbers and names.
    "0171 2345678", "0171/2345678", "(030) 1234567", "020 7946 0958", "01 23 45 67 89", "612 345 678", "612 34 56 78",
    "555 123 4567", "Kevin Miller", "Jean-Pierre Dupont", "Sabine Krause",
])
def test_national_phone_numbers_and_names_are_found(entity):
    text = f"Ask {entity}, please"
    found = surrogates.mentions(text)
    assert found and (found[0][0], found[-1][1]) == (4, 4 + len(entity))


@pytest.mark.parametrize("text", ["on 01-12-2019", "about 1 612 345 678 people", "rows 12 345 678", "in 2019 2020 2021", "New York"])
def test_other_numbers_and_words_stay(text):
    assert surrogates.mentions(text) == []


def test_colliding_surrogates_move_on(spark, monkeypatch):
    real = surrogates.surrogate
    monkeypatch.setattr(surrogates, "surrogate", lambda key, kind, value, attempt=0:
                        "10.0.0.1" if attempt == 0 else real(key, kind, value, attempt))
    entities = spark.createDataFrame([("ip", "1.2.3.4"), ("ip", "1.2.3.5"), ("ip", "1.2.3.6")], "kind string, value string")
    moved = surrogates.moved_entities(entities, b"key").collect()
    assert sorted((r.value, r.attempt) for r in moved) == [("1.2.3.5", 1), ("1.2.3.6", 1)]


def test_more_addresses_than_stand_ins_still_end(spark, monkeypatch):
    # The address space is cut down to one address per attempt.
    real = surrogates.surrogate
    monkeypatch.setattr(surrogates, "IP_STARTS", ((10, 1), (240, 15)))
    monkeypatch.setattr(surrogates, "surrogate", lambda key, kind, value, attempt=0:
                        f"10.0.0.{attempt}" if attempt < 2 else real(key, kind, value, attempt))
    entities = spark.createDataFrame([("ip", f"1.2.3.{i}") for i in range(20)], "kind string, value string")
    moved = {r.value: r.attempt for r in surrogates.moved_entities(entities, b"key").collect()}
    new = {surrogates.surrogate(b"key", "ip", f"1.2.3.{i}", moved.get(f"1.2.3.{i}", 0)) for i in range(20)}
    assert len(new) == 20 and any(re.fullmatch(r"fd[0-9a-f]{2}(:[0-9a-f]{1,4}){7}", x) for x in new)


def test_mix_fills_sources_to_their_caps(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BIN_ROWS", 40)
    sizes = {"a": 5, "b": 60, "c": 300, None: 40}
    rows = [(i, " ".join(["w"] * (1 + i % 9)), s) for s, n in sizes.items() for i in range(n)] + [(0, None, "a"), (9, "", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(df, mixing.cycling_weights).collect()
    assert len(got) == len(rows)
    total = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in sizes}
    weight, target, capped = {"a": 1, "b": 2, "c": 3, None: 1}, {}, set()
    while True:
        rest = sum(total.values()) - sum(3 * total[s] for s in capped)
        share = sum(weight[s] for s in sizes if s not in capped)
        target = {s: 3 * total[s] if s in capped else rest * weight[s] / share for s in sizes}
        more = {s for s in sizes if target[s] > 3 * total[s]}
        if not more:
            break
        capped |= more
    assert capped
    for s in sizes:
        own = [r for r in got if r.row.source == s]
        assert all(abs(r.target - target[s]) < 1e-6 and r.taken <= 3 * r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= 2
    assert mixing.apply_mix(df.limit(0)).isEmpty()


def test_url_rules_and_reputation(spark):
    urls = ["http://WWW.example.com/en/1", "http://example.com/en/1?q", "http://b.net/fr/x#y", "http://b.net/frx", "no url",
            None, "http://bad.org/1"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(100 + i, "http://bad.org/x") for i in range(60)]
                                  + [(200 + i, "http://good.org/x") for i in range(60)], "page_id long, url string")
    labels = spark.createDataFrame([(i, 1) for i in range(100, 160)] + [(i, 0) for i in range(200, 260)],
                                   "page_id long, bad int")
    got = {r.page_id: r for r in url_reputation.filter_urls(pages, labels).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(4)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/fr/", "block"), (None, "allow")]
    assert (got[4].host, got[4].path, got[5].host) == ("", "", "")
    assert got[6].verdict == "block" and got[200].verdict == "allow"
    assert url_reputation.filter_urls(pages.limit(0), labels.limit(0)).isEmpty()


def test_page_labels_follow_the_text(spark):
    pages = spark.createDataFrame([
        (1, "u", "<article><h1>Head</h1><p>some  good<br>text</p></article>"), (2, "u", "<article><h1>H</h1><p>bad text"),
        (3, "u", "<article><h1>H</h1><p>other"), (4, "u", None)], "page_id long, url string, html string")
    docs = spark.createDataFrame([(7, "some good\ntext"), (1, "bad text"), (8, None), (9, "bad text")], "doc_id long, text string")
    labels = spark.createDataFrame([(7, 1), (1, 1), (9, 0), (8, 0)], "doc_id long, quality int")
    assert sorted(map(tuple, url_reputation.page_labels(pages, docs, labels).collect())) == [(1, 0), (2, 1)]


def test_repeated_passages_stay_once(spark):
    passage = " ".join(WORDS * 3)
    rows = [(1, f"first\n{passage}\nlast"), (2, f"own\n{passage.upper()}\n\nshort"), (3, "own\nshort"), (4, None), (5, "")]
    got = {r.row.doc_id: r for r in repeated_lines.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept_text == rows[0][1] and got[3].kept_text == "own\nshort"
    (a, b), = got[2].removed
    assert rows[1][1][:a] + rows[1][1][b:] == got[2].kept_text and passage.upper() in rows[1][1][a:b]
    assert got[4].kept_text is None and got[5].kept_text == ""


def test_passages_repeated_in_one_document_go(spark):
    passage = " ".join(WORDS * 3)
    text = f"start\n{passage}\nbetween\n{passage}\n{passage}\nend"
    docs = spark.createDataFrame([(1, text), (1, text), (2, f"{passage}\nelse"), (None, "a\nb\na")], "doc_id long, text string")
    got = sorted((r.row.doc_id or 0, r.kept_text) for r in repeated_lines.remove_repeated_passages(docs).collect())
    once = f"start\n{passage}\nbetween\nend"
    assert got == [(0, "a\nb\na"), (1, once), (1, once), (2, "else")]


def test_passages_are_found_anywhere_in_a_line(spark):
    # Invented sentences of seven words; a passage of eight of them starts and ends inside other lines.
    sentence = lambda i: " ".join(f"{w}{i}" for w in WORDS[:7]) + "."
    passage = " ".join(sentence(i) for i in range(8))
    rows = [(1, f"one two {passage} three four"), (2, f"five, six {passage} seven\neight"), (3, "nine " + sentence(0) + " ten")]
    got = {r.row.doc_id: r for r in repeated_lines.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].removed == got[3].removed == [] and got[1].kept_text == rows[0][1]
    (a, b), = got[2].removed
    # The first sentence shares its clause with other words and stays.
    assert rows[1][1][a:b].strip() == passage[len(sentence(0)) + 1:]
    assert got[2].kept_text == rows[1][1][:a] + rows[1][1][b:]


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a/3 x", "same"), (1, None, "same"), (2, "http://b\n", "é€"), (4, "u", None), (5, "u", ""), (None, "u", "z")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}")
    got = {r.page_id: r for r in warc.read_records(index, f"file://{tmp_path}").collect()}
    assert (got[1].record_type, got[3].record_type, got[3].refers_to, got[5].refers_to) == ("response", "revisit", 1, 4)
    assert bytes(got[2].payload).decode() == "é€" and got[2].payload_bytes == 5 and got[3].payload_bytes == 4
    assert got[None].payload_digest == warc.payload_digest(b"z")
    some = warc.read_records(index.where("page_id = 2"), f"file://{tmp_path}").collect()
    assert [r.page_id for r in some] == [2]


def test_classifier_separates_held_out_texts(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(WORDS[:10] if i % 2 else WORDS[6:], 20)), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    w = quality_classifier.train(df.select("doc_id", "text"), df.where("doc_id < 300").select("doc_id", "label"))
    scored = quality_classifier.score_texts(df.where("doc_id >= 300"), w).collect()
    assert np.mean([(r.score > 0.5) == r.row.label for r in scored]) > 0.95
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_texts(blank, w).collect())
