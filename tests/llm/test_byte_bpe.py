"""Token ids against the tiktoken library's, and round trips, on texts made up for these tests."""

import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cornerstat.llm import batches, byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def texts():
    rng = random.Random(1)
    signs = "aeiou tnrs THE 012 ,.'\n\t é ß 漢 😀     \x1c ' s"
    return [None, "", " ", "it's  the\n\n end ", "<|endoftext|> as text", "naïve 漢字かな 😀👩‍👩‍👧", "x" * 30_000, "ab" * 10_000 + "!" * 999,
            *("".join(rng.choices(signs, k=rng.randint(1, 300))) for _ in range(300))]


def test_ids_match_tiktoken_and_decode_to_the_text(spark, ranks):
    own = texts()
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = byte_bpe.ByteBpe(ranks)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(own)] + [(1, "", 0)], "doc_id long, text string, ids int")
    encoded = byte_bpe.encode_texts(df, tokenizer)
    got = byte_bpe.decode_ids(encoded.select("row", "ids"), tokenizer).collect()
    assert len(got) == len(own) + 1
    for r in got:
        text = own[r.row.row.doc_id] or ""
        assert r.row.ids == other.encode_ordinary(text) and bytes(r.data) == text.encode()
    assert byte_bpe.encode_texts(df.limit(0), tokenizer).isEmpty()


def test_perfect_hash_gives_every_key_its_own_slot(ranks):
    keys = list(ranks)
    slots = byte_bpe.PerfectHash(keys)
    assert sorted(map(slots.slot, keys)) == list(range(len(keys)))


def test_digests_of_a_table(spark, ranks, tmp_path):
    rows = [(1, "two words"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = [(i, len(ids), sha(" ".join(map(str, ids)).encode()), sha((t or "").encode()))
            for i, t in rows for ids in [other.encode_ordinary(t or "")]]
    assert sorted(map(tuple, byte_bpe.token_digests(spark, str(tmp_path)).collect())) == want


def test_workers_hold_few_texts_at_a_time(spark, monkeypatch):
    held = []
    monkeypatch.setattr(byte_bpe, "annotate", lambda *a: held.append(a[4]) or batches.annotate(*a))
    tokenizer = byte_bpe.ByteBpe({bytes([b]): b for b in range(256)})
    df = spark.range(0, 2100, 1, 1).selectExpr("id", "string(id) AS text")
    encoded = byte_bpe.encode_texts(df, tokenizer).select("row.id", "ids")
    decoded = byte_bpe.decode_ids(encoded, tokenizer).collect()
    assert {int(r.data): r.row.id for r in decoded} == {i: i for i in range(2100)}
    sizes = batches.annotate(df, [F.col("id")], lambda parts: ([[len(p)] * len(p)] for p, in parts), StructType(
        [StructField("n", IntegerType())]), held[0]).agg(F.max("n")).first()[0]
    assert held[0] == held[1] == sizes == 500
