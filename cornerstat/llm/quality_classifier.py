"""Text quality by logistic regression over hashed word n-grams.

The weights are learnt with follow-the-regularised-leader updates, which keep
the weights of rare and useless n-grams at zero. Learning uses a sample of
labelled documents of a bounded size, in one task. Scoring runs over all texts
in batches: a sparse dot product each.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from cornerstat.llm.batches import annotate
from cornerstat.sources.tables import read_table

BUCKETS = 1 << 18
#: Labelled documents to learn from, at most; more would barely move the weights.
TRAIN_ROWS = 6_000
LONG_WORD = 9

_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|\n")


class _Hashes(dict):
    """Hash of each token seen, worked out once; words of many letters share one for their length."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        shape = f"<{min(len(token), 20)}>" if len(token) >= LONG_WORD else token
        self[token] = zlib.crc32(shape.encode())
        return self[token]


def features(text: str | None, hashes: _Hashes) -> np.ndarray:
    """Buckets of the text's single words and word pairs; the last bucket stands for the text itself."""
    tokens = _TOKEN.findall((text or "").lower())
    h = np.fromiter(map(hashes.__getitem__, tokens), np.int64, len(tokens))
    pairs = h[:-1] * 1_000_003 + h[1:] * 7919
    return np.concatenate([h, pairs ^ (pairs >> 21)]) % (BUCKETS - 1)


def learn(texts: list[str | None], labels: list[int], passes: int = 3, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.1, seed: int = 3) -> np.ndarray:
    """Weights after ``passes`` over the examples in seeded orders."""
    hashes = _Hashes()
    rows = [np.unique(features(t, hashes), return_counts=True) for t in texts]
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for r in random.permutation(len(rows)):
            at, counts = rows[r]
            i = np.append(at, BUCKETS - 1)
            x = np.append(SCALE * counts / max(1, counts.sum()), 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[r]) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(BUCKETS)).astype(np.float32)


#: An n-gram's value is its share of the text times this.
SCALE = 30.0


def score(text: str | None, w: np.ndarray, hashes: _Hashes) -> float:
    """Probability of label 1."""
    at = features(text, hashes)
    total = w[-1] + (SCALE * float(w[at].mean(dtype=np.float64)) if len(at) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Takes the ``max_rows`` labelled ids with the smallest hash. Ids with
    several labels count with the smallest. Without labelled rows all weights
    are zero and every score is one half.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(
        F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").dropDuplicates(["doc_id"])

    def fit(batches):
        import pyarrow as pa

        texts, marks = [], []
        for _, text, label in sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            texts.append(text)
            marks.append(label)
        yield pa.RecordBatch.from_arrays([pa.array([learn(texts, marks).tobytes()], pa.binary())], names=["weights"])

    texts = sample.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").repartition(1)
    fitted = texts.mapInArrow(fit, StructType([StructField("weights", BinaryType())])).collect()
    return np.frombuffer(bytes(fitted[0][0]), np.float32) if fitted else np.zeros(BUCKETS, np.float32)


def score_texts(docs: DataFrame, w: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` as the struct ``row`` with ``score``; null and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(w)

    def run(batches) -> Iterator[list]:
        hashes = _Hashes()
        for (texts,) in batches:
            yield [[score(t, shared.value, hashes) for t in texts.to_pylist()]]

    return annotate(docs, [F.col(text_col)], run, StructType([StructField("score", DoubleType())]))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the ids, by checksum, is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_texts(docs, train(docs, labels)).select("row.doc_id", "score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
