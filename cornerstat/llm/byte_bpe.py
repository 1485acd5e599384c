"""Byte-level BPE: texts to token ids and back, by a vocabulary of ranked byte strings.

A text is cut into pre-tokens by the vocabulary's split pattern. A minimal
perfect hash over the vocabulary resolves every pre-token that is a token as it
stands. The others are merged from single bytes: the bytes form a linked list,
and a heap always gives the pair with the lowest rank, the leftmost of equals.
A pre-token of any length takes n log n steps, so no text needs to be cut.
"""

from __future__ import annotations

import base64
import heapq
import os
from itertools import chain

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from cornerstat.llm.batches import annotate
from cornerstat.sources.tables import read_table

#: How English-style byte-level vocabularies cut texts: contractions, letters, digits, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a Python worker remembers at a time.
REMEMBERED = 400_000
#: Texts that a Python worker holds with their ids at a time.
TEXTS_AT_ONCE = 500


class PerfectHash:
    """Gives each of n keys its own slot from 0 to n - 1.

    Keys are first dealt into n buckets. Buckets with several keys look for a
    seed that sends all of them to free slots, the fullest bucket first; single
    keys take what is left. Only the seeds are stored.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxhash.xxh64_intdigest(key) % self.size, []).append(key)
        self.seeds = np.zeros(self.size, np.int64)
        free = bytearray(b"\1" * self.size)
        single = []
        for at, own in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(own) == 1:
                single.append(at)
                continue
            seed, slots = 0, set()
            while len(slots) < len(own) or not all(free[s] for s in slots):
                seed += 1
                slots = {xxhash.xxh64_intdigest(key, seed) % self.size for key in own}
            self.seeds[at] = seed
            for s in slots:
                free[s] = 0
        self.seeds[single] = -1 - np.flatnonzero(np.frombuffer(free, np.uint8))
        self.seeds = self.seeds.tolist()

    def slot(self, key: bytes) -> int:
        """The key's slot; any slot for other strings."""
        seed = self.seeds[xxhash.xxh64_intdigest(key) % self.size]
        return -1 - seed if seed < 0 else xxhash.xxh64_intdigest(key, seed) % self.size


class ByteBpe:
    """A vocabulary of byte strings with their ids, which are also the order of merging (``ranks``)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.pattern, self.ranks, self.known = pattern, ranks, None
        self.hash = PerfectHash(list(ranks))
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * len(ranks)
        for token, i in ranks.items():
            self.slots[self.hash.slot(token)] = (token, i)
        self.tokens = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.tokens[i] = token
        self.single = [ranks[bytes([b])] for b in range(256)]

    def piece_ids(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token."""
        own, whole = self.slots[self.hash.slot(piece)]
        if own == piece:
            return (whole,)
        n, rank, push, pop = len(piece), self.ranks.get, heapq.heappush, heapq.heappop
        ids = [self.single[b] for b in piece]  # -1 once a part is merged into the one before
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # where a part ends, where the last one begins
        pairs = [rank(piece[at:at + 2], -1) for at in range(n)]  # rank of each part joined with the next
        pairs[-1] = -1
        heap = [i * n + at for at, i in enumerate(pairs) if i >= 0]
        heapq.heapify(heap)
        while heap:
            i, at = divmod(pop(heap), n)
            if pairs[at] != i:
                continue  # one of the two parts has been merged since
            middle = after[at]
            after[at] = end = after[middle]
            ids[at], ids[middle], pairs[middle], pairs[at] = i, -1, -1, -1
            if end < n:
                before[end] = at
                pairs[at] = i = rank(piece[at:after[end]], -1)
                if i >= 0:
                    push(heap, i * n + at)
            if at:
                left = before[at]
                pairs[left] = i = rank(piece[left:end], -1)
                if i >= 0:
                    push(heap, i * n + left)
        return tuple([i for i in ids if i >= 0])

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids. Those of recent pre-tokens are remembered, since most words come again soon."""
        if self.known is None or len(self.known) > REMEMBERED:
            self.split, self.known = regex.compile(self.pattern).findall, _Memory(self.piece_ids)
        return np.fromiter(chain.from_iterable(map(self.known.__getitem__, self.split(text or ""))), np.int32)

    def decode(self, ids: np.ndarray | None) -> bytes:
        return joined_tokens(self.tokens, ids)


class _Memory(dict):
    """Ids of pre-tokens, worked out when first asked for."""

    def __init__(self, piece_ids):
        super().__init__()
        self.piece_ids = piece_ids

    def __missing__(self, piece: str) -> tuple[int, ...]:
        self[piece] = ids = self.piece_ids(piece.encode())
        return ids


def joined_tokens(tokens: list[bytes], ids: np.ndarray | None) -> bytes:
    """The bytes that ``ids`` stand for, with each id's own in ``tokens``."""
    return b"" if ids is None else b"".join(map(tokens.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one token per line in base 64, a space, and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_texts(docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with the text's token ``ids``.

    Special tokens are ordinary text here. Null and empty texts have no ids.
    Repeated rows get equal ids, an empty table stays empty, and columns of any
    name stay inside ``row``. Very long texts are encoded whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        encode = shared.value.encode
        for (texts,) in batches:
            yield [[encode(t.as_py()) for t in texts]]

    return annotate(docs, [F.col(text_col)], run, StructType([StructField("ids", ArrayType(IntegerType()))]), TEXTS_AT_ONCE)


def decode_ids(encoded: DataFrame, tokenizer: ByteBpe, ids_col: str = "ids") -> DataFrame:
    """``encoded`` as the struct ``row``, with the bytes ``data`` that its ids stand for; no bytes for null."""
    # Decoding only needs the tokens, so its workers don't hold the tables for merging.
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer.tokens)

    def run(batches):
        tokens = shared.value
        for (ids,) in batches:
            yield [[joined_tokens(tokens, i) for i in ids.to_numpy(zero_copy_only=False)]]

    return annotate(encoded, [F.col(ids_col)], run, StructType([StructField("data", BinaryType())]), TEXTS_AT_ONCE)


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text that the ids decode to.

    ``vocabulary`` is a rank file; without it, the 50k one in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = ByteBpe(read_ranks(path))
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer)
    decoded = decode_ids(encoded.select("row.doc_id", "ids"), tokenizer)
    ids = F.array_join(F.col("row.ids").cast("array<string>"), " ")
    return decoded.select("row.doc_id", F.size("row.ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
