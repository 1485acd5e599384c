"""Benchmark decontamination with suffix arrays over the training texts.

Every task reads its share of the documents as shards of some million words
and sorts each shard's suffixes. All suffixes of the benchmark items are then
looked up by binary search. A test window that occurs marks the words it covers; runs of
neighbouring windows give the longest verbatim matches and where they are. No
document leaves its task, so nothing is shuffled and frequent passages cost no
more than rare ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cornerstat.llm.batches import annotate
from cornerstat.session import stored
from cornerstat.sources.tables import read_table

WINDOW = 13
#: Words of one suffix array, and benchmark text that goes to the tasks at a time.
SHARD_WORDS = 2_000_000
BLOCK_BYTES = 32_000_000

#: In UTF-8: digits, ASCII letters (lower-cased before) and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

RESULT = StructType([
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(ArrayType(LongType()))),
    StructField("items", ArrayType(LongType())),
    StructField("matches", ArrayType(ArrayType(LongType()))),
])


def split_words(text: bytes | None) -> list[bytes]:
    return _WORD.findall((text or b"").lower())


class SuffixArray:
    """Suffixes of a word sequence in order of their first ``depth`` words at least.

    Words are small numbers; 0 stands for any word that no query has. Suffixes
    that begin with 0 can't match and are left out. Several words are packed
    into one sort key, and only suffixes still tied are sorted by the next key.
    """

    def __init__(self, ids: np.ndarray, n_ids: int, depth: int):
        self.bits = max(1, int(n_ids).bit_length())
        self.step = max(1, 63 // self.bits)
        self.keys = self._packed(ids, depth)
        at = np.flatnonzero(ids)
        at = at[np.argsort(self.keys[at])]
        group = self._groups(self.keys[at][:, None])
        for ahead in range(self.step, depth, self.step):
            size = np.bincount(group, minlength=1)
            tied = np.flatnonzero(size[group] > 1)
            if not len(tied):
                break
            key = self.keys[at[tied] + ahead]
            order = np.lexsort((key, group[tied]))
            at[tied] = at[tied][order]
            full = np.zeros(len(at), np.int64)
            full[tied] = key[order]
            group = self._groups(np.stack([group, full], 1))
        self.at = at

    def _packed(self, ids: np.ndarray, depth: int) -> np.ndarray:
        padded = np.concatenate([ids.astype(np.int64), np.zeros(depth + 2 * self.step, np.int64)])
        keys = np.zeros(len(padded) - self.step, np.int64)
        for i in range(self.step):
            keys = (keys << self.bits) | padded[i:i + len(keys)]
        return keys

    @staticmethod
    def _groups(keys: np.ndarray) -> np.ndarray:
        new = np.any(keys[1:] != keys[:-1], axis=1)
        return np.concatenate([[0], np.cumsum(new)]) if len(keys) else np.zeros(0, np.int64)

    def find(self, queries: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query suffix, the range of suffixes that share its first ``length`` words."""
        own = self._packed(queries, length)
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.at), np.int64)
        for ahead in range(0, length, self.step):
            drop = self.bits * max(0, ahead + self.step - length)
            key = own[starts + ahead] >> drop
            low, high = (self._edge(key, low, high, ahead, drop, right) for right in (False, True))
        return low, high

    def _edge(self, key, low, high, ahead, drop, right):
        low, high = low.copy(), high.copy()
        while len(live := np.flatnonzero(low < high)):
            mid = (low[live] + high[live]) // 2
            seen = self.keys[self.at[mid] + ahead] >> drop
            after = seen <= key[live] if right else seen < key[live]
            low[live] = np.where(after, mid + 1, low[live])
            high[live] = np.where(after, high[live], mid)
        return low


def search(shard: list[np.ndarray], items: list[tuple[int | None, list[bytes]]], vocabulary: dict[bytes, int],
           window: int) -> list[tuple[list, list, list]]:
    """Per document: covered word spans, ids of items with an occurring window, and longest matches.

    Documents are arrays of word numbers, 0 for words that no item has.
    A match is (item id or -1, first word in the document, words).
    """
    sizes = np.array([len(d) for d in shard], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    ids = np.zeros(starts[-1], np.int32)
    for at, doc in zip(starts, shard):
        ids[at:at + len(doc)] = doc
    suffixes = SuffixArray(ids, len(vocabulary), window)
    words = np.array([vocabulary[w] for _, item in items for w in [*item, None]], np.int32)
    first = np.concatenate([[0], np.cumsum([len(item) + 1 for _, item in items])])
    by_length: dict[int, list[np.ndarray]] = {}
    for at, (_, item) in zip(first, items):
        length = min(window, len(item))
        by_length.setdefault(length, []).append(np.arange(at, at + len(item) - length + 1))
    found = []
    for length, groups in by_length.items():
        query = np.concatenate(groups)
        low, high = suffixes.find(words, query, length)
        n = high - low
        rank = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        query, place = np.repeat(query, n), suffixes.at[rank]
        order = np.lexsort((query, place - query))
        query, place = query[order], place[order]
        breaks = np.flatnonzero((np.diff(query) != 1) | (np.diff(place) != 1)) + 1
        for a, b in zip(np.concatenate([[0], breaks]), np.concatenate([breaks, [len(query)]])):
            if b > a:
                found.append((place[a], length + b - a - 1, query[a]))
    out = [([], [], []) for _ in shard]
    for place, length, query in sorted(found):
        doc = int(np.searchsorted(starts, place, "right")) - 1
        item = items[int(np.searchsorted(first, query, "right")) - 1][0]
        spans, ids_here, matches = out[doc]
        begin = int(place - starts[doc])
        matches.append([-1 if item is None else item, begin, int(length)])
        if item is not None:
            ids_here.append(item)
        add_span(spans, begin, begin + int(length))
    return out


def add_span(spans: list[list[int]], begin: int, end: int) -> None:
    """Adds [begin, end) to spans in order of their begin, merged where they touch."""
    if spans and begin <= spans[-1][1]:
        spans[-1][1] = max(spans[-1][1], end)
    else:
        spans.append([begin, end])


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` as the struct ``row``, with ``n_words``, ``spans`` (covered [begin, end) word ranges), ``items``
    (ids of items with an occurring window) and ``matches`` ([item id or -1, first word, words]).

    A window is ``window`` consecutive words of an item, or a whole shorter
    item; items without words have none. Null and empty texts have no words and
    no matches. Repeated rows get equal results. Items go to the tasks in blocks of a
    bounded size; a larger benchmark takes one pass over the documents for
    each block, and the passes' spans and items are united.
    """
    tests = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    marked = None
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [(r.item_id, w) for r in rows if (w := split_words(bytes(r.text)))]
        found = annotate(docs, [F.col(text_col).cast("binary")], _searcher(docs, items, window), RESULT) \
            if marked is None else _again(marked, items, text_col, window)
        marked = found if blocks == 1 else stored(found, "contamination")
    return marked


def _searcher(docs: DataFrame, items: list, window: int):
    vocabulary: dict[bytes | None, int] = {None: 0}
    for _, item in items:
        for w in item:
            vocabulary.setdefault(w, len(vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast((items, vocabulary))

    def run(batches) -> Iterator[list]:
        items, vocabulary = shared.value

        def numbers(text: bytes | None) -> np.ndarray:
            found = split_words(text)
            return np.fromiter((vocabulary.get(w, 0) for w in found), np.int32, len(found))

        def results(held: list[list[np.ndarray]]):
            flat = [d for batch in held for d in batch]
            found = iter(search(flat, items, vocabulary, window) if items else [([], [], [])] * len(flat))
            for batch in held:
                own = [next(found) for _ in batch]
                yield [[len(d) for d in batch], [x[0] for x in own], [sorted(set(x[1])) for x in own],
                       [x[2] for x in own]]

        held, size = [], 0
        for (texts,) in batches:
            held.append([numbers(t) for t in texts.to_pylist()])
            size += sum(map(len, held[-1]))
            if size >= SHARD_WORDS:
                yield from results(held)
                held, size = [], 0
        yield from results(held)

    return run


def _again(marked: DataFrame, items: list, text_col: str, window: int) -> DataFrame:
    """Searches one more block and unites its findings with those so far."""
    both = annotate(marked, [F.col(f"row.{text_col}").cast("binary")], _searcher(marked, items, window), RESULT)
    ordered = F.sort_array(F.concat("row.spans", "spans"))
    merged = F.aggregate(ordered, F.array().cast("array<array<bigint>>"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))[1] >= s[0]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.array(
            F.try_element_at(done, F.lit(-1))[0], F.greatest(F.try_element_at(done, F.lit(-1))[1], s[1]))))
    ).otherwise(F.concat(done, F.array(s))))
    return both.select(F.col("row.row").alias("row"), "n_words", merged.alias("spans"),
                       F.sort_array(F.array_union("row.items", "items")).alias("items"),
                       F.concat("row.matches", "matches").alias("matches"))


def n_hit():
    """Words inside the covered spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def is_contaminated():
    """A twentieth of the words or more lie in benchmark windows."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows of which a twentieth or more is benchmark text."""
    return contamination(docs, benchmark, text_col).where(~is_contaminated()).select("row.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, from which items, and where."""
    docs = read_table(spark, root, "documents").select("doc_id", F.col("text").cast("binary").alias("text"))
    found = contamination(docs, read_table(spark, root, "benchmark"))
    named = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("row.doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(named, 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "matches")
