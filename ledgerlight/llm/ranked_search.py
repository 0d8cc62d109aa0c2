"""Rank documents for text queries with an index that tells which documents needn't be looked at.

``build_index`` cuts the documents into shards. In a shard they are sorted by
length and numbered, and every ``WINDOW`` numbers form a window. A term's
postings in one window are a compressed block, stored with its highest term
frequency. That and the length of the window's shortest document bound the
score of all its documents, whatever the statistics of the whole table.

``search`` takes the windows of a shard by falling bounds until they drop below
the score of the last of the best documents so far. In a window, terms whose
bounds over the whole shard together stay below that score can't lift a document
by themselves: only the others' blocks are unpacked for candidates. The bounds
of the remaining blocks then reject candidates, and a block is unpacked only
while some are left. The best documents of all shards are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.llm.common import Stored, words

WINDOW = 1024
#: A shard ends after so many bytes of text or documents; its postings must fit in a task.
SHARD_BYTES, SHARD_DOCUMENTS = 16_000_000, 65_536
#: Queries are searched for in blocks of about so many bytes of text, which every task gets.
QUERY_BYTES = 4_000_000

INDEX = """shard bigint, term string, documents bigint, tokens bigint, windows array<int>, top_frequencies array<int>,
    block_ends array<int>, blocks binary, ids array<bigint>, lengths array<bigint>"""
INDEX_ARROW = pa.schema([
    ("shard", pa.int64()), ("term", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64()),
    ("windows", pa.list_(pa.int32())), ("top_frequencies", pa.list_(pa.int32())), ("block_ends", pa.list_(pa.int32())),
    ("blocks", pa.binary()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
])


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as few bytes as each needs, seven bits in a byte, and how many bytes each takes."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        longer = values >= 1 << bits
        if not longer.any():
            break
        sizes += longer
    starts = np.cumsum(sizes) - sizes
    out = np.empty(int(sizes.sum()), np.uint8)
    for k in range(int(sizes.max(initial=0))):
        has = sizes > k
        out[starts[has] + k] = (values[has] >> 7 * k) & 127 | np.where(sizes[has] > k + 1, 128, 0)
    return out, sizes


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers of ``packed``."""
    ends = np.flatnonzero(data < 128)
    if len(ends) == len(data):
        return data.astype(np.int64)
    starts = np.concatenate([[0], ends[:-1] + 1])
    shifts = 7 * (np.arange(len(data)) - np.repeat(starts, ends - starts + 1))
    return np.add.reduceat((data & 127).astype(np.int64) << shifts, starts)


class _Shard:
    """Documents gathered for one shard, and their index rows."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids: list[int | None] = []
        self.lengths: list[int] = []
        self.terms: list[np.ndarray] = []
        self.frequencies: list[np.ndarray] = []
        self.bytes = 0

    def add(self, doc_id: int | None, text: bytes) -> None:
        found = words(text)
        counts, numbers = Counter(found), self.numbers
        self.ids.append(doc_id)
        self.lengths.append(len(found))
        self.terms.append(np.fromiter((numbers.setdefault(t, len(numbers)) for t in counts), np.int64, len(counts)))
        self.frequencies.append(np.fromiter(counts.values(), np.int64, len(counts)))
        self.bytes += len(text)

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """A row without term for the documents, then one for each term."""
        lengths = np.array(self.lengths, np.int64)
        order = np.argsort(lengths, kind="stable")
        yield pa.RecordBatch.from_pylist([{
            "shard": shard, "term": "", "documents": int((lengths > 0).sum()), "tokens": int(lengths.sum()),
            "ids": [self.ids[i] for i in order], "lengths": lengths[order],
        }], INDEX_ARROW)
        if not self.numbers:
            return
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        term, frequency = np.concatenate(self.terms), np.concatenate(self.frequencies)
        document = np.repeat(place, [len(t) for t in self.terms])
        by_term = np.argsort(term * len(order) + document)
        term, document, frequency = term[by_term], document[by_term], frequency[by_term]
        window = document // WINDOW
        first = np.flatnonzero(np.concatenate([[True], (np.diff(term) != 0) | (np.diff(window) != 0)]))
        gaps = np.diff(document, prepend=0)
        gaps[first] = document[first] % WINDOW
        data, sizes = packed(np.column_stack([gaps, frequency]).ravel())
        block_bytes = np.add.reduceat(sizes, 2 * first)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(term[first]) != 0]))
        term_bytes = np.add.reduceat(block_bytes, starts)
        ends = np.cumsum(block_bytes) - np.repeat(np.cumsum(term_bytes) - term_bytes, np.diff(starts, append=len(first)))
        offsets = pa.array(np.append(starts, len(first)).astype(np.int32))
        lists = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))
        n = len(starts)
        byte_offsets = np.concatenate([[0], np.cumsum(term_bytes)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n, shard, np.int64)),
            pa.array(list(self.numbers), pa.binary()).cast(pa.string()),
            pa.array(np.bincount(term, minlength=n)),
            pa.nulls(n, pa.int64()),
            lists(window[first]),
            lists(np.maximum.reduceat(frequency, first)),
            lists(ends),
            pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]),
            pa.nulls(n, pa.list_(pa.int64())),
            pa.nulls(n, pa.list_(pa.int64())),
        ], schema=INDEX_ARROW)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index rows of all documents: a row for each shard and term, and one without term for a shard's documents.

    Every row is a document of its own, also when ids repeat or are null; ids
    are whole numbers. Null and empty texts hold no terms. Write the index once
    before searching it.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, made = _Shard(), 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own.add(key, value.as_py() or b"")
                if own.bytes >= SHARD_BYTES or len(own.ids) >= SHARD_DOCUMENTS:
                    yield from own.rows(number + made)
                    own, made = _Shard(), made + 1
        if own.ids:
            yield from own.rows(number + made)

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("binary")).mapInArrow(index, INDEX)


class _Searcher:
    """The postings of one shard that a block of queries needs."""

    def __init__(self, rows: pa.Table, documents: int, tokens: int) -> None:
        about = rows.filter(pc.equal(rows["term"], "")).to_pylist()[0]
        self.ids = about["ids"]
        # Null ids come first among equal scores, as in Spark's order.
        self.order = np.array([-(1 << 63) if i is None else i for i in self.ids], np.int64)
        self.norms = 75 + 25 * np.array(about["lengths"], np.int64) * documents // max(tokens, 1)
        self.windows = -(-len(self.ids) // WINDOW)
        self.rows, self.bounds, self.known = {}, {}, {}
        for row in rows.filter(pc.not_equal(rows["term"], "")).select(["term", "windows", "top_frequencies", "block_ends", "blocks"]).to_pylist():
            window = np.array(row["windows"])
            bound = np.zeros(self.windows, np.int64)
            bound[window] = self.share(np.array(row["top_frequencies"], np.int64), self.norms[window * WINDOW])
            self.bounds[row["term"]] = bound
            ends = row["block_ends"]
            self.rows[row["term"]] = dict(zip(row["windows"], zip([0, *ends], ends, strict=False), strict=True)), np.frombuffer(row["blocks"], np.uint8)

    @staticmethod
    def share(frequency: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What a term adds to a score, before its weight; it grows with the frequency and falls with the length."""
        return 1_000_000_000 * frequency // (1000 * frequency + 12 * norm)

    def block(self, term: str, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the window of the documents that hold the term, and what it adds to each. Unpacked at most once."""
        found = self.known.get((term, window))
        if found is None:
            blocks, data = self.rows[term]
            start, end = blocks[window]
            numbers = unpacked(data[start:end])
            places = np.cumsum(numbers[::2])
            found = self.known[term, window] = places, self.share(numbers[1::2], self.norms[window * WINDOW + places])
        return found

    def best(self, weights: dict[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents; those of equal scores with the smaller ids."""
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        terms = [t for t in weights if t in self.rows and weights[t]]
        if not terms:
            return places, scores
        bounds = np.array([self.bounds[t] * weights[t] for t in terms])
        highest = bounds.max(axis=1)
        by_bound = np.argsort(highest)
        terms, bounds, reach = [terms[i] for i in by_bound], bounds[by_bound], np.cumsum(highest[by_bound])
        left = np.cumsum(bounds, axis=0)
        needed = 1
        for window in np.argsort(-left[-1], kind="stable").tolist():
            if left[-1, window] < needed:
                break
            essential = int(np.searchsorted(reach, needed))
            sums = np.zeros(WINDOW, np.int64)
            for i in range(essential, len(terms)):
                if bounds[i, window]:
                    at, share = self.block(terms[i], window)
                    sums[at] += weights[terms[i]] * share
            at = np.flatnonzero(sums)
            for i in range(essential - 1, -1, -1):
                at = at[sums[at] + left[i, window] >= needed]
                if not len(at):
                    break
                if bounds[i, window]:
                    others, share = self.block(terms[i], window)
                    sums[others] += weights[terms[i]] * share
            at = at[sums[at] >= needed]
            places, scores = np.concatenate([places, window * WINDOW + at]), np.concatenate([scores, sums[at]])
            if len(places) > k:
                kept = np.lexsort((self.order[places], -scores))[:k]
                places, scores = places[kept], scores[kept]
            if len(places) == k:
                needed = max(needed, int(scores.min()))
        return places, scores


def search(index: DataFrame, queries: DataFrame, k: int = 20, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    ``index`` is a written table of ``build_index``. Every row of ``queries`` is
    a query of its own. Queries without a term that some document holds have no
    rows, and documents that hold none of a query's terms are not returned.
    """
    spark = index.sparkSession
    asked = Stored(queries.select(F.monotonically_increasing_id().alias("_query"), F.col(item_id).alias("_item"), F.col(text).cast("binary").alias("_text")), "queries").df
    size = asked.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    found = [_search_part(index, asked.where(F.pmod(F.xxhash64("_query"), F.lit(parts)) == part), k) for part in range(parts)]
    hits = reduce(DataFrame.unionByName, found, spark.createDataFrame([], "_query bigint, doc_id bigint, score bigint"))
    order = Window.partitionBy("_query").orderBy(F.desc("score"), "doc_id")
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("_query", "_item"), "_query").select(F.col("_item").alias(item_id), "rank", "doc_id", "score")


def _search_part(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    counts = {q["_query"]: Counter(w.decode() for w in words(bytes(q["_text"] or b""))) for q in queries.select("_query", "_text").collect()}
    terms = index.sparkSession.createDataFrame(pa.table({"term": pa.array(sorted({"", *(t for c in counts.values() for t in c)}))}))
    needed = index.join(terms, "term", "left_semi")
    totals = {r[0]: r[1:] for r in needed.groupBy("term").agg(F.sum("documents"), F.sum("tokens")).collect()}
    documents, tokens = totals.pop("", (0, 0))
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, (n, _) in totals.items()}
    weights = {q: {t: n * weight[t] for t, n in c.items() if t in weight} for q, c in counts.items()}

    def find(rows: pa.Table) -> pa.Table:
        shard = _Searcher(rows, documents, tokens)
        query, doc_id, score = [], [], []
        for number, own in weights.items():
            places, scores = shard.best(own, k)
            query += [number] * len(places)
            doc_id += [shard.ids[p] for p in places]
            score += scores.tolist()
        return pa.table({"_query": pa.array(query, pa.int64()), "doc_id": pa.array(doc_id, pa.int64()), "score": pa.array(score, pa.int64())})

    return needed.groupBy("shard").applyInArrow(find, "_query bigint, doc_id bigint, score bigint")
