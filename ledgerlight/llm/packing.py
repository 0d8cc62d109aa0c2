"""Pack tokenized documents into as few fixed-length sequences as possible.

Only token counts matter for packing, and there are at most as many different
counts as a sequence has tokens. So a histogram of them, which stays small
however many documents there are, is packed on the driver; the plan says which
ranks of a length go where, and Spark deals the documents out by it.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.common import Stored

TOKENIZER = "word_bpe_49k.json"
CAPACITY, END_ID = 4096, 1
#: Distinct words remembered in a worker before it starts anew.
REMEMBERED = 800_000
#: Letters, digits and signs of Latin scripts, on which Python and the tokenizer agree about white space and words.
PLAIN = re.compile("[\t\n\r -~¡-¬®-įı-ſ‐-‧‰-⁞€]*")


#: How the tokenizer cuts words, as stated in its file.
WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class WordMerger:
    """Byte-pair merging of many words at once: each step merges the best-ranked pair of every word that has one."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(vocabulary[a], vocabulary[b]) for a, b in merges], np.int64)
        self.size = len(vocabulary)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([*[vocabulary[a + b] for a, b in merges], -1], np.int64)
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        signs = [chr(b if b in printable else next(others)) for b in range(256)]
        self.inner = np.array([vocabulary[c] for c in signs])
        self.final = np.array([vocabulary[c + model["end_of_word_suffix"]] for c in signs])

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; pairs that don't merge have the highest."""
        wanted = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (b >= 0), self.ranks[at], len(self.keys))

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, which must not be empty, as little-endian unsigned 32-bit numbers."""
        out = [b""] * len(words)
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        for start in range(0, len(order), 8192):
            rows = order[start : start + 8192]
            width = int(sizes[rows[-1]]) + 1
            columns = np.arange(width)
            data = np.frombuffer(b"".join([words[i].ljust(width, b"\0") for i in rows]), np.uint8).reshape(-1, width)
            ends = sizes[rows, None] - 1
            ids = np.where(columns < ends, self.inner[data], np.where(columns == ends, self.final[data], -1))
            ranks = np.concatenate([self._rank(ids[:, :-1], ids[:, 1:]), np.full((len(rows), 1), len(self.keys))], axis=1)
            while len(rows):
                place = ranks.argmin(axis=1)
                best = ranks[np.arange(len(rows)), place]
                done = best == len(self.keys)
                if done.any():
                    finished = ids[done]
                    counts = (finished >= 0).sum(axis=1)
                    blob, at = finished[finished >= 0].astype("<u4").tobytes(), 0
                    for i, n in zip(rows[done].tolist(), counts.tolist(), strict=True):
                        out[i] = blob[at : at + 4 * n]
                        at += 4 * n
                    rows, ids, ranks, place, best = (x[~done] for x in (rows, ids, ranks, place, best))
                    if not len(rows):
                        break
                each = np.arange(len(rows))
                moved = np.minimum(columns + (columns > place[:, None]), width - 1)
                ids, ranks = np.take_along_axis(ids, moved, axis=1), np.take_along_axis(ranks, moved, axis=1)
                ids[each, place] = self.merged[best]
                ranks[each, place] = self._rank(ids[each, place], ids[each, place + 1])
                before = np.maximum(place - 1, 0)
                ranks[each, before] = np.where(place > 0, self._rank(ids[each, before], ids[each, place]), ranks[each, before])
        return out


class WordTokenizer:
    """Ids of whole texts from ids of their words, as the tokenizer never joins across white space.

    Texts with signs on which Python and the tokenizer may disagree go to the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.merger = Tokenizer.from_file(path), WordMerger(path)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _exact(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        known, parts = self.known, self.parts
        if len(known) > REMEMBERED:
            known.clear()
            parts.clear()
        plain = [PLAIN.fullmatch(t) is not None and "<|" not in t for t in texts]
        words = [(t if t.isascii() else unicodedata.normalize("NFC", t)).split() if p else None for t, p in zip(texts, plain, strict=True)]
        cut = {w: WORD_PARTS.findall(w.lower()) for w in set().union(*filter(None, words)).difference(known)}
        fresh = list(set().union(*cut.values()).difference(parts))
        parts.update(zip(fresh, self.merger.encode([p.encode() for p in fresh]), strict=True))
        known.update((w, b"".join([parts[p] for p in found])) for w, found in cut.items())
        return [self._exact(t) if own is None else b"".join([known[w] for w in own]) for t, own in zip(texts, words, strict=True)]


@lru_cache(2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _encoded(tokenizer: WordTokenizer, texts: pa.Array) -> Iterator[bytes]:
    """Ids of each text, tokenized in groups of about 4 million characters; null texts are empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size > 4_000_000:
            yield from tokenizer.encode(group)
            group, size = [], 0
    yield from tokenizer.encode(group)


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text",
    capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = True,
) -> DataFrame:
    """Tokenize whole texts, each ended by ``end_id``, and cut those longer than ``capacity``.

    One row per piece: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers) and, if asked for,
    ``ids``. Null and empty texts have one piece with the end id alone.
    ``tokenizer`` is a file that every executor can read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    kind = docs.schema[key].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    rows_of = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shape = f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokenizer(path)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            taken, rows, ids, size = [], [], [], 0

            def flush():
                columns = [keys.take(pa.array(taken, pa.int64()))]
                numbers = np.array(rows, np.int64).reshape(-1, 4).T
                columns += [pa.array(n, t) for n, t in zip(numbers, (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                if with_ids:
                    offsets = np.concatenate([[0], np.cumsum(numbers[2])]).astype(np.int32)
                    values = np.frombuffer(b"".join(ids), "<i4")
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)))
                return pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

            for i, data in enumerate(_encoded(own, texts)):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    taken.append(i)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(part)
                        size += len(part)
                if size > 8_000_000:
                    yield flush()
                    taken, rows, ids, size = [], [], [], 0
            yield flush()

    return rows_of.mapInArrow(cut, shape).withColumnRenamed("key", key)


def reduce_dominant(counts: dict[int, int], capacity: int) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Fix small sets of lengths that no other choice can beat; return them with how often, and what is left.

    For each length, longest first, a set with it is fixed if it dominates
    every other set that could share its sequence: the others' items can then
    be swapped for items of the set at no loss. This holds for the length by
    itself if nothing fits beside it, with the longest length that fits if that
    fills the sequence, if no two fit beside it, or if no two that fit are
    together longer; and with the best two if no three fit beside it and no
    other two could hold a longer second one. Taking items away keeps all of
    these true, so a set is fixed as often as its lengths last.
    """
    left = {size: n for size, n in counts.items() if n}
    sizes = sorted(left)
    fixed: list[tuple[tuple[int, ...], int]] = []

    def fix(items: tuple[int, ...]) -> None:
        times = min(left[s] // items.count(s) for s in set(items))
        fixed.append((items, times))
        for s in items:
            left[s] -= times
            if not left[s]:
                del left[s]
                sizes.remove(s)

    def smallest(n: int, without: int) -> list[int]:
        """The ``n`` smallest items, one item of length ``without`` being taken."""
        out: list[int] = []
        for s in sizes:
            out += [s] * min(n - len(out), left[s] - (s == without))
            if len(out) >= n:
                break
        return out

    def fitting(room: int, taken: tuple[int, ...]) -> int:
        """The longest length of at most ``room`` with an item that isn't taken, or 0."""
        at = bisect_right(sizes, room) - 1
        while at >= 0 and left[sizes[at]] <= taken.count(sizes[at]):
            at -= 1
        return sizes[at] if at >= 0 else 0

    for size in sorted(counts, reverse=True):
        while left.get(size):
            room = capacity - size
            best = fitting(room, (size,))
            low = smallest(3, size)
            if not best:
                fix((size,))
            elif best == room or len(low) < 2 or low[0] + low[1] > room:
                fix((size, best))
            elif len(low) < 3 or sum(low) > room:
                # At most two fit. The longest two that fit together, by either choice of the longer one.
                second = fitting(room - best, (size, best))
                longest_pair = max((a + fitting(room - a, (size, a)) for a in sizes if a <= room - low[0] and fitting(room - a, (size, a))), default=0)
                above = [s for s in sizes if s > second for _ in range(min(2, left[s] - (s == size)))][:2]
                if best >= longest_pair:
                    fix((size, best))
                elif second and (len(above) < 2 or sum(above) > room):
                    fix((size, best, second))
                else:
                    break
            else:
                break
    return fixed, left


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Best-fit decreasing over a histogram: groups of equally filled sequences as ([(length, copies)], how many)."""
    groups: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}
    rooms: list[int] = []

    def put(room: int, items: list[tuple[int, int]], n: int) -> None:
        if n:
            if room not in groups:
                insort(rooms, room)
            groups.setdefault(room, []).append((items, n))

    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            at = bisect_right(rooms, size - 1)
            if at < len(rooms):
                room = rooms[at]
                items, bins = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, items, bins = capacity, [], -(-n // (capacity // size))
            copies = room // size
            full = min(bins, n // copies)
            rest = min(n - full * copies, copies) if full < bins else 0
            put(room - copies * size, [*items, (size, copies)], full)
            if rest:
                put(room - rest * size, [*items, (size, rest)], 1)
            put(room, items, bins - full - bool(rest))
            n -= full * copies + rest
    return [group for found in groups.values() for group in found]


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go: ``n`` sequences from ``sequence`` on take ``copies`` each, by rank, at ``offset``.

    The plan's size depends on the capacity alone, not on the counts.
    """
    fixed, left = reduce_dominant(counts, capacity)
    groups = [([(s, items.count(s)) for s in dict.fromkeys(items)], n) for items, n in fixed] + best_fit(left, capacity)
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for items, n in groups:
        offset = 0
        for size, copies in items:
            rows.append((size, ranks.get(size, 0), copies, sequence, offset))
            ranks[size] = ranks.get(size, 0) + copies * n
            offset += size * copies
        sequence += n
    return pd.DataFrame(rows, columns=["length", "rank", "copies", "sequence", "offset"]).sort_values(["length", "rank"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces; columns of these names are replaced.

    Pieces of one length are interchangeable, so each gets a rank within its
    length: ranks within small shares of the table first, then each share's
    place in the whole, so that no length has to meet in one task. An empty
    table gives no rows.
    """
    spark = pieces.sparkSession
    total = pieces.count()
    shares = max(1, total // 50_000)
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64(key, "piece"), F.lit(shares)))
    per_share = dealt.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_share.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if any(size < 1 or size > capacity for size in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan = packing_plan(counts, capacity)
    step = np.int64(total + 1)
    table = spark.sparkContext.broadcast(
        (plan["length"].to_numpy(np.int64) * step + plan["rank"].to_numpy(np.int64), *[plan[c].to_numpy(np.int64) for c in ("rank", "copies", "sequence", "offset")])
    )

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, ranks, copies, sequences, offsets = table.value
        size, own = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = np.searchsorted(keys, size * step + own, side="right") - 1
        index = own - ranks[row]
        return pd.DataFrame({"sequence_id": sequences[row] + index // copies[row], "offset": offsets[row] + index % copies[row] * size})

    before = per_share.selectExpr("length", "_share", "sum(n) over (partition by length order by _share) - n as _before")
    ranked = dealt.selectExpr("*", f"row_number() over (partition by length, _share order by `{key}`, piece) - 1 as _rank")
    return (
        ranked.join(before, ["length", "_share"])
        .withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
        .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
        .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenize, cut and pack all documents: the rows of ``token_pieces`` with ``sequence_id`` and ``offset``."""
    return pack_pieces(Stored(token_pieces(docs, tokenizer, key, text, with_ids=with_ids), "pieces").df, key=key)
