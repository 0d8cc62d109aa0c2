"""Find long byte strings that stand more than once in a corpus, by merging sorted suffixes.

Sorting every suffix of a corpus is out of reach, and not needed. Each string
of the length asked for has an anchor: the place in its first bytes where the hash of
the next eight is lowest. Equal strings have the same anchor, so only suffixes
that start at anchors are compared, each with the text around it that its
strings cover. Of those, only suffixes whose first bytes occur again elsewhere
(by a count of hashes) are exchanged.

Tasks sort their suffixes into runs and write each one without the prefix that
it shares with the one before. A loser tree merges the runs. It knows how much
each contender shares with the last winner, so it never compares those bytes
again, and it yields the common prefixes of neighbours, which show what repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.common import SpanHash, Stored, likely_in, text_slices

#: Bytes in a string that must not repeat, unless another length is asked for.
SPAN = 400
#: Low bits that hold a place while anchors are looked for; texts may have up to 2**28 bytes.
PLACE_BITS = 28
#: Bytes of suffixes that a task sorts into one run, and that one merge takes in.
RUN_BYTES, MERGE_BYTES = 48_000_000, 32_000_000
#: Groups of up to this many different suffixes are compared pair by pair, others through hashes of their strings.
PAIRED = 8
#: Suffixes of a larger group that are looked at together, to tell which of their strings can repeat at all.
TOGETHER = 4096


def anchor_places(span: int) -> int:
    """How many places the anchor of a string may take: a power of two that leaves over a third of the string behind them."""
    return 1 << (span * 2 // 3).bit_length() - 1


def anchors(data: np.ndarray, offsets: np.ndarray, span: int = SPAN) -> tuple[np.ndarray, ...]:
    """Row, anchor, and first and last start of the strings that have it, as offsets into ``data``."""
    if len(data) >= 1 << PLACE_BITS:
        raise ValueError(f"a text of {len(data)} bytes is too long: places have {PLACE_BITS} bits")
    if len(data) < span:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    mask = np.uint64((1 << PLACE_BITS) - 1)
    eights = np.ndarray((len(data) - 7,), "<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    lowest = (eights * np.uint64(0x9E3779B97F4A7C15)) & ~mask | np.arange(len(eights), dtype=np.uint64)
    width = 1
    while width < anchor_places(span):
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    rows, places, firsts, lasts = [], [], [], []
    for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if end - start < span:
            continue
        place = (lowest[start : end - span + 1] & mask).astype(np.int64)
        cut = np.flatnonzero(place[1:] != place[:-1]) + 1
        first = np.concatenate([[0], cut])
        rows.append(np.full(len(first), row))
        places.append(place[first])
        firsts.append(first + start)
        lasts.append(np.concatenate([cut, [len(place)]]) - 1 + start)
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, places, firsts, lasts))


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share at least ``known`` bytes."""
    most, step = min(len(a), len(b)), 16
    while known < most and a[known : known + step] == b[known : known + step]:
        known = min(known + step, most)
        step *= 2
    while step > 1 and known < most:
        step //= 2
        if a[known : known + step] == b[known : known + step]:
            known = min(known + step, most)
    return known


class LoserTree:
    """Merge sorted runs of (bytes shared with the one before, the other bytes, payload).

    Yields (bytes shared with the one before, whole string, payload) in order.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes, object]]]) -> None:
        self.runs = runs
        self.now: list[bytes | None] = [b""] * len(runs)
        self.payload: list[object] = [None] * len(runs)
        self.shared = [0] * len(runs)
        for i in range(len(runs)):
            self._step(i)
        self.losers = [-1] * len(runs)
        self.winner = self._build(1) if runs else -1

    def _step(self, i: int) -> None:
        shared, rest, self.payload[i] = next(self.runs[i], (0, None, None))
        self.now[i] = None if rest is None else self.now[i][:shared] + rest
        self.shared[i] = shared

    def _build(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        winner, self.losers[node] = self._play(self._build(2 * node), self._build(2 * node + 1))
        return winner

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser. What each shares with the last winner decides; only if it is equal, further bytes do."""
        x, y = self.now[a], self.now[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if self.shared[a] != self.shared[b]:
            return (a, b) if self.shared[a] > self.shared[b] else (b, a)
        same = common_prefix(x, y, self.shared[a])
        winner, loser = (a, b) if x[same : same + 1] <= y[same : same + 1] else (b, a)
        self.shared[loser] = same
        return winner, loser

    def __iter__(self) -> Iterator[tuple[int, bytes, object]]:
        while self.winner >= 0 and self.now[self.winner] is not None:
            top = self.winner
            yield self.shared[top], self.now[top], self.payload[top]
            self._step(top)
            node = (top + len(self.runs)) // 2
            while node:
                top, self.losers[node] = self._play(top, self.losers[node])
                node //= 2
            self.winner = top


def front_coded(entries: list[tuple[bytes, object, int]]) -> tuple[list[int], list[bytes], list[list], list[list[int]]]:
    """Sort (string, key, place) into a run: shared lengths, other bytes, and keys and places of each distinct string."""
    entries.sort(key=lambda e: e[0])
    shared, rest, keys, places, last = [], [], [], [], None
    for string, key, place in entries:
        if string == last:
            keys[-1].append(key)
            places[-1].append(place)
            continue
        same = common_prefix(last, string) if last is not None else 0
        shared.append(same)
        rest.append(string[same:])
        keys.append([key])
        places.append([place])
        last = string
    return shared, rest, keys, places


def _runs(merges: int, span: int) -> Callable:
    """Cut suffixes out of texts and write them as sorted runs, one for each merge that takes part."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries: dict[int, list] = {}
        size = 0

        def flush():
            coded = [front_coded(e) for e in entries.values()]
            kind = pa.list_(key_type)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(list(entries), pa.int32()),
                    pa.array([c[0] for c in coded], pa.list_(pa.int32())),
                    pa.array([c[1] for c in coded], pa.list_(pa.binary())),
                    pa.array([c[2] for c in coded], pa.list_(kind)),
                    pa.array([c[3] for c in coded], pa.list_(pa.list_(pa.int32()))),
                ],
                ["merge", "shared", "rest", "keys", "places"],
            )

        for batch in batches:
            key_type = batch.column(0).type
            for key, text, found in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                key, data = key.as_py(), text.as_py()
                for a in found.as_py():
                    right, left = data[a["place"] : a["last"] + span], data[a["first"] : a["place"]][::-1]
                    string = right + left + len(right).to_bytes(2, "big") + len(left).to_bytes(2, "big")
                    entries.setdefault(a["prefix"] % merges, []).append((string, key, a["place"]))
                    size += len(string) + 100
                if size > RUN_BYTES:
                    yield flush()
                    entries, size = {}, 0
        if entries:
            yield flush()

    return write


class _Suffix:
    """A distinct suffix with the text around it: bytes from the anchor on, and those before it, last first."""

    def __init__(self, string: bytes, shared: int) -> None:
        self.shared = shared
        size = int.from_bytes(string[-4:-2], "big")
        self.right, self.left = string[:size], string[size:-4]
        self.keys: list = []
        self.places: list[int] = []


def _repeats(key_type: pa.DataType, span: int) -> Callable:
    """Merge the runs of a group and say what repeats: covered bytes, or strings still to be counted by hash."""

    def merge(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in ("shared", "rest", "keys", "places")]
        runs = [iter(list(zip(s, r, zip(k, p, strict=True), strict=True))) for s, r, k, p in zip(*columns, strict=True)]
        del columns
        out: list[tuple] = []

        def cover(s: _Suffix, left: int, right: int) -> None:
            out.extend((k, p - left, p + right, None, None, False) for k, p in zip(s.keys, s.places, strict=True))

        def pairwise(group: list[_Suffix]) -> None:
            for s in group:
                if len(s.keys) > 1:
                    cover(s, len(s.left), len(s.right))
                    continue
                for other in group:
                    if other is not s:
                        right, left = common_prefix(s.right, other.right), common_prefix(s.left, other.left)
                        if left + right >= span:
                            cover(s, left, right)

        def strings(s: _Suffix, left: int, right: int) -> None:
            """Strings within so many bytes before and after the anchor by two hashes, to be counted over the whole group."""
            alone = len(s.keys) == 1
            if not alone:
                cover(s, len(s.left), len(s.right))
            if left + right < span:
                return
            data = np.frombuffer(s.left[:left][::-1] + s.right[:right], np.uint8)
            starts = np.arange(len(data) - span + 1)
            first, second = (SpanHash(data, b)(starts, starts + span).view(np.int64).tolist() for b in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))
            for i, a, b in zip(range(s.places[0] - left, s.places[0] + 1), first, second, strict=False):
                out.append((s.keys[0] if alone else None, i, i + span, a, b, not alone))

        def hashed(group: list[_Suffix], after: int, whole: bool) -> None:
            """A string repeats only as far as its suffix agrees with a neighbour: after the anchor in this order, before it in that of the left sides."""
            reach = [s.shared for s in group[1:]] + [after]
            lefts = [len(s.left) for s in group]
            if whole:
                order = sorted(range(len(group)), key=lambda i: group[i].left)
                near = [common_prefix(group[i].left, group[j].left) for i, j in zip(order, order[1:], strict=False)]
                for i, a, b in zip(order, [0, *near], [*near, 0], strict=True):
                    lefts[i] = max(a, b)
            for s, left, right in zip(group, lefts, reach, strict=True):
                strings(s, left, min(max(s.shared, right), len(s.right)))

        def finish(group: list[_Suffix], whole: bool, after: int = 0) -> None:
            if whole and len(group) <= PAIRED:
                pairwise(group)
            else:
                hashed(group, after, whole)

        group: list[_Suffix] = []
        whole, last = True, b""
        for shared, string, (keys, places) in LoserTree(runs):
            if not group or shared < len(string) or len(string) != len(last):
                if shared < span - anchor_places(span) + 1:
                    finish(group, whole)
                    group, whole = [], True
                elif len(group) == TOGETHER:
                    finish(group, False, shared)
                    group, whole = [], False
                group.append(_Suffix(string, shared))
            last = string
            group[-1].keys += keys
            group[-1].places += places
        finish(group, whole)
        columns = list(zip(*out, strict=True)) or [[]] * 6
        kinds = (key_type, pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["key", "start", "end", "h1", "h2", "several"])

    return merge


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN) -> DataFrame:
    """``key`` and ``spans``: the maximal runs of bytes covered by strings of ``span`` bytes that also start elsewhere.

    Texts are compared as UTF-8, whole, with themselves as well; strings don't
    cross from one text to the next. Spans are structs of start and end
    (exclusive), in order. Documents without any, null and empty texts have no
    row. Keys must be unique. Texts must have fewer than 2**28 bytes.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch):
                row, place, start, end = anchors(data, offsets, span)
                prefix = SpanHash(data)(place, place + span - anchor_places(span) + 1).view(np.int64) if len(row) else place
                inside = [pa.array((x - offsets[row]).astype(np.int32)) for x in (place, start, end)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + first)), pa.array(prefix), *inside], ["key", "prefix", "place", "first", "last"]
                )

    found = Stored(rows.mapInArrow(find, f"key {kind}, prefix bigint, place int, first int, last int"), "anchors")
    # Stored, so that the join below deals out its rows itself and a prefix with very many of them is split.
    twice = Stored(found.df.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("prefix"), "twice")
    per_doc = Stored(
        found.df.join(twice.df, "prefix").groupBy("key").agg(F.collect_list(F.struct("prefix", "place", "first", "last")).alias("found")), "shared"
    )
    found.drop()
    twice.drop()
    suffixes = per_doc.df.agg(F.sum(F.size("found"))).first()[0] or 0
    merges = 1 + suffixes * (span + anchor_places(span)) // MERGE_BYTES
    runs = likely_in(rows, "key", per_doc.df).join(per_doc.df, "key").mapInArrow(
        _runs(merges, span), f"merge int, shared array<int>, rest array<binary>, keys array<array<{kind}>>, places array<array<int>>"
    )
    from pyspark.sql.pandas.types import to_arrow_type

    merged = Stored(
        runs.groupBy("merge").applyInArrow(
            _repeats(to_arrow_type(docs.schema[key].dataType), span), f"key {kind}, start int, end int, h1 bigint, h2 bigint, several boolean"
        ),
        "repeats",
    )
    counted = merged.df.where("h1 is not null")
    again = counted.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.max("several").alias("s")).where("n > 1 or s").select("h1", "h2")
    covered = merged.df.where("h1 is null").select("key", "start", "end").unionByName(
        counted.where("key is not null").join(again, ["h1", "h2"]).select("key", "start", "end")
    )
    joined = F.expr(
        """aggregate(array_sort(collect_set(struct(start, end))), cast(array() as array<struct<start:int,end:int>>),
             (a, s) -> if(size(a) > 0 and s.start <= element_at(a, -1).end,
               concat(slice(a, 1, size(a) - 1), array(struct(element_at(a, -1).start as start, greatest(element_at(a, -1).end, s.end) as end))),
               concat(a, array(struct(s.start as start, s.end as end)))))"""
    )
    spans = Stored(covered.groupBy(F.col("key").alias(key)).agg(joined.alias("spans")), "spans")
    for table in (per_doc, merged):
        table.drop()
    return spans.df


def without_spans(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside ``spans``, as binary; all of them where ``spans`` is null."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("out"))
    step = lambda a, s: F.struct(s["end"].alias("at"), F.concat(a["out"], F.substring(data, a["at"] + 1, s["start"] - a["at"])).alias("out"))
    rest = lambda a: F.concat(a["out"], F.substring(data, a["at"] + 1, F.octet_length(data)))
    return F.when(spans.isNull(), data).otherwise(F.aggregate(spans, start, step, rest))


def on_characters(text: Column, spans: Column) -> Column:
    """``spans`` drawn in where they cut through a character, so that what is left is valid UTF-8."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    inside = lambda at: F.hex(F.substring(data, at + 1, F.lit(1))).between("80", "BF")
    after = lambda at: at + F.when(~inside(at), 0).when(~inside(at + 1), 1).when(~inside(at + 2), 2).otherwise(3)
    before = lambda at: at - F.when(~inside(at), 0).when(~inside(at - 1), 1).when(~inside(at - 2), 2).otherwise(3)
    return F.transform(spans, lambda s: F.struct(after(s["start"]).alias("start"), before(s["end"]).alias("end")))
