"""Align the tokens of two tokenizers on the same text.

Where a token of each ends at the same byte, the text can be cut for both. The
cuts are found by divide and conquer: take a common end near the middle of an
interval, by bisecting the one side's ends for the other's, and go on with both
halves; intervals without a common end inside are the groups of tokens that
belong together. All intervals of many texts are halved at once.

Two tokens that end together are linked, and the shorter one's bytes are then
the end of the longer one's. So the vocabularies alone say which pairs can be
linked: at most as many as their tokens have bytes. ``link_strength`` counts
the links of each pair over all texts and may hand that table to every task.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.common import text_slices

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How text is split before byte pairs are merged: contractions, words, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"
#: Texts are aligned in slices of about this many bytes, whose ends stay in the processor's cache.
SLICE = 400_000
LONG = 100_000
LONG_SPACE = re.compile(rf"\s{{{LONG}}}")
ADDED = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "groups": "string", "links": "array<int>"}


def vocabulary_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids by bytes; byte-level entries write printable Latin-1 characters as they are, the other bytes from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte[c] for c in entry): i for entry, i in vocabulary.items()}


class TokenPair:
    """A byte-level tokenizer (A), a SentencePiece one (B), and the pairs of their tokens that can end together."""

    def __init__(self, vocabulary: str, model: str) -> None:
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        with open(vocabulary, encoding="utf-8") as file:
            about = json.load(file)
        special = {t["content"] for t in about["added_tokens"]}
        ranks = vocabulary_bytes({t: i for t, i in about["model"]["vocab"].items() if t not in special})
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow_a = Tokenizer.from_file(vocabulary)
        self.slow_a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) or self.b.is_unknown(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in side], np.int64) for side in (self.bytes_a, self.bytes_b))
        self.is_byte = np.array([self.b.is_byte(i) for i in range(len(pieces))], np.int64)
        # Where the numbers of links start that end a token of A, and behind them those that end a longer token of B.
        self.ended_a = np.cumsum(self.lengths_a + 1) - self.lengths_a - 1
        self.ended_b = np.cumsum(self.lengths_b) - self.lengths_b + (self.lengths_a + 1).sum()
        # Each id as text, followed by what may stand behind it: another token of the group, or its end.
        self.texts = [f"{i}{end}" for side, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for end in ends for i in range(len(side))]

    def link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A number for each pair of ids that end together, from the longer token and the length of the other.

        A byte can be a character's piece too, so byte pieces have numbers of their own.
        """
        short_b = self.lengths_b[b] * (1 - self.is_byte[b])
        return np.where(self.lengths_a[a] >= self.lengths_b[b], self.ended_a[a] + short_b, self.ended_b[b] + self.lengths_a[a]).astype(np.int32)

    def linkable(self) -> np.ndarray:
        """All pairs of ids of which one's bytes are the end of the other's, in two rows."""
        ids_a, ids_b = defaultdict(list), defaultdict(list)
        for side, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b)):
            for i, token in enumerate(side):
                if token:
                    ids[token].append(i)
        found = {(a, b) for token, own in ids_a.items() for n in range(len(token)) for b in ids_b.get(token[n:], ()) for a in own}
        found |= {(a, b) for token, own in ids_b.items() for n in range(len(token)) for a in ids_a.get(token[n:], ()) for b in own}
        return np.array(sorted(found), np.int64).T

    def ids_a(self, text: str) -> np.ndarray:
        """A's ids of a text. The splitting pattern fails on very long white space, which the slower library takes."""
        if len(text) > LONG and LONG_SPACE.search(text):
            return np.array(self.slow_a.encode(text, add_special_tokens=False).ids, np.int64)
        return self.a.encode_to_numpy(text).astype(np.int64)

    def align(self, texts: list[str]) -> dict[str, list]:
        """The values of ``ADDED`` for each text."""
        ids_a, ids_b = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            # A can write any bytes, B not a text with its own sign for spaces.
            same = text and b"".join(map(self.bytes_b.__getitem__, b)) == b" " + text.encode()
            ids_a.append(self.ids_a(" " + text) if same else np.zeros(0, np.int64))
            ids_b.append(np.array(b if same else [], np.int64))
        of_a, of_b = (np.concatenate([[0], np.cumsum([len(i) for i in ids])]) for ids in (ids_a, ids_b))
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        cuts_a, cuts_b = common_cuts(np.cumsum(self.lengths_a[a]).astype(np.int32), np.cumsum(self.lengths_b[b]).astype(np.int32), of_a, of_b)
        links = self.link(a[cuts_a - 1], b[cuts_b - 1])

        # In the written order, a group's A tokens follow all tokens of the groups before, then come its B tokens.
        sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cuts_a - 1] = last_b[cuts_b - 1] = 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(cuts_b - sizes_b, sizes_a)] = a + last_a * len(self.bytes_a)
        order[np.arange(len(b)) + np.repeat(cuts_a, sizes_b)] = b + 2 * len(self.bytes_a) + last_b * len(self.bytes_b)
        ends, strings = (of_a + of_b).tolist(), self.texts
        groups = ["".join([strings[i] for i in order[s:e].tolist()])[:-1] for s, e in zip(ends, ends[1:], strict=False)]
        of_group = np.searchsorted(cuts_a, of_a, side="right")
        return {
            "n_a": np.diff(of_a), "n_b": np.diff(of_b), "n_groups": np.diff(of_group), "groups": groups,
            "links": pa.ListArray.from_arrays(pa.array(of_group.astype(np.int32)), pa.array(links)),
        }


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of A and of B stand before each common end.

    The ends count on over all texts; ``of_a`` and ``of_b`` say where each
    text's tokens start, and each text's last tokens end together.
    """
    some = np.diff(of_a) > 0
    from_a, to_a, from_b, to_b = of_a[:-1][some], of_a[1:][some], of_b[:-1][some], of_b[1:][some]
    done_a, done_b = [], []
    while True:
        # With a single token on a side there is nothing left to cut.
        leaf = (to_a - from_a == 1) | (to_b - from_b == 1)
        done_a.append(to_a[leaf])
        done_b.append(to_b[leaf])
        from_a, to_a, from_b, to_b = from_a[~leaf], to_a[~leaf], from_b[~leaf], to_b[~leaf]
        if not len(to_a):
            return np.sort(np.concatenate(done_a)), np.sort(np.concatenate(done_b))
        at_a, at_b = _near_middle(ends_a, ends_b, from_a, to_a, from_b)
        cut = at_a >= 0
        done_a.append(to_a[~cut])
        done_b.append(to_b[~cut])
        at_a, at_b = at_a[cut] + 1, at_b[cut] + 1
        from_a, to_a = np.concatenate([from_a[cut], at_a]), np.concatenate([at_a, to_a[cut]])
        from_b, to_b = np.concatenate([from_b[cut], at_b]), np.concatenate([at_b, to_b[cut]])


def _near_middle(ends_a: np.ndarray, ends_b: np.ndarray, from_a: np.ndarray, to_a: np.ndarray, from_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each interval the tokens of A and B before its end that end together nearest to its middle; -1 where none do.

    From A's middle token, the next end of B is looked up, from there the next
    of A, and so on until both are the same; first to the right, then to the left.
    """
    found_a, found_b = np.full(len(to_a), -1), np.full(len(to_a), -1)
    middle = (from_a + to_a - 2) // 2
    todo, a = np.arange(len(to_a)), middle
    while len(todo):
        inside = a < to_a[todo] - 1
        todo, a = todo[inside], a[inside]
        b = np.searchsorted(ends_b, ends_a[a])
        same = ends_b[b] == ends_a[a]
        found_a[todo[same]], found_b[todo[same]] = a[same], b[same]
        todo, a = todo[~same], np.searchsorted(ends_a, ends_b[b[~same]])
    todo = np.flatnonzero(found_a < 0)
    a = middle[todo] - 1
    while len(todo):
        inside = a >= from_a[todo]
        todo, a = todo[inside], a[inside]
        b = np.searchsorted(ends_b, ends_a[a], side="right") - 1
        inside = b >= from_b[todo]
        todo, a, b = todo[inside], a[inside], b[inside]
        same = ends_b[b] == ends_a[a]
        found_a[todo[same]], found_b[todo[same]] = a[same], b[same]
        todo, a = todo[~same], np.searchsorted(ends_a, ends_b[b[~same]], side="right") - 1
    return found_a, found_b


@lru_cache(2)
def token_pair(vocabulary: str, model: str) -> TokenPair:
    """One pair of tokenizers per process."""
    return TokenPair(vocabulary, model)


def _files(folder: str | None) -> tuple[str, str]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL)


def align_tokens(docs: DataFrame, folder: str | None = None, text: str = "text") -> DataFrame:
    """Every row's other columns with the groups of tokens that both tokenizers cut alike.

    A reads the text behind a space, B adds that space itself. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``: the ids of A and of B in each group. ``links`` holds
    a number for each two tokens that end together; ``link_counts`` says which.
    Columns of the same names are replaced. Null and empty texts, and those that
    a tokenizer can't give back unchanged, have no tokens. ``folder`` holds both
    tokenizers' files and must be readable by every executor; by default it is
    TOKENIZER_DIR.
    """
    files = _files(folder)
    rest = [c for c in docs.columns if c not in (text, *ADDED)]
    shape = docs.select(*rest, *[F.lit(None).cast(kind).alias(c) for c, kind in ADDED.items()]).schema

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(*files)
        for batch in batches:
            for first, last, _, _ in text_slices(batch, "_text", SLICE):
                found = pair.align([t or "" for t in batch.column("_text").slice(first, last - first).to_pylist()])
                own = [batch.column(c).slice(first, last - first) for c in rest]
                yield pa.RecordBatch.from_arrays(own + [v if isinstance(v, pa.Array) else pa.array(v) for v in found.values()], [*rest, *found])

    return docs.select(*rest, F.col(text).alias("_text")).mapInArrow(align, shape)


def link_counts(aligned: DataFrame, folder: str | None = None) -> DataFrame:
    """How many links over all texts hold each pair of ids: ``a_id``, ``b_id``, ``link`` (its number) and ``count``."""
    pair = token_pair(*_files(folder))
    a, b = pair.linkable()
    table = {"link": pair.link(a, b), "a_id": a.astype(np.int32), "b_id": b.astype(np.int32)}
    numbers = aligned.sparkSession.createDataFrame(pa.table({name: pa.array(values) for name, values in table.items()}))
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    return numbers.join(counts, "link")


def link_strength(aligned: DataFrame, folder: str | None = None) -> DataFrame:
    """``aligned`` with how common its links are over all its rows, in place of the links.

    ``n_links`` is their number, ``n_best`` that of links to which no other is
    preferred for the same id of B, and ``count_sum`` adds up their counts.
    ``aligned`` is read twice and should be a written table.
    """
    counted = link_counts(aligned, folder).select("link", "b_id", "count").toArrow()
    link, b_id, found = (counted[c].to_numpy() for c in counted.column_names)
    size = int(link.max(initial=-1)) + 1
    counts, best = np.zeros(size, np.int64), np.zeros(size, bool)
    highest = np.zeros(int(b_id.max(initial=-1)) + 1, np.int64)
    np.maximum.at(highest, b_id, found)
    counts[link], best[link] = found, found == highest[b_id]
    shared = aligned.sparkSession.sparkContext.broadcast((counts, best))
    added = ["n_links", "n_best", "count_sum"]
    rest = [c for c in aligned.columns if c not in ("links", *added)]
    shape = aligned.select(*rest, *[F.lit(None).cast("bigint").alias(c) for c in added]).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            lists = batch.column("links")
            links, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(v[links])])[offsets] for v in (counts, best)] if len(links) else [0 * offsets] * 2
            values = [np.diff(offsets), np.diff(sums[1]), np.diff(sums[0])]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in rest] + [pa.array(v.astype(np.int64)) for v in values], [*rest, *added])

    return aligned.select(*rest, "links").mapInArrow(add, shape)
