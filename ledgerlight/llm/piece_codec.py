"""Encode texts with a merge-type SentencePiece model, and decode them, exactly as the library does.

Merging picks the best-ranked pair of neighbours again and again. The same
result is found from left to right: take the longest piece that starts here and
go on, as long as each two neighbouring pieces come out unchanged when their
text is merged by itself; where no piece fits, step back and try a shorter one.
Places that led nowhere are marked, so that none is tried twice.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: A space belongs to what follows. Pieces never cross from a character to a space or a line end.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
#: Distinct chunks remembered in a worker before it starts anew.
REMEMBERED = 800_000


class PieceCodec:
    """The pieces of a model with their ranks. Models with a normalisation table or whitespace as suffix aren't supported."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto.FromString(SentencePieceProcessor(model_file=path).serialized_model_proto())
        normalizer, trainer = model.normalizer_spec, model.trainer_spec
        if trainer.model_type != 2 or normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix:
            raise ValueError("not a merge-type model with plain text normalisation")
        self.prefix = SPACE if normalizer.add_dummy_prefix else ""
        kinds = model.SentencePiece
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        if any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids) or len(self.bytes) != 256:
            raise ValueError("the model's pieces cross words, or it lacks byte pieces")
        self.texts = [p.piece.encode().replace(SPACE.encode(), b" ") if p.type == kinds.NORMAL else b"" for p in model.pieces]
        self.texts[self.unknown] = " ⁇ ".encode()
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.is_byte = np.zeros(len(self.texts), bool)
        self.is_byte[list(self.bytes.values())] = True
        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            self.matcher.add_word(piece, len(piece))
        self.matcher.make_automaton()
        #: For each piece the next shorter one that it starts with; single characters have none.
        self.shorter = {
            p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.ids), p[0]) for p in self.ids if len(p) > 1
        }
        self.known: dict[str, tuple[int, ...]] = {}
        self.fitting: dict[tuple[str, str], bool] = {}

    def fits(self, a: str, b: str) -> bool:
        """Whether two neighbouring pieces come out unchanged when their text is merged by itself."""
        found = self.merged(a + b) == [a, b]
        if len(self.fitting) > REMEMBERED:
            self.fitting.clear()
        self.fitting[a, b] = found
        return found

    def merged(self, text: str) -> list[str]:
        """Pieces by merging alone: always the pair with the best score, of equal ones the leftmost."""
        if len(text) > 40:
            return self._merged_long(text)
        symbols, scores = list(text), self.scores
        ranks = [scores.get(a + b) for a, b in zip(symbols, symbols[1:], strict=False)]
        while True:
            best = max((r for r in ranks if r is not None), default=None)
            if best is None:
                return symbols
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = scores.get(symbols[i] + symbols[i + 1])
            if i:
                ranks[i - 1] = scores.get(symbols[i - 1] + symbols[i])

    def _merged_long(self, text: str) -> list[str]:
        """The same with a queue, for texts in which looking at every pair again would take long."""
        symbols, after = list(text), list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(symbols) and (score := self.scores.get(symbols[left] + symbols[right])) is not None:
                heapq.heappush(queue, (-score, left, symbols[left] + symbols[right]))

        for i in range(len(symbols) - 1):
            offer(i)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[right] < len(symbols):
                before[after[right]] = left
            if before[left] >= 0:
                offer(before[left])
            offer(left)
        return [s for s in symbols if s]

    def pieces(self, text: str) -> list[str]:
        """Pieces of a chunk by longest matches and steps back."""
        longest = [1] * len(text)
        for end, size in self.matcher.iter(text):
            longest[end - size + 1] = size
        shorter, fitting = self.shorter, self.fitting
        failed = bytearray(len(text) + 1)
        out: list[str] = []
        at, last = 0, None
        while at < len(text):
            piece = text[at : at + longest[at]]
            while failed[at + len(piece)] or (
                last is not None and not (fitting[last, piece] if (last, piece) in fitting else self.fits(last, piece))
            ):
                piece = shorter.get(piece)
                while piece is None:
                    if not out:
                        return self.merged(text)
                    failed[at] = 1
                    last = out.pop()
                    at -= len(last)
                    piece, last = shorter.get(last), out[-1] if out else None
            out.append(piece)
            at += len(piece)
            last = piece
        return out

    def chunk_ids(self, chunk: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self.pieces(chunk):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; an empty text has none."""
        if not text:
            return []
        known, out = self.known, []
        if len(known) > REMEMBERED:
            known.clear()
        for chunk in CHUNK.findall((self.prefix + text).replace(" ", SPACE)):
            ids = known.get(chunk)
            if ids is None:
                ids = self.chunk_ids(chunk)
                if len(chunk) < 100:
                    known[chunk] = ids
            out += ids
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: pieces joined, the space that encoding put in front removed, bytes that form no character replaced."""
        texts = self.texts
        text = b"".join([texts[i] for i in ids.tolist()])
        if self.prefix and text[:1] == b" " and len(ids) and not self.is_byte[ids[0]]:
            text = text[1:]
        return text.decode("utf-8", "replace")


@lru_cache(2)
def codec(path: str) -> PieceCodec:
    """One codec per worker and model file."""
    return PieceCodec(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_texts(docs: DataFrame, model: str | None = None, text: str = "text", with_decoded: bool = False) -> DataFrame:
    """Every row's other columns with ``ids`` and, if asked for, ``decoded``; these replace columns of the same names.

    Null and empty texts have no ids and decode to an empty text. ``model`` is
    a file that every executor can read, by default the one in TOKENIZER_DIR.
    """
    path = model or default_model()
    rest = [c for c in docs.columns if c not in (text, "ids", "decoded")]
    added = {"ids": F.array().cast("array<int>")} | ({"decoded": F.lit("")} if with_decoded else {})
    shape = docs.select(*rest, *[c.alias(n) for n, c in added.items()]).schema
    names = [*rest, *added]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            texts, first = batch.column("_text"), 0
            while first < len(texts):
                arrays, decoded, size, at = [], [], 0, first
                while at < len(texts) and size < 2_000_000:
                    ids = np.array(own.encode(texts[at].as_py() or ""), np.int32)
                    arrays.append(ids)
                    if with_decoded:
                        decoded.append(own.decode(ids))
                    size += len(ids)
                    at += 1
                offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays)))
                columns = [batch.column(c).slice(first, at - first) for c in rest] + [lists] + ([pa.array(decoded, pa.string())] if with_decoded else [])
                yield pa.RecordBatch.from_arrays(columns, names)
                first = at

    return docs.select(*rest, F.col(text).alias("_text")).mapInArrow(encode, shape)
