"""Find the licences that texts name, grant or quote.

A text is reduced to its words, so that case, punctuation and line breaks don't
matter. A keyword search finds the literals of all rules at once; only rules
whose literal occurs have their pattern run. Of overlapping matches the stronger
stays, and of equally strong ones the longer, so that a licence's bare name
doesn't count inside its full title.
"""

from __future__ import annotations

import bisect
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.common import words
from ledgerlight.llm.license_rules import RULES

#: Phrases of which every place counts, and what they say.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
FOUND = "array<struct<label: string, start: bigint, end: bigint, strength: int>>"
ADDED = {"n_words": "bigint", "phrases": "array<struct<label: string, start: bigint>>", "licenses": FOUND}


@dataclass(frozen=True)
class LicenseRule:
    """A pattern over lower-case words between single spaces; each match contains ``literal``."""

    strength: int
    label: str
    literal: str
    pattern: str

    @classmethod
    def read(cls, line: str) -> LicenseRule:
        head, literal, pattern = line.split(" | ")
        strength, label = head.split()
        return cls(int(strength), label, literal, pattern)


def default_rules() -> tuple[LicenseRule, ...]:
    return tuple(map(LicenseRule.read, RULES.strip().splitlines()))


class LicenseScanner:
    def __init__(self, rules: tuple[LicenseRule, ...], phrases: Mapping[str, str]) -> None:
        self.rules, self.phrases = rules, phrases
        self.patterns = [re.compile(f"(?<= )(?:{r.pattern})(?= )") for r in rules]
        users = defaultdict(list)
        for i, rule in enumerate(rules):
            users[rule.literal].append(i)
        for phrase in phrases:
            users[f" {phrase} "].append(phrase)
        self.literals = ahocorasick.Automaton()
        for literal, own in users.items():
            self.literals.add_word(literal, own)
        self.literals.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[dict], list[dict]]:
        """Number of words, places of the phrases, and the licences found, with word positions."""
        found = words(text)
        plain = f" {b' '.join(found).decode()} "
        places, gated = [], set()
        for end, users in self.literals.iter(plain):
            for user in users:
                if isinstance(user, str):
                    places.append((end - len(user) - 1, self.phrases[user]))
                else:
                    gated.add(user)
        if not places and not gated:
            return len(found), [], []
        spaces = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 32)
        word = lambda at: int(np.searchsorted(spaces, at))
        matches = [(m.start(), m.end(), i) for i in sorted(gated) for m in self.patterns[i].finditer(plain)]
        licenses = [
            {"label": self.rules[i].label, "start": word(s) - 1, "end": word(e), "strength": self.rules[i].strength}
            for s, e, i in resolved(matches, [r.strength for r in self.rules])
        ]
        return len(found), [{"label": label, "start": word(at)} for at, label in sorted(places)], licenses


def resolved(matches: list[tuple[int, int, int]], strengths: list[int]) -> list[tuple[int, int, int]]:
    """The matches (start, end, rule) that no other one suppresses, in order.

    The strongest come first, of these the longest, then those of earlier rules.
    A match that lies in one taken before or overlaps it is dropped.
    """
    taken: list[tuple[int, int, int]] = []
    for match in sorted(matches, key=lambda m: (-strengths[m[2]], m[0] - m[1], m[2], m[0])):
        at = bisect.bisect(taken, match)
        if (not at or taken[at - 1][1] <= match[0]) and (at == len(taken) or match[1] <= taken[at][0]):
            taken.insert(at, match)
    return taken


@lru_cache(4)
def _scanner(rules: tuple[LicenseRule, ...], phrases: tuple[tuple[str, str], ...]) -> LicenseScanner:
    return LicenseScanner(rules, dict(phrases))


def scan_licenses(
    docs: DataFrame, text: str = "text", rules: tuple[LicenseRule, ...] | None = None, phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """Every row's other columns with ``n_words``, ``phrases`` and ``licenses``; these replace columns of the same names.

    Positions count words from 0; ends are exclusive. ``phrases`` lists every
    place of the given phrases, ``licenses`` what the rules found. Null and
    empty texts have no words and no licences.
    """
    own, given = rules or default_rules(), tuple(phrases.items())
    rest = [c for c in docs.columns if c not in (text, *ADDED)]
    shape = docs.select(*rest, *[F.lit(None).cast(kind).alias(c) for c, kind in ADDED.items()]).schema
    place = [("label", pa.string()), ("start", pa.int64())]
    types = [pa.int64(), pa.list_(pa.struct(place)), pa.list_(pa.struct([*place, ("end", pa.int64()), ("strength", pa.int32())]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(own, given)
        for batch in batches:
            found = list(zip(*[scanner.scan(t.as_py() or b"") for t in batch.column("_text")], strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in rest] + [pa.array(v, t) for v, t in zip(found, types, strict=True)], [*rest, *ADDED])

    return docs.select(*rest, F.col(text).cast("binary").alias("_text")).mapInArrow(scan, shape)
