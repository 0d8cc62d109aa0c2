"""Allow and block URLs by host and path.

An entry names a host and a start of the path. It fits that host, all its
subdomains, and every path that begins so. Of all entries that fit a URL the
longest decides.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Entries in one broadcast trie (about 300 bytes each); longer lists are applied in several passes.
ENTRIES_PER_TRIE = 500_000


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` is "allow" or "block"; ``path`` starts with "/", or is empty for every path."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or not self.host or (self.path and self.path[0] != "/"):
            raise ValueError(f"not a URL rule: {self}")

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    """A step in the trie: a host label (read from the right) or a path segment."""

    labels: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    #: Entries that end here, by the start of the next segment that they ask for; None: none is needed.
    ends: dict[str | None, UrlRule] = field(default_factory=dict)


class RuleTrie:
    """Entries by reversed host labels, then path segments. Where two share host and path, the block stands."""

    def __init__(self, rules: list[UrlRule]) -> None:
        self.root = _Node()
        for rule in sorted(rules, key=lambda r: r.verdict):
            node = self.root
            for label in reversed(rule.host.translate(str.maketrans(UPPER, LOWER)).split(".")):
                node = node.labels.setdefault(label, _Node())
            *whole, part = rule.path.split("/")[1:] or [None]
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.ends[part] = rule

    def longest(self, host: str, path: str) -> UrlRule | None:
        best: UrlRule | None = None
        node = self.root
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            for rule in self._along(node, path):
                if best is None or len(rule.text) > len(best.text):
                    best = rule
        return best

    @staticmethod
    def _along(node: _Node, path: str):
        if None in node.ends:
            yield node.ends[None]
        for segment in path.split("/")[1:]:
            for size in range(len(segment) + 1):
                if segment[:size] in node.ends:
                    yield node.ends[segment[:size]]
            node = node.segments.get(segment)
            if node is None:
                return


def url_host(url: Column) -> Column:
    """What stands between the first "://" and the path, in ASCII lower case; empty without "://" or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to "?" or "#"; empty without "://" or for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _longest_rule(trie: Broadcast):
    """A function of hosts and paths that gives the longest entry of a broadcast trie with its length."""

    @F.pandas_udf("size int, verdict string, rule string")
    def longest(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.longest(h, p) for h, p in zip(hosts, paths, strict=True)]
        rows = [(len(r.text), r.verdict, r.text) if r else (0, None, None) for r in found]
        return pd.DataFrame(rows, columns=["size", "verdict", "rule"])

    return longest


def judge_urls(df: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` of each row's URL; columns of these names are replaced.

    ``rule`` is the longest entry that fits, as host and path, or null; then
    ``verdict`` is ``default``. Null URLs and those without "://" have an empty
    host and fit no entry. Repeated rows are judged alike; all rows stay.
    """
    spark = df.sparkSession
    out = df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    best = F.lit(None).cast("struct<size:int,verdict:string,rule:string>")
    for first in range(0, len(rules), ENTRIES_PER_TRIE):
        trie = spark.sparkContext.broadcast(RuleTrie(rules[first : first + ENTRIES_PER_TRIE]))
        best = F.greatest(best, _longest_rule(trie)("host", "path"))
    return (
        out.withColumn("_best", best)
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
        .drop("_best")
    )
