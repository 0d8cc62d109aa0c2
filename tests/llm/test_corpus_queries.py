"""Secrets, page verdicts and archives of whole tables against plain Python. Added URLs, keys and pages are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from ledgerlight.llm import queries
from ledgerlight.sources.tables import run_folder
from tests.conftest import assert_same_bag


def odd_texts():
    rng = random.Random(5)
    parts = ["secret", "Token", "API_KEY", "apikey", ":", "=", " ", "  ", '"', "'", "é", "😀", "\n", "abc", "abcdef", "A1b2/+=.", "AKIA", "AKIAZZ",
             "0123456789ABCDEF", "deadbeef", "0123456789abcdef", ".", "-", "x"]
    return [None, "", " ", *["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)], "deadbeef" * 200_000]


def odd_urls():
    starts = ["http://", "HTTPS://", "x://a://", "", "//"]
    hosts = ["example.org", "Www.Example.ORG", "badexample.org", "org", "a.com", "com", "com.", ".com", "example.org:80", "é.com", ""]
    paths = ["", "/", "/es", "/es/", "/es/x", "/en/1", "/en/12/3", "/en/", "/fr/a", "/de/?q=/fr/", "?/es/", "#/de/", "/De/", "//de/"]
    return [None, "", *map("".join, itertools.product(starts, hosts, paths))]


@pytest.fixture(scope="module")
def folder(spark, sf0001):
    """The given documents and pages, followed by odd ones."""
    out = run_folder(spark, "test-corpus-queries")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    more = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(odd_texts())], "doc_id long, text string")
    docs.unionByName(more).write.parquet(f"{out}/documents.parquet")
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url", "html")
    bodies = [None, "", "short", "<p>é</p>\r\n\r\n" * 20, "WARC/1.1\r\n\r\n" * 9, "x" * 99, "x" * 100]
    rows = [(10_000_000 + i, u, bodies[i % len(bodies)]) for i, u in enumerate(odd_urls())]
    pages.unionByName(spark.createDataFrame(rows, "page_id long, url string, html string")).write.parquet(f"{out}/pages.parquet")
    return out


KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def test_secrets_of_all_documents(spark, folder):
    want = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        spans = [(m.start(), i, f"{name}:{m.start()}:{m.end()}") for i, (name, pattern, group, least) in enumerate(KINDS)
                 for m in re.finditer(pattern, r.text or "", re.ASCII) if len(m[group]) >= least]
        digest = hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()
        want.append((r.doc_id, *[sum(s[1] == i for s in spans) for i in range(3)], digest))
    assert any(w[1] for w in want) and any(w[2] for w in want) and any(w[3] for w in want)
    found = queries.document_secrets(spark, folder)
    assert_same_bag(found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect(), want)


def test_verdicts_of_all_pages(spark, folder):
    lower = lambda text: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)

    def judged(url):
        _, found, rest = (url or "").partition("://")
        host = re.match("[^/?#]*", rest)[0] if found else ""
        path = re.match("[^?#]*", rest[len(host):])[0] if found else ""
        host = lower(host)
        fits = [r for r in queries.URL_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return (host, path, best.host + best.path, best.verdict) if best else (host, path, None, "allow")

    want = [(r.page_id, *judged(r.url)) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    assert {w[3] for w in want} == {None, *[r.host + r.path for r in queries.URL_RULES]}
    assert_same_bag(queries.page_verdicts(spark, folder).collect(), want)


def test_archives_of_all_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first, want = {}, []
    for key, body in sorted(pages.items()):
        original = first.setdefault(body, key) if len(body) >= 100 else key
        revisit = original != key
        want.append((key, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", original if revisit else None))
    assert any(w[4] for w in want)
    assert_same_bag(queries.archived_pages(spark, folder).collect(), want)
