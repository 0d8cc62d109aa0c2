"""Ranked search, token alignment and licence scans against plain versions, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlight.llm import license_scan, queries, ranked_search, token_alignment
from ledgerlight.sources.tables import run_folder

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
NOTICES = [
    "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.",
    "UNDER the\nMIT -- license, under the mit license", "GNU General Public License", "ein Haus mit Garten",
]


def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    syllables = ["ta", "re", "in", "é", "ßen", "sh", "9", "日本"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(min(4, int(rng.expovariate(0.7)) + 1)))
    found: dict[int, str | None] = {0: None, 1: "", 2: " .\n ", 3: "one", 4: "One one oNe é", 5: "▁ odd sign", 6: "x" * 5000}
    for i in range(7, 260):
        body = [word() + rng.choice([" ", " ", " ", ", ", "\n", ".  "]) for _ in range(int(rng.expovariate(1 / 60)) + 1)]
        if i % 5 == 0:
            body.insert(len(body) // 2, rng.choice(NOTICES) + " ")
        found[i] = "".join(body)
    found[260], found[261] = found[20], found[20]
    return found | {262: " ".join(word() for _ in range(9000)), 263: "<|endoftext|> <s> it's  \t 12 \U0001f600!"}


@pytest.fixture(scope="module")
def folder(spark):
    path = run_folder(spark, "small-corpus")
    rows = [(k, t, "x", 1, ["clash"], 0) for k, t in texts().items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, key int, links array<string>, n_words int").write.parquet(f"{path}/documents.parquet")
    items = [(0, "in re ta"), (1, texts()[20]), (2, None), (3, "unheard-of"), (4, "One é é shsh!"), (4, "in"), (None, texts()[30])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, folder):
    path = run_folder(spark, "no-corpus")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{path}/{name}.parquet")
    return path


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def ranked(docs: dict[int, str | None], query: str | None, k: int) -> list[tuple[int, int]]:
    counts = {d: Counter(TERM.findall(lower(t))) for d, t in docs.items()}
    n = sum(bool(c) for c in counts.values())
    total = sum(c.total() for c in counts.values())
    scores = []
    for d, own in counts.items():
        score = 0
        for term in TERM.findall(lower(query)):
            if own[term]:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
                score += weight * (1000000000 * own[term] // (1000 * own[term] + 12 * (75 + 25 * own.total() * n // total)))
        scores.append((-score, d))
    return [(d, -s) for s, d in sorted(scores)[:k] if s]


def test_ranked_documents(spark, folder):
    found = queries.ranked_documents(spark, folder).collect()
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    expected = [(i, n + 1, d, s) for i, text in items for n, (d, s) in enumerate(ranked(texts(), text, 20))]
    assert Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in found) == Counter(expected)


def test_search_in_windows(monkeypatch):
    """One shard in many windows, searched in this process."""
    import pyarrow as pa

    monkeypatch.setattr(ranked_search, "WINDOW", 16)
    shard = ranked_search._Shard()
    for key, text in texts().items():
        shard.add(key, (text or "").encode())
    rows = pa.Table.from_batches(shard.rows(0))
    total = [rows.column(c)[0].as_py() for c in ("documents", "tokens")]
    for query in ["in re ta", "one", texts()[20], texts()[40], "shsh tare 9"]:
        df = {r["term"]: r["documents"] for r in rows.to_pylist()}
        weights = {t: c * math.floor(1000 * math.log((2 * total[0] + 2) / (2 * df[t] + 1))) for t, c in Counter(TERM.findall(lower(query))).items() if t in df}
        for k in (1, 7, 20):
            searcher = ranked_search._Searcher(rows, *total)
            places, scores = searcher.best(weights, k)
            found = sorted(zip([searcher.ids[p] for p in places], scores.tolist(), strict=True), key=lambda x: (-x[1], x[0]))
            assert found == ranked(texts(), query, k)
    # A rare and a frequent word together: most blocks of the frequent one stay packed.
    assert len(searcher.known) < sum(len(blocks) for blocks, _ in searcher.rows.values())


@given(st.lists(st.integers(0, 1 << 40), min_size=1))
def test_packed_numbers(values):
    data, sizes = ranked_search.packed(np.array(values, np.int64))
    assert ranked_search.unpacked(data).tolist() == values and sizes.sum() == len(data)


def test_aligned_tokens(spark, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    own = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{own}/{token_alignment.BYTE_VOCABULARY}")
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=f"{own}/{token_alignment.PIECE_MODEL}")
    a_bytes = {i: t for t, i in token_alignment.vocabulary_bytes({t: i for t, i in a_side.get_vocab().items() if not t.startswith("<|")}).items()}

    def b_bytes(i: int) -> bytes:
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    rows, links = {}, {}
    for key, text in texts().items():
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if b"".join(map(b_bytes, b)) != (" " + text).encode() if text else True:
            a = b = []
        ends_a, ends_b = np.cumsum([len(a_bytes[i]) for i in a]).tolist(), np.cumsum([len(b_bytes(i)) for i in b]).tolist()
        at_a, at_b, groups, links[key] = 0, 0, [], []
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[at_a:to_a])) + "|" + ",".join(map(str, b[at_b:to_b])))
            links[key].append((a[to_a - 1], b[to_b - 1]))
            at_a, at_b = to_a, to_b
        rows[key] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    counts = Counter(pair for own in links.values() for pair in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    found = {r.doc_id: r for r in queries.aligned_tokens(spark, folder).collect()}
    assert rows.keys() == found.keys() and rows[5][0] == 0 < rows[263][0]
    for key, row in found.items():
        assert (row.n_a, row.n_b, row.n_groups, row.groups_sha256) == rows[key]
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(links[key]), sum(counts[p] == best[p[1]] for p in links[key]), sum(counts[p] for p in links[key])
        )


def test_alignment_of_long_white_space():
    pair = token_alignment.token_pair(*token_alignment._files(None))
    found = pair.align([" " * 400_000 + "a", "a"])
    assert found["n_a"][0] > 1 and found["groups"][1] == pair.align(["a"])["groups"][0]


def test_document_licenses(spark, folder):
    found = {r.doc_id: r for r in queries.document_licenses(spark, folder).collect()}
    for key, text in texts().items():
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
        places = [
            (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()
        ]
        row, starts, labels = found[key], [i for i, _ in places], {label for _, label in places}
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert found.keys() == texts().keys()


def test_license_labels():
    scanner = license_scan.LicenseScanner(license_scan.default_rules(), {})
    labels = lambda text: [m["label"] for m in scanner.scan(text.encode())[2]]
    assert labels("Licensed under the GNU General Public License, version 3.") == ["gpl-3"]
    assert labels("ein Haus mit Garten, permitted, apache helicopter") == []
    assert labels("CC BY-NC-SA 4.0 or BSD-3-Clause or (MIT License)") == ["cc-by-nc-sa", "bsd-3-clause", "mit"]
    found = scanner.scan(b"a b SPDX-License-Identifier: Apache-2.0 c")[2]
    assert [(m["start"], m["end"]) for m in found] == [(2, 8)]


RULES = license_scan.default_rules()


@settings(max_examples=300, suppress_health_check=list(HealthCheck), deadline=None)
@given(st.integers(0, len(RULES) - 1).flatmap(lambda i: st.tuples(st.just(RULES[i]), st.from_regex(RULES[i].pattern, fullmatch=True))))
def test_license_rules_contain_their_literals(case):
    """Whatever a rule matches holds its literal, so the keyword search never hides a match."""
    rule, text = case
    assert rule.literal in text
    assert license_scan.LicenseScanner((rule,), {}).scan(text.encode())[2][0]["label"] == rule.label


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9), st.integers(0, 4))))
def test_resolved_matches(cases):
    matches = [(s, s + n, r) for s, n, r in cases]
    strengths = [9, 7, 5, 5, 3]
    taken = []
    for m in sorted(matches, key=lambda m: (-strengths[m[2]], m[0] - m[1], m[2], m[0])):
        if all(m[1] <= s or e <= m[0] for s, e, _ in taken):
            taken.append(m)
    assert license_scan.resolved(matches, strengths) == sorted(taken)


@pytest.mark.parametrize("query", [queries.ranked_documents, queries.aligned_tokens, queries.document_licenses])
def test_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []
