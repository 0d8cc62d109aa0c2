"""Queries without a reference statement, checked against small brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest

from ledgerlight.jobs import analytics, landing, sketches, social, streams
from ledgerlight.jobs.common import read
from ledgerlight.plans import entities as E

PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _parse(s):
    if s is None or not PATTERN.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _rows(spark, folder, table):
    return read(spark, folder, table).collect()


# --- streams ------------------------------------------------------------------------------------


def test_stream_landing_equals_batch(spark, sf001):
    a = streams.stream_landing_parse(spark, sf001)
    b = landing.landing_parse(spark, sf001)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


CONTENT = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]


def _content(r):
    return tuple("nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in CONTENT)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_review_dedup(spark, folder, request):
    raw_dir = request.getfixturevalue(folder)
    records = sorted(_rows(spark, raw_dir, "review_batch"), key=lambda r: r.received_at)
    last_kept = {}
    want = Counter()
    for r in records:
        key = _content(r)
        prev = last_kept.get(key)
        if prev is None or r.received_at - prev > dt.timedelta(days=7):
            last_kept[key] = r.received_at
            want[key + (r.batch_no, r.received_at)] += 1
    got = Counter(_content(r) + (r.batch_no, r.received_at) for r in streams.stream_review_dedup(spark, raw_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_hourly_reviews(spark, folder, request):
    raw_dir = request.getfixturevalue(folder)
    records = [(r.received_at, _parse(r.date), re.sub("[^A-Za-z0-9]", "", r.business_id))
               for r in _rows(spark, raw_dir, "review_batch")]
    records = [x for x in records if x[1] is not None]
    want = Counter()
    for received, t, bid in records:
        earlier = [t2 for r2, t2, _ in records if r2 < received]
        if earlier and t < max(earlier) - dt.timedelta(days=2):
            continue
        want[(bid, t.replace(minute=0, second=0))] += 1
    got = {(r.business_id, r.window_start): r.reviews for r in streams.stream_hourly_reviews(spark, raw_dir).collect()}
    assert got == dict(want)


def test_stream_reviewer_counts_resumes_without_double_counting(spark, sf0001):
    from ledgerlight.sources.tables import run_folder
    from ledgerlight.streaming.deliveries import stage_deliveries, stream_reviewer_counts_to

    folder = run_folder(spark, "test-stream-counts")
    batch = read(spark, sf0001, "review_batch")
    review = read(spark, sf0001, "review")
    first = batch.where("batch_no <= 2")
    stage_deliveries(first, f"{folder}/landing")
    stream_reviewer_counts_to(spark, review, f"{folder}/landing", f"{folder}/out")
    stage_deliveries(batch.where("batch_no > 2"), f"{folder}/landing")
    resumed = stream_reviewer_counts_to(spark, review, f"{folder}/landing", f"{folder}/out")
    full = streams.stream_reviewer_counts(spark, sf0001)
    assert resumed.exceptAll(full).isEmpty() and full.exceptAll(resumed).isEmpty()


# --- sketches -----------------------------------------------------------------------------------


def test_approx_distinct_reviewers(spark, sf001):
    exact = {r.business_id: r.num_of_user_who_reviewed
             for r in E.reviewer_counts(E.clean_review(read(spark, sf001, "review")).table).collect()}
    est = {r.business_id: r.reviewers_estimate for r in sketches.approx_distinct_reviewers(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    within5 = 0
    for b, n in exact.items():
        if n == 0:
            assert est[b] == 0
            within5 += 1
            continue
        err = abs(est[b] - n) / n
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_approx_text_length_quantiles(spark, sf001):
    lengths = defaultdict(list)
    for r in E.clean_review(read(spark, sf001, "review")).table.collect():
        if r.text is not None:
            lengths[r.business_id].append(len(r.text))
    for r in sketches.approx_text_length_quantiles(spark, sf001).collect():
        xs = sorted(lengths[r.business_id])
        assert r.texts == len(xs)
        tol = max(1, math.floor(0.01 * len(xs)))
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(abs(k - target) <= tol for k in ranks)


def test_frequent_categories(spark, sf001):
    items = Counter()
    for r in _rows(spark, sf001, "business"):
        if r.categories is not None:
            for c in r.categories.split(", "):
                items[re.sub("[^A-Za-z0-9]", "", c)] += 1
    total = sum(items.values())
    got = {r.categories: r.count_estimate for r in sketches.frequent_categories(spark, sf001).collect()}
    for c, n in items.items():
        if n >= 0.01 * total:
            assert abs(got[c] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert c not in got


# --- graph --------------------------------------------------------------------------------------


def _edges(spark, folder):
    return [(r.user_id, r.friend_id) for r in social.friend_edges(spark, folder).collect()]


def test_friend_components(spark, sf001):
    edges = _edges(spark, sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.user_id: (r.component_id, r.component_size) for r in social.friend_components(spark, sf001).collect()}
    assert got == want


def test_friend_influence(spark, sf0001):
    edges = _edges(spark, sf0001)
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    s = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(s[v] for v in nodes if not out[v])
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a in nodes:
            for b in out[a]:
                nxt[b] += 0.85 * s[a] / len(out[a])
        s = nxt
    got = {r.user_id: r.score for r in social.friend_influence(spark, sf0001).collect()}
    assert got.keys() == s.keys()
    for v in nodes:
        assert abs(got[v] - s[v]) <= 1e-4 * s[v]


# --- text ---------------------------------------------------------------------------------------


def _shingles(t):
    words = t.lower().split()
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


# --- landing drop -------------------------------------------------------------------------------

TYPES = {
    "business.json": {"business_id": str, "name": str, "address": str, "city": str, "state": str, "postal_code": str,
                      "latitude": float, "longitude": float, "stars": float, "review_count": int, "is_open": int,
                      "attributes": dict, "categories": str, "hours": dict},
    "checkin.json": {"business_id": str, "date": str},
    "tip.json": {"user_id": str, "business_id": str, "text": str, "date": str, "compliment_count": int},
}


def _fits(v, kind):
    if v is None:
        return True
    if kind is float:
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if kind is int:
        return isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63
    if kind is dict:
        return isinstance(v, dict) and all(x is None or isinstance(x, str) for x in v.values())
    return isinstance(v, kind)


def _status(file_name, line):
    if line.strip() == "":
        return "empty"

    def no_constants(x):
        raise ValueError(x)

    try:
        obj = json.loads(line, parse_constant=no_constants)
    except ValueError:
        return "corrupt"
    if not isinstance(obj, dict):
        return "corrupt"
    for k, kind in TYPES.get(file_name, {}).items():
        if not _fits(obj.get(k), kind):
            return "mismatch"
    return "ok"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landing_parse(spark, folder, request):
    raw_dir = request.getfixturevalue(folder)
    want = {r.line_id: _status(r.file_name, r.line) for r in _rows(spark, raw_dir, "landing_lines")}
    got = {r.line_id: r.status for r in landing.landing_parse(spark, raw_dir).collect()}
    assert got == want


def test_landing_business_values(spark, sf001):
    lines = {r.line_id: r.line for r in _rows(spark, sf001, "landing_lines")}
    for r in landing.landing_business(spark, sf001).collect():
        obj = json.loads(lines[r.line_id])
        for k in ["business_id", "name", "city", "categories"]:
            v = obj.get(k)
            assert r[k] == (v if isinstance(v, str) else None)
        stars = obj.get("stars")
        assert r.stars == (float(stars) if isinstance(stars, (int, float)) and not isinstance(stars, bool) else None)


# --- hours --------------------------------------------------------------------------------------


def test_business_weekly_hours(spark, odd):
    from ledgerlight.schemas import DAY_NAMES

    spec = re.compile(r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$")
    want = []
    for r in _rows(spark, odd, "business"):
        if r.hours is None:
            continue
        days, total, bad = 0, 0, False
        for d in DAY_NAMES:
            v = r.hours[d]
            if v is None:
                continue
            m = spec.match(v)
            h1, m1, h2, m2 = map(int, m.groups()) if m else (99, 0, 0, 0)
            if not m or h1 > 23 or h2 > 23 or m1 > 59 or m2 > 59:
                bad = True
                continue
            a, b = h1 * 60 + m1, h2 * 60 + m2
            days += 1
            total += b - a if b > a else b - a + 1440
        want.append((r.business_id, days, None if bad else total))
    got = [tuple(r) for r in analytics.business_weekly_hours(spark, odd).collect()]
    assert Counter(got) == Counter(want)
