"""Raw drops, changed businesses and reviews as received, against plain Python over the same rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlight.jobs import arrivals, drops
from ledgerlight.jobs.common import load_raw, read
from ledgerlight.plans.wide import RawEntities, wide_table
from ledgerlight.schemas import ATTRIBUTE_NAMES, DAY_NAMES
from ledgerlight.sources.landing import classify_lines, typed_records
from ledgerlight.sources.tables import run_folder
from tests.conftest import assert_same_bag

FOLDERS = pytest.mark.parametrize("tables", ["sf0001", "odd"])


def rank(value):
    """Sort key of one value: NULL lowest, NaN highest, text by code point."""
    if value is None:
        return (0, 0)
    return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)


def newest_first(base, delivered, key, values):
    """Versions of every key as (arrival, values), the latest first and the first load last."""
    found = {}
    for r in [*base, *delivered]:
        at, v = getattr(r, "received_at", None), values(r)
        versions = found.setdefault(r[key], {})
        if at not in versions or [rank(x) for x in v] > [rank(x) for x in versions[at]]:
            versions[at] = v
    order = lambda version: (version[0] is not None, str(version[0]))
    return {k: sorted(v.items(), key=order, reverse=True) for k, v in found.items()}


def rows(spark, folder, name):
    return read(spark, folder, name).collect()


@FOLDERS
def test_business_change_log(spark, request, tables):
    folder = request.getfixturevalue(tables)
    plain = ["name", "address", "city", "state", "postal_code", "latitude", "longitude", "stars", "review_count", "is_open"]
    fields = [*plain, *[f"attributes.{a}" for a in ATTRIBUTE_NAMES], "categories", *[f"hours.{d}" for d in DAY_NAMES]]
    numbers = {"latitude", "longitude", "stars", "review_count", "is_open"}

    def values(r):
        inside = lambda s, names: [s[n] if s else None for n in names]
        return [*[r[c] for c in plain], *inside(r.attributes, ATTRIBUTE_NAMES), r.categories, *inside(r.hours, DAY_NAMES)]

    want = []
    for key, versions in newest_first(rows(spark, folder, "business"), rows(spark, folder, "business_batch"), "business_id", values).items():
        for (at, new), (_, old) in zip(versions, versions[1:]):
            for field, a, b in zip(fields, old, new, strict=True):
                if rank(a) != rank(b):
                    want.append((key, at, field, None, None, a, b) if field in numbers else (key, at, field, a, b, None, None))
    got = arrivals.business_change_log(spark, folder).collect()
    assert want
    assert_same_bag(got, want)


@FOLDERS
def test_reviews_as_received(spark, request, tables):
    folder = request.getfixturevalue(tables)
    business, reviewer = ["name", "city", "state", "stars", "is_open", "categories"], ["name", "review_count", "fans"]
    pick = lambda names: lambda r: [r[c] for c in names]
    businesses = newest_first(rows(spark, folder, "business"), rows(spark, folder, "business_batch"), "business_id", pick(business))
    reviewers = newest_first(rows(spark, folder, "reviewer"), rows(spark, folder, "reviewer_batch"), "user_id", pick(reviewer))

    def known(versions, key, at, width):
        found = [(v, since) for since, v in versions.get(key, []) if since is None or since <= at]
        return [*found[0][0], found[0][1]] if found else [None] * (width + 1)

    want = [
        (r.review_id, r.received_at, r.business_id, r.user_id, *known(businesses, r.business_id, r.received_at, 6),
         *known(reviewers, r.user_id, r.received_at, 3))
        for r in rows(spark, folder, "review_batch")
    ]
    assert_same_bag(arrivals.reviews_as_received(spark, folder).collect(), want)


@FOLDERS
def test_raw_drop(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw, lines = load_raw(spark, folder), read(spark, folder, "landing_lines")
    good = classify_lines(lines).where("status = 'ok'")
    more = {n: typed_records(good, f"{n}.json").drop("line_id").where("business_id IS NOT NULL") for n in ("business", "checkin", "tip")}
    grown = RawEntities(*[getattr(raw, n).unionByName(more[n]) if n in more else getattr(raw, n) for n in ("business", "checkin", "review", "tip", "reviewer")])

    landed = drops.LandedTables(spark, run_folder(spark, "test-drop"), raw)
    assert landed.take(lines)
    assert_same_bag(landed.wide_table().collect(), wide_table(grown).collect())
    assert landed.table("tip").count() == grown.tip.count()
    taken = sum(m.count() for m in more.values())
    assert landed.quarantine().count() == lines.count() - taken

    again = lines.orderBy(F.desc("line")).withColumn("line_no", F.lit(1).cast("bigint"))
    assert not landed.take(again)
    assert landed.table("tip").count() == grown.tip.count()


def test_raw_drop_reasons_and_restart(spark, odd, monkeypatch):
    """The lines are made up for the test."""
    lines = spark.createDataFrame([
        (1, "tip.json", 1, '{"business_id": "b", "text": "caf\\u00e9"}'), (2, "tip.json", 2, '{"business_id": "b", "text": "café"}'),
        (3, "tip.json", 3, '{"text": "x"}'), (4, "photo.json", 1, '{"business_id": "b"}'), (5, "tip.json", 4, " "), (6, "tip.json", 5, "{"),
    ], "line_id bigint, file_name string, line_no bigint, line string")
    landed = drops.LandedTables(spark, run_folder(spark, "test-drop-lines"), load_raw(spark, odd))
    landed.start()
    with monkeypatch.context() as broken:
        broken.setattr(drops, "update_wide", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            landed.take(lines)
    before = landed.table("tip").count()
    assert not landed.take(lines) and landed.table("tip").count() == before
    assert max(landed.wide.committed()) == 1
    assert [r.text for r in landed.table("tip").where("business_id = 'b'").collect()] == ["café", "café"]
    reasons = {r.line: r.reason for r in landed.quarantine().collect()}
    assert reasons == {'{"text": "x"}': "no_business_id", '{"business_id": "b"}': "unknown_file", " ": "empty", "{": "corrupt"}
