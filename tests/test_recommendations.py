"""Recommendations follow taste and never repeat what was rated; topics cover all reviews. The tastes are made up."""

from __future__ import annotations

import random

from ledgerlight.jobs import recommendations


def test_recommendations_follow_taste(spark):
    rng, rows = random.Random(3), []
    for user in range(200):
        taste = user % 4
        rows += [(f"u{user}", f"t{taste}-{b}", float(rng.choice([4, 5]))) for b in rng.sample(range(20), 8)]
        rows += [(f"u{user}", f"t{(taste + 1) % 4}-{b}", 1.0) for b in rng.sample(range(20), 3)]
    rows += [("shy", "t0-1", 1.0), (None, "t0-1", 5.0), ("u0", None, 5.0), ("odd", "t0-2", float("nan"))]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    found = recommendations.recommend(ratings).collect()
    rated = {(u, b) for u, b, _ in rows}
    assert not any((r.user_id, r.business_id) in rated for r in found)
    assert {r.user_id for r in found} == {f"u{u}" for u in range(200)} | {"shy"}
    known = [r for r in found if r.user_id != "shy"]
    fitting = sum(r.business_id.startswith(f"t{int(r.user_id[1:]) % 4}-") for r in known)
    assert fitting >= 0.9 * len(known)
    assert sorted(r["rank"] for r in found if r.user_id == "u7") == list(range(1, 11))
    assert recommendations.recommend(ratings.limit(0)).count() == 0


def test_a_reviewers_offers_are_dealt_out_once(spark):
    ratings = spark.createDataFrame([(f"u{i % 7}", f"b{i % 5}", float(i % 4 + 1)) for i in range(60)], "user_id string, business_id string, stars double")
    plan = recommendations.recommend(ratings)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning(user_id" in line]
    assert dealt and not any("business_id" in line or ", b#" in line for line in dealt)
