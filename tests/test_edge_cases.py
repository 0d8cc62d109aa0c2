"""Small hand-built records covering each cleaning rule, the wide table and the history merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.operators import history as H
from ledgerlight.plans import entities as E
from ledgerlight.plans.wide import RawEntities, wide_table


def _business(spark, rows):
    full = []
    for bid, name, city, stars, rc, cats, appt in rows:
        full.append((bid, name, "1 Main St", city, "PA", "19103", 39.9, -75.1, stars, rc, 1,
                     (appt, None, None, None), cats, None))
    return spark.createDataFrame(full, schemas.BUSINESS)


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up businesses, check-ins, reviews, tips and users for the test, each row exercising one rule.
    business = _business(spark, [
        ("b-1", "Alder Cafe", "San Remo", 4.5, 10, "Food, Tea & Coffee", "True"),
        ("b-1", "Alder Cafe", "San Remo", 4.5, 10, "Food, Tea & Coffee", "True"),
        ("b_2", "Birch Spa", "Oslo", 3.0, 5, None, "False"),
        ("b3", "Cedar Gym", "Lima", 2.0, -1, "Fitness, Yoga", None),
        ("b4", "Dune Bar", "Évry", 4.0, 2, "Bars", "None"),
    ])
    checkin = spark.createDataFrame([
        ("b-1", "2020-01-01 10:00:00, 2020-01-01 10:00:00, 2020-01-02 11:00:00"),
        ("b_2", ""),
        ("b3", None),
    ], schemas.CHECKIN)
    review = spark.createDataFrame([
        ("r1", "u-1", "b-1", 5.0, 0, 0, 0, "t", "2020-01-05 09:00:00", "review_11.json"),
        ("r1", "u-1", "b-1", 5.0, 0, 0, 0, "t", "2020-01-05 09:00:00", "review_12.json"),
        ("r2", "u-1", "b-1", 2.0, 1, 0, 0, "t", "2020-02-05 09:00:00", "review_11.json"),
        ("r3", "u2", "b-1", 4.0, 0, 0, 0, "t", "2020-03-01", "review_11.json"),
        ("r4", "u3", "b-1", 1.0, -1, 0, 0, "t", "2020-03-02 09:00:00", "review_11.json"),
        ("r5", "u3", "b-1", 1.0, None, 0, 0, "t", "2020-03-03 09:00:00", "review_11.json"),
        ("r6", "u2", "b4", 3.0, 0, 0, 0, "t", "2020-04-01 12:00:00", "review_11.json"),
    ], schemas.REVIEW)
    tip = spark.createDataFrame([
        ("u-1", "b-1", "nice", "2020-01-01 00:00:00", 0),
        ("u-1", "b-1", "nice", "2020-01-01 00:00:00", 0),
        ("u_1", "b-1", "nice", "2020-01-01 00:00:00", 0),
        (None, "b_2", "nice", "2020-01-01 00:00:00", 0),
        ("u2", "b3", "nice", "2020-01-01 00:00:00", -1),
    ], schemas.TIP)
    reviewer = spark.createDataFrame([
        ("u-1", "Ana", 3, "2015-01-01 00:00:00", 0, 0, 0, "2019, 2020", "u2, u-3", 1, 4.0, "user_1.json"),
        ("u2", "Bo", 3, "2015-01-01 00:00:00", 0, 0, 0, None, "u-1", 1, 4.0, "user_1.json"),
        ("u3", "Cy", 3, "2015-01-01 00:00:00", 0, 0, 0, "", "None", 1, 4.0, "user_1.json"),
    ], schemas.REVIEWER)
    return RawEntities(business, checkin, review, tip, reviewer)


def test_clean_business(raw):
    rows = E.clean_business(raw.business).table.select("business_id", "city", "categories", "ByAppointmentOnly").collect()
    assert sorted(map(tuple, rows)) == [("b1", "SanRemo", "Food", True), ("b1", "SanRemo", "TeaCoffee", True),
                                        ("b4", "vry", "Bars", None)]
    audit = E.clean_business(raw.business).audit.first().asDict()
    assert audit == {"stars_negative_count": 0, "review_count_negative_count": 2, "stars_null_count": 0,
                     "review_count_null_count": 0}


def test_checkin_counts(raw):
    assert dict(map(tuple, E.checkin_counts(raw.checkin).collect())) == {"b1": 2, "b2": 1}


def test_clean_review(raw):
    rows = E.clean_review(raw.review).table.orderBy("review_id").collect()
    assert [r.review_id for r in rows] == ["r1", "r2", "r3", "r6"]
    assert rows[2].review_date is None
    assert rows[0].review_date == dt.datetime(2020, 1, 5, 9, 0)


def test_clean_tip_keeps_rows_equal_after_normalising(raw):
    clean = E.clean_tip(raw.tip).table
    assert clean.count() == 3
    counts = dict(map(tuple, E.tip_counts(clean).collect()))
    assert counts == {"b1": 2, "b2": 0}


def test_clean_user_expands_elite_and_friends(raw):
    rows = E.clean_user(raw.reviewer).table.collect()
    assert sorted((r.user_id, r.elite, r.friends) for r in rows) == [
        ("u1", "2019", "u2"), ("u1", "2019", "u3"), ("u1", "2020", "u2"), ("u1", "2020", "u3"), ("u3", "", "None"),
    ]


def test_user_dimension_equals_projection_of_clean_user(raw):
    direct = E.user_dimension(raw.reviewer)
    projected = E.clean_user(raw.reviewer).table.select("user_id", "user_name", "member_since").distinct()
    assert direct.exceptAll(projected).isEmpty() and projected.exceptAll(direct).isEmpty()


def test_wide_table(raw):
    rows = wide_table(raw).collect()
    got = sorted(
        (r.user_id or "", r.business_id, r.tip_count, r.checkin_count, r.num_of_user_who_reviewed, r.categories or "",
         r.avg_stars_single_user, r.user_name)
        for r in rows
    )
    assert got == [
        ("", "b2", 0, 1, None, "", None, None),
        ("u1", "b1", 2, 2, 2, "Food", 3.5, "Ana"),
        ("u1", "b1", 2, 2, 2, "TeaCoffee", 3.5, "Ana"),
        ("u2", "b1", 2, 2, 2, "Food", 4.0, None),
        ("u2", "b1", 2, 2, 2, "TeaCoffee", 4.0, None),
    ]
    u2 = [r for r in rows if r.user_id == "u2"][0]
    assert u2.latest_review_date is None


def test_wide_rows_are_distinct_without_a_final_distinct(spark, sf0001):
    from ledgerlight.jobs.common import load_raw

    wide = wide_table(load_raw(spark, sf0001))
    assert wide.count() == wide.distinct().count()


# --- history ------------------------------------------------------------------------------------

HIST_SCHEMA = "k string, v int, o int"


def _history(spark):
    # Made-up keys and values for the test.
    base = spark.createDataFrame([("A", 3, 1), ("B", 3, 1), ("C", 3, 1), ("D", 3, 1), (None, 3, 1)], HIST_SCHEMA)
    return H.scd2_init(base, "2024-01-01")


def _batch(spark):
    return spark.createDataFrame([("A", 3, 1), ("B", 4, 2), ("C", 5, 1), ("E", 1, 2), (None, 3, 1)], HIST_SCHEMA)


def _counts(df):
    return df.count(), df.where(F.col("flag")).count()


def test_merge_expire_insert_counts(spark):
    out = H.merge_expire_insert(_history(spark), _batch(spark), ["k"], "2024-02-01", order_column="o").history
    assert _counts(out) == (6, 5)


def test_scd2_apply_newer_counts_and_replay(spark):
    h = _history(spark)
    out = H.scd2_apply(h, _batch(spark), ["k"], "2024-02-01", order_column="o").history
    assert _counts(out) == (7, 6)
    again = H.scd2_apply(out, _batch(spark), ["k"], "2024-02-01", order_column="o").history
    assert _counts(again) == (7, 6)
    assert again.exceptAll(out).isEmpty()


def test_scd2_apply_attributes_counts(spark):
    out = H.scd2_apply(_history(spark), _batch(spark), ["k"], "2024-02-01", mode="attributes", order_column="o").history
    assert _counts(out) == (8, 6)
    closed = out.where(~F.col("flag")).select("k").collect()
    assert sorted(r.k for r in closed) == ["B", "C"]


def test_repeated_keys_are_set_aside(spark):
    batch = spark.createDataFrame([("A", 9, 9), ("A", 8, 9), ("B", 4, 2)], HIST_SCHEMA)
    applied = H.scd2_apply(_history(spark), batch, ["k"], "2024-02-01", order_column="o")
    assert [r.k for r in applied.set_aside.collect()] == ["A"]
    assert applied.history.where((F.col("k") == "A")).count() == 1


def test_as_of_before_open_start_is_rejected(spark):
    with pytest.raises(ValueError):
        H.scd2_apply(_history(spark), _batch(spark), ["k"], "2023-12-31", order_column="o")


def test_history_check_counts_overlaps(spark):
    d = dt.date
    rows = [
        ("A", 1, 1, d(2024, 1, 1), d(2024, 3, 1), False),
        ("A", 1, 1, d(2024, 2, 1), d(9999, 12, 31), True),
        ("A", 1, 1, d(2024, 2, 15), d(9999, 12, 31), True),
        ("B", 1, 1, d(2024, 3, 1), d(2024, 2, 1), False),
        ("C", 1, 1, d(2024, 1, 1), d(9999, 12, 31), False),
    ]
    h = spark.createDataFrame(rows, HIST_SCHEMA + ", start_date date, end_date date, flag boolean")
    got = dict(map(tuple, H.history_check(h, ["k"]).collect()))
    assert got == {"multiple_open": 1, "overlap": 3, "inverted": 1, "open_not_far": 0, "closed_far": 1}
