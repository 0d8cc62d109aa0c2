"""Rules for single values and records, on small rows made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlight.functions import elite_years, parse_utc_date, parse_utc_timestamp
from ledgerlight.jobs import cleaning
from ledgerlight.operators.columns import bound_outliers, cast_columns
from ledgerlight.sources.landing import line_status
from tests.conftest import assert_same_bag, duckdb_rows


def test_clamping_keeps_nan(spark):
    df = spark.createDataFrame([(float("nan"),), (9.0,), (None,), (-1.0,)], "x double")
    assert str([r.x for r in bound_outliers(df, {"x": (1.0, 5.0)}, "clamp").collect()]) == "[nan, 5.0, None, 1.0]"


@pytest.mark.parametrize("target", ["date", "boolean", "timestamp"])
def test_strict_casts_raise(spark, target):
    df = spark.createDataFrame([("perhaps",)], "x string")
    assert cast_columns(df, {"x": target}).first().x is None
    with pytest.raises(Exception, match=f"not a {target}"):
        cast_columns(df, {"x": target}, strict=True).collect()


def test_a_line_holds_exactly_one_object(spark):
    lines = ['{"user_id":"a"}', '{"user_id":"a"}{"user_id":"b"}', '{"user_id":"a"} junk }', '{"user_id":"a"},{"user_id":"b"}', ' {"user_id":"a"} ']
    found = spark.createDataFrame([(x,) for x in lines], "line string").select(line_status(F.lit("tip.json"), F.col("line")).alias("s")).collect()
    assert [r.s for r in found] == ["ok", "corrupt", "corrupt", "corrupt", "ok"]


def test_a_year_has_four_digits_and_no_more(spark):
    assert spark.createDataFrame([("2015\n, 2016, 20,20",)], "x string").select(elite_years("x")).first()[0] == [2016, 2020]


def test_current_reviews_are_the_newest_versions(spark, odd, sf0001):
    for folder in (odd, sf0001):
        assert_same_bag(cleaning.current_reviews(spark, folder).collect(), duckdb_rows(folder, cleaning.CURRENT_REVIEWS_SQL))


def test_rejected_and_accepted_deliveries_add_up(spark, odd):
    accepted = "stars >= 0 AND useful BETWEEN 0 AND 2147483647 AND funny BETWEEN 0 AND 2147483647 AND cool BETWEEN 0 AND 2147483647"
    total, kept = duckdb_rows(odd, f"SELECT count(*), count(*) FILTER ({accepted}) FROM review_batch")[0]
    assert cleaning.review_batch_quarantine(spark, odd).count() == total - kept


def test_dates_of_other_layouts(spark):
    df = spark.createDataFrame([("2020-02-29",), ("2021-02-29",), ("2020-02-29 10:00:00",), ("29.02.2020 10:30",), ("29x02x2020 10:30",), (None,)], "x string")
    day, minute = "yyyy-MM-dd", "dd.MM.yyyy HH:mm"
    found = df.select(parse_utc_date("x", day), parse_utc_date("x", minute), parse_utc_timestamp("x", minute), parse_utc_timestamp("x", day)).collect()
    assert [[str(v) if v else v for v in r] for r in found] == [
        ["2020-02-29", None, None, "2020-02-29 00:00:00"], [None] * 4, [None] * 4, [None, "2020-02-29", "2020-02-29 10:30:00", None], [None] * 4, [None] * 4]


def test_ids_keep_ascii_letters_and_digits_only(spark):
    from ledgerlight.functions import normalize_id

    texts = [chr(i) for i in range(1, 0x250)] + ["a-b_C9", "", None, "日本x", "é", "\U0001f600z", "a\nb"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", normalize_id("t").alias("id"))
    assert {r.t: r.id for r in rows.collect()} == {t: t and "".join(c for c in t if c.isascii() and c.isalnum()) for t in texts}
