"""Physical-plan properties: no Python in the core plans, pushed-down filters, pruned columns."""

from __future__ import annotations

import pytest

from ledgerlight.jobs import analytics, cleaning, history
from ledgerlight.jobs.common import load_raw, read
from ledgerlight.plans import entities as E
from ledgerlight.plans.wide import wide_table
from tests.conftest import assert_same_bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [cleaning.clean_business, cleaning.clean_review, cleaning.clean_tip, cleaning.clean_user, cleaning.wide_table,
     history.scd2_apply, analytics.business_rating_summary],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_user_dimension_does_not_explode_lists(spark, sf0001):
    assert "Generate" not in _plan(cleaning.user_dimension(spark, sf0001))


def test_filters_reach_the_scan(spark, sf0001):
    df = cleaning.business_bound_outliers(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(stars)" in plan or "PushedFilters: [IsNotNull" in plan


def test_columns_are_pruned(spark, sf0001):
    plan = _plan(analytics.business_geo_grid(spark, sf0001))
    assert "ReadSchema: struct<business_id:string,latitude:double,longitude:double,stars:double>" in plan


def test_small_business_side_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in _plan(cleaning.wide_table(spark, sf0001))


def test_ratings_are_those_of_the_clean_reviews_and_move_without_texts(spark, odd):
    raw = read(spark, odd, "review")
    columns = ["user_id", "business_id", "stars", "review_date"]
    ratings = E.review_ratings(raw)
    assert_same_bag(ratings.select(*columns).collect(), E.clean_review(raw).table.select(*columns).collect())
    moved = wide_table(load_raw(spark, odd))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in moved.splitlines() if "Aggregate" in line and "text#" in line and "review_date#" in line and "xxhash64" not in line]
