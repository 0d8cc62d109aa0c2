"""What the heavier jobs keep and move: numbers instead of texts and ids, and nothing made anew in every iteration."""

from __future__ import annotations

import math

import pytest
from ledgerlight.operators import graph


class Seen(Exception):
    """Ends a job at the point that a test looks at."""


def test_edges_are_numbered_for_the_iterations(spark, monkeypatch):
    kept, copy = [], graph._reliable
    monkeypatch.setattr(graph, "_reliable", lambda df: kept.append(dict(df.dtypes)) or copy(df))
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string")
    assert {r.id for r in graph.pagerank(edges).collect()} == {"a", "b", "c"}
    assert [t for t in kept if "w" in t] == [{"u": "bigint", "v": "bigint", "w": "double"}]


def test_only_reviews_that_may_repeat_are_compared(spark, monkeypatch):
    from ledgerlight.operators import joins

    kept, copy = [], joins.reliable_copy
    monkeypatch.setattr(joins, "reliable_copy", lambda df, label: kept.append(copy(df, label)) or kept[-1])
    # Made up: two equal reviews, two that differ in their stars alone, and a single one.
    rows = [("a", "good", 5.0), ("a", "good", 5.0), ("b", "bad", 1.0), ("b", "bad", 2.0), ("c", None, 3.0)]
    df = spark.createDataFrame(rows, "review_id string, text string, stars double")
    found = [tuple(r) for r in joins.distinct_by_few(df, ["review_id", "text"]).collect()]
    assert sorted(found, key=str) == sorted(set(rows), key=str)
    assert kept[0].count() == 2


def test_repeated_keys_are_found_by_short_marks(spark, monkeypatch):
    import datetime as dt

    from ledgerlight.operators import history as H

    kept, copy = [], H.reliable_copy
    monkeypatch.setattr(H, "reliable_copy", lambda df, label: kept.append(dict(df.dtypes)) or copy(df, label))
    table = lambda keys: spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(keys)], "a string, b string, v int")
    first = H.scd2_init(table([("x", None), ("x", None), ("y", "1"), (None, "z")]), dt.date(2022, 1, 1))
    batch = table([("y", "1"), ("w", "2"), ("w", "2"), ("x", None), ("z", None)])
    found = {tuple(r) for r in H.set_aside_keys(first, batch, ["a", "b"]).collect()}
    assert found == {("x", None), ("w", "2")}
    assert found == {tuple(r) for r in H.scd2_apply(first, batch, ["a", "b"], "2022-02-01", order_column="v").set_aside.collect()}
    assert kept == [{"_mark": "bigint"}]
