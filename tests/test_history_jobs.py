"""Laws of the history jobs over the given tables: one open row per key, no overlaps, restarts, streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlight.jobs import history as J
from ledgerlight.jobs import streams
from ledgerlight.operators import history as H
from ledgerlight.plans.wide import WIDE_KEY
from ledgerlight.sources.tables import export_snapshot, run_folder, write_new_table


@pytest.fixture(scope="module")
def full_history(spark, sf0001):
    root = run_folder(spark, "test-history")
    return J.run_incremental_history(spark, sf0001, root), root


def _without_keys(df, keys):
    cond = None
    for k in WIDE_KEY:
        term = df[k].eqNullSafe(keys[k])
        cond = term if cond is None else cond & term
    return df.join(keys, cond, "left_anti")


def test_history_is_valid(spark, sf0001, full_history):
    hist, _ = full_history
    checks = dict(map(tuple, H.history_check(hist, WIDE_KEY).collect()))
    assert checks["inverted"] == 0 and checks["open_not_far"] == 0 and checks["closed_far"] == 0
    # Keys repeated in the wide table are set aside and keep their parallel rows; all others never overlap.
    repeated = H.repeated_keys(J.base_history(spark, sf0001), WIDE_KEY)
    clean = dict(map(tuple, H.history_check(_without_keys(hist, repeated), WIDE_KEY).collect()))
    assert clean == {"multiple_open": 0, "overlap": 0, "inverted": 0, "open_not_far": 0, "closed_far": 0}


def test_one_open_row_per_key_outside_set_aside(spark, sf0001, full_history):
    hist, _ = full_history
    multiple = H.repeated_keys(hist.where(F.col("flag")), WIDE_KEY)
    repeated_at_start = H.repeated_keys(J.base_history(spark, sf0001), WIDE_KEY)
    null_safe = [multiple[k].eqNullSafe(repeated_at_start[k]) for k in WIDE_KEY]
    cond = null_safe[0] & null_safe[1] & null_safe[2]
    assert multiple.join(repeated_at_start, cond, "left_anti").count() == 0
    closed_keys = hist.where(~F.col("flag")).select(*WIDE_KEY).distinct()
    reopened = closed_keys.join(hist.where(F.col("flag")).select(*WIDE_KEY), WIDE_KEY, "left_anti")
    assert reopened.count() == 0


def test_stream_history_equals_incremental(spark, sf0001, full_history):
    hist, _ = full_history
    streamed = streams.stream_history_upsert(spark, sf0001)
    assert streamed.exceptAll(hist).isEmpty() and hist.exceptAll(streamed).isEmpty()


def test_incremental_equals_sequential_full_merges(spark, sf0001, full_history):
    """Each delivery merged with a full rebuild of the wide table gives the same history."""
    from ledgerlight.jobs.common import delivery_day, load_raw, read, with_deliveries
    from ledgerlight.plans.wide import wide_table

    hist, _ = full_history
    raw = load_raw(spark, sf0001)
    batch = read(spark, sf0001, "review_batch")
    h = J.base_history(spark, sf0001)
    folder = run_folder(spark, "test-sequential")
    for k in J.delivery_numbers(batch):
        b = wide_table(with_deliveries(raw, batch.where(F.col("batch_no") <= k)))
        write_new_table(H.scd2_apply(h, b, WIDE_KEY, delivery_day(k)).history, f"{folder}/v{k}")
        h = spark.read.parquet(f"{folder}/v{k}")
    assert h.exceptAll(hist).isEmpty() and hist.exceptAll(h).isEmpty()


def test_snapshot_refuses_existing_destination(spark, sf0001):
    hist = J.base_history(spark, sf0001)
    dest = f"{run_folder(spark, 'test-snapshot')}/copy"
    back = export_snapshot(hist, dest)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in hist.schema]
    assert back.exceptAll(hist).isEmpty() and hist.exceptAll(back).isEmpty()
    with pytest.raises(FileExistsError):
        export_snapshot(hist, dest)


def test_roundtrip_entities(spark, sf0001):
    from ledgerlight.jobs.cleaning import entity_roundtrip

    rows = entity_roundtrip(spark, sf0001).collect()
    assert all(r.same_content for r in rows) and len(rows) == 5


def test_as_of_view_has_no_repeated_key_outside_set_aside(spark, sf0001, full_history):
    import datetime as dt

    hist, _ = full_history
    view = H.history_as_of(hist, dt.date(2022, 2, 20))
    repeated = H.repeated_keys(J.base_history(spark, sf0001), WIDE_KEY)
    assert H.repeated_keys(_without_keys(view, repeated), WIDE_KEY).count() == 0


def test_changes_between_pairs_updates_with_older_times(full_history):
    import datetime as dt

    hist, _ = full_history
    changes = H.changes_between(hist, WIDE_KEY, dt.date(2022, 1, 19), dt.date(2022, 4, 30)).collect()
    assert changes
    for r in changes:
        assert r.change in ("inserted", "updated")
        if r.change == "updated":
            assert r.previous_latest_review_date is None or r.previous_latest_review_date < r.latest_review_date
        else:
            assert r.previous_latest_review_date is None


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_full_delivery_history_equals_full_merges(spark, sf0001):
    """Also when stopped after any delivery: each one merged with a wide table rebuilt from all records so far."""
    from ledgerlight.jobs.common import delivery_day, load_raw, read
    from ledgerlight.plans.wide import RawEntities, reviews_with_deliveries, wide_table

    raw = load_raw(spark, sf0001)
    batches = {n: read(spark, sf0001, f"{n}_batch") for n in ("review", "business", "reviewer")}

    def latest(base, batch, key, k):
        came = batch.where(F.col("batch_no") <= k)
        last = came.groupBy(key).agg(F.max("received_at").alias("received_at"))
        new = came.join(last, [key, "received_at"]).drop("batch_no", "received_at")
        return base.join(last, key, "left_anti").unionByName(new, allowMissingColumns=True)

    expected = J.base_history(spark, sf0001)
    root, folder = run_folder(spark, "test-full"), run_folder(spark, "test-full-merges")
    for k in J.delivery_numbers(*batches.values()):
        now = RawEntities(
            latest(raw.business, batches["business"], "business_id", k), raw.checkin,
            reviews_with_deliveries(raw.review, batches["review"].where(F.col("batch_no") <= k)), raw.tip,
            latest(raw.reviewer, batches["reviewer"], "user_id", k),
        )
        merged = H.scd2_apply(expected, wide_table(now), WIDE_KEY, delivery_day(k), mode="attributes", rounding={"avg_stars_single_user": 6})
        write_new_table(merged.history, f"{folder}/v{k}")
        expected = spark.read.parquet(f"{folder}/v{k}")
        J.run_full_delivery_history(spark, sf0001, root, stop_after=k)
    assert same_rows(J.run_full_delivery_history(spark, sf0001, root), expected)


def test_withdrawn_delivery_never_was(spark, sf0001, tmp_path):
    withdrawn = J.history_withdraw_delivery(spark, sf0001, 4)
    for name in ("business", "checkin", "review", "tip", "reviewer"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/review_batch.parquet").where("batch_no <> 4").write.parquet(str(tmp_path / "review_batch.parquet"))
    assert same_rows(withdrawn, J.incremental_history(spark, str(tmp_path)))


def test_check_works_out_the_ends_once(spark, sf0001, full_history, monkeypatch):
    hist, _ = full_history
    kept, copy = [], J.reliable_copy
    monkeypatch.setattr(J, "incremental_history", lambda spark, raw_dir: hist)
    monkeypatch.setattr(J, "reliable_copy", lambda df, label: kept.append(df.columns) or copy(df, label))
    assert sorted(J.history_check(spark, sf0001).collect()) == sorted(H.history_check(hist, WIDE_KEY).collect())
    assert kept == [[*WIDE_KEY, *H.VALIDITY]]


def test_changes_between_goes_through_the_history_once(spark, tmp_path):
    import datetime as dt

    day = lambda d: dt.date(2022, 2, d)
    rows = [("a", day(1), day(5), 1), ("a", day(5), day(5), 2), ("a", day(5), H.FAR_DATE, 3), (None, day(2), H.FAR_DATE, 4), (None, day(1), day(2), None), ("b", day(6), H.FAR_DATE, 5)]
    spark.createDataFrame(rows, "k string, start_date date, end_date date, v int").write.parquet(f"{tmp_path}/history")
    changes = H.changes_between(spark.read.parquet(f"{tmp_path}/history"), ["k"], day(1), day(5), "v")
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    found = sorted(map(tuple, changes.collect()), key=str)
    assert found == [("a", day(5), "updated", 2, 2), ("a", day(5), "updated", 3, 2), (None, day(2), "updated", 4, None)]
