"""Streams give the same result when a delivery has many files and when a write is broken off."""

import pytest

from ledgerlight.jobs.common import read
from ledgerlight.sources import commits
from ledgerlight.sources.tables import run_folder
from ledgerlight.streaming import deliveries as D


def _reviewer_counts(spark, raw_dir, landing, out):
    return D.stream_reviewer_counts_to(spark, read(spark, raw_dir, "review"), landing, out, bucket_size=100)


JOBS = {
    "counts": _reviewer_counts,
    "repeats": lambda spark, raw_dir, landing, out: D.stream_review_dedup_to(spark, landing, out),
    "hours": lambda spark, raw_dir, landing, out: D.stream_hourly_reviews_to(spark, landing, out),
}


@pytest.mark.parametrize("name", JOBS)
def test_broken_off_write_is_repeated(spark, sf0001, name, monkeypatch):
    job, folder = JOBS[name], run_folder(spark, f"test-stream-{name}")
    records = read(spark, sf0001, "review_batch").where("batch_no <= 4")
    D.stage_deliveries(records, f"{folder}/whole")
    want = job(spark, sf0001, f"{folder}/whole", f"{folder}/want")
    D.stage_deliveries(records.where("batch_no <= 3").repartition(3), f"{folder}/landing")
    create, calls = commits.create_marker, []

    def fail_once(session, path):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("lost just before the commit")
        create(session, path)

    monkeypatch.setattr(commits, "create_marker", fail_once)
    with pytest.raises(Exception, match="lost just before the commit"):
        job(spark, sf0001, f"{folder}/landing", f"{folder}/out")
    D.stage_deliveries(records.where("batch_no > 3").repartition(3), f"{folder}/landing")
    got = job(spark, sf0001, f"{folder}/landing", f"{folder}/out")
    assert want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_deliveries_are_staged_in_one_pass(spark, sf0001, monkeypatch):
    written, write = [], D.write_new_table
    monkeypatch.setattr(D, "write_new_table", lambda df, path, **how: written.append(path) or write(df, path, **how))
    records, folder = read(spark, sf0001, "review_batch"), run_folder(spark, "test-staged")
    numbers = D.stage_deliveries(records, folder)
    assert len(numbers) > 1 and len(written) == 1
    manifests = {r.batch_no: r.path for r in spark.read.schema(D.MANIFEST).json(f"{folder}/manifests/*").collect()}
    staged = spark.read.schema(records.schema).parquet(manifests[numbers[1]])
    want = records.where(f"batch_no = {numbers[1]}")
    assert staged.exceptAll(want).isEmpty() and want.exceptAll(staged).isEmpty()
