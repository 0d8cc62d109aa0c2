"""Jobs that write tables: every table is there, and files that are missing or cut short fail a load."""

from __future__ import annotations

import pytest

from ledgerlight.jobs import cleaning, history, landing, loads
from ledgerlight.jobs.common import CATCH_UP_DAY, load_raw, read, with_deliveries
from ledgerlight.plans.entities import clean_review
from ledgerlight.sources.commits import StepLog
from ledgerlight.sources.shards import IncompleteShards, write_shards
from ledgerlight.sources.tables import list_children, run_folder


def same_rows(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_wide_table_from_shards(spark, request, tables):
    raw_dir = request.getfixturevalue(tables)
    folder, out = run_folder(spark, "test-shards"), run_folder(spark, "test-shards-out")
    write_shards({n: read(spark, raw_dir, n) for n in ("business", "checkin", "review", "tip", "reviewer")}, folder)
    assert same_rows(loads.wide_table_from_shards(spark, folder, out), cleaning.wide_table(spark, raw_dir))
    log = StepLog(spark, out)
    assert same_rows(log.read("review", 0), cleaning.clean_review(spark, raw_dir))
    assert same_rows(log.read("user_audit", 0), cleaning.user_audit(spark, raw_dir))
    assert same_rows(log.read("tip_counts", 1), cleaning.tip_counts(spark, raw_dir))
    assert same_rows(log.read("reviewer_counts", 1), cleaning.reviewer_counts(spark, raw_dir))


def test_incomplete_shards_fail_before_cleaning(spark, tmp_path):
    """The reviews are made up for the test."""
    rows = spark.createDataFrame([(f"r{i}", "b", f"s{i % 2}.json") for i in range(6)], "review_id string, business_id string, src_file string")
    for fault in ("missing", "short", "cut"):
        folder = tmp_path / fault
        write_shards({"review": rows}, str(folder))
        shard = folder / "review" / "shard=s1.json"
        if fault == "missing":
            shard.rename(tmp_path / "elsewhere")
        else:
            file = next(f for f in shard.iterdir() if f.name.startswith("part") and f.stat().st_size)
            text = file.read_text()
            (shard / f".{file.name}.crc").unlink()
            file.write_text(text[: text.rindex("{")] if fault == "short" else text[:-8] + "\n")
        with pytest.raises(IncompleteShards, match="s1.json"):
            loads.wide_table_from_shards(spark, str(folder), str(tmp_path / f"{fault}-out"))
        assert not (tmp_path / f"{fault}-out").exists()


def test_written_tables(spark, sf0001):
    for job, lazy, others in [
        (loads.clean_business, cleaning.clean_business, ["audit"]),
        (loads.clean_review, cleaning.clean_review, ["audit", "reviewer_counts"]),
        (loads.clean_tip, cleaning.clean_tip, ["audit", "tip_counts"]),
        (loads.clean_user, cleaning.clean_user, ["audit"]),
        (loads.checkin_counts, cleaning.checkin_counts, []),
        (loads.scd2_init, history.scd2_init, []),
        (loads.detect_changes, history.detect_changes, ["set_aside"]),
        (loads.merge_expire_insert, history.merge_expire_insert, ["set_aside"]),
        (loads.scd2_apply, history.scd2_apply, ["set_aside"]),
        (loads.scd2_apply_attributes, history.scd2_apply_attributes, ["set_aside"]),
    ]:
        root = run_folder(spark, "test-written")
        assert same_rows(job(spark, sf0001, root), lazy(spark, sf0001)), job.__name__
        assert all(StepLog(spark, root).read(name).columns for name in others)


def test_whole_job(spark, sf0001, monkeypatch):
    root = run_folder(spark, "test-whole-job")
    merged = loads.end_to_end_run(spark, sf0001, root)
    assert same_rows(merged, history.scd2_apply(spark, sf0001))
    all_reviews = with_deliveries(load_raw(spark, sf0001), read(spark, sf0001, "review_batch"))
    tables = [StepLog(spark, f"{root}/tables/{name}") for name in list_children(spark, f"{root}/tables")]
    assert same_rows(tables[1].read("review", 0), clean_review(all_reviews.review).table)
    assert same_rows(spark.read.parquet(f"{root}/snapshot/v1"), merged)

    with monkeypatch.context() as broken:
        broken.setattr(loads, "join_wide", lambda parts: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.run(spark, all_reviews, root, CATCH_UP_DAY)
    assert same_rows(loads.run(spark, all_reviews, root, CATCH_UP_DAY), merged)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_quarantine_and_parsed_lines_are_written(spark, request, tables):
    raw_dir, root = request.getfixturevalue(tables), run_folder(spark, "test-parsed")
    assert same_rows(loads.landing_parse(spark, raw_dir, root), landing.landing_parse(spark, raw_dir))
    log = StepLog(spark, root)
    written = sum(log.read(name, 1).count() for name in ("business", "checkin", "tip", "quarantine"))
    assert written == read(spark, raw_dir, "landing_lines").count()
    root = run_folder(spark, "test-rejected")
    assert same_rows(loads.review_quarantine(spark, raw_dir, root), cleaning.review_quarantine(spark, raw_dir))
    assert {"text", "stars", "reason"} < set(StepLog(spark, root).read("quarantine", 0).columns)
