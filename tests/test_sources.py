"""Sources and sinks: JSON-lines shards read as one table, new-location writes, conformed appends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlight.jobs import cleaning
from ledgerlight.jobs.common import read
from ledgerlight.operators.audit import observe_audit, quality_audit, reconcile_counts, shard_counts
from ledgerlight.operators.columns import cast_columns
from ledgerlight.plans import entities as E
from ledgerlight.session import scale_settings
from ledgerlight.sources.tables import read_entity, run_folder, write_new_table


def test_json_shards_read_as_one_table(spark, sf0001):
    review = read(spark, sf0001, "review")
    folder = run_folder(spark, "test-json")
    shards = []
    for i, name in enumerate(sorted(r[0] for r in review.select("src_file").distinct().collect())):
        path = f"{folder}/shard{i}"
        review.where(F.col("src_file") == name).write.json(path)
        shards.append(path)
    back = read_entity(spark, shards, "review", fmt="json")
    assert back.schema == review.schema
    assert back.exceptAll(review).isEmpty() and review.exceptAll(back).isEmpty()


def test_write_refuses_existing_table(spark):
    path = f"{run_folder(spark, 'test-new')}/t"
    write_new_table(spark.range(3), path)
    with pytest.raises(FileExistsError):
        write_new_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_unknown_cast_target_raises(spark):
    with pytest.raises(ValueError):
        cast_columns(spark.range(1), {"id": "decimal"})


def test_append_conformed_keeps_types(spark, sf0001):
    appended = cleaning.append_conformed(spark, sf0001)
    clean = cleaning.clean_review(spark, sf0001)
    assert appended.dtypes == clean.dtypes
    first = read(spark, sf0001, "review_batch").where("batch_no = 1").count()
    assert appended.count() == clean.count() + first


def test_shard_reconcile_totals(spark, sf0001):
    rows = cleaning.shard_reconcile(spark, sf0001).collect()
    for dataset in ("review", "user"):
        parts = sum(r.num_rows for r in rows if r.dataset == dataset and r.src_file is not None)
        whole = [r.num_rows for r in rows if r.dataset == dataset and r.src_file is None]
        assert whole == [parts]


def test_scale_settings_size_partitions():
    conf = scale_settings(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 51200
    assert conf["spark.sql.files.maxPartitionBytes"] == "819m"
    assert scale_settings(1024**4, 800)["spark.sql.files.maxPartitionBytes"] == "256m"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_observed_audit_equals_audit_aggregate(spark, sf0001):
    rows = E.review_rows(read(spark, sf0001, "review"))
    observed, counters = observe_audit(rows, "reviews", E.REVIEW_AUDITED)
    observed.write.format("noop").mode("overwrite").save()
    assert counters.get == quality_audit(rows, E.REVIEW_AUDITED).first().asDict()


def test_lost_shard_fails_reconciling(spark, sf0001):
    reviews = read(spark, sf0001, "review")
    reconcile_counts(shard_counts(reviews, "review", reviews))
    lost = reviews.where("src_file <> 'review_11.json'")
    with pytest.raises(ValueError, match="review"):
        reconcile_counts(shard_counts(reviews, "review", lost))
