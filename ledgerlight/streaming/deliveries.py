"""Structured Streaming jobs over review deliveries and raw file drops.

A delivery lands as a folder of files and, last, a manifest that names the
folder. Jobs stream the manifests, one a trigger, and read the whole delivery
inside the micro-batch, so the number of its files doesn't matter. Each
micro-batch commits all that it writes, state included, in one step. One that
was broken off is repeated from the state before it; one that was committed
but not yet noted in the checkpoint is skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight import schemas
from ledgerlight.functions import normalize_id, parse_utc_timestamp
from ledgerlight.plans import entities as E
from ledgerlight.sources.commits import StepLog
from ledgerlight.sources.tables import read_table, reliable_copy, write_new_table, write_table

MANIFEST = "batch_no bigint, path string"


def stage_deliveries(batch: DataFrame, landing: str) -> list[int]:
    """Write each delivery of ``batch`` to its own folder under ``landing``, in delivery order, and its manifest.

    Stands in for an upstream system dropping one delivery at a time; the
    list of delivery numbers is one short value per weekly drop.
    """
    numbers = [r[0] for r in batch.select("batch_no").distinct().orderBy("batch_no").collect()]
    folder = f"{landing}/deliveries/{uuid.uuid4().hex[:12]}"
    write_new_table(batch.withColumn("delivery", F.col("batch_no")), folder, partition_by=["delivery"])
    for k in numbers:
        path = f"{folder}/delivery={k}"
        manifest = batch.sparkSession.range(1, numPartitions=1).select(F.lit(k).alias("batch_no"), F.lit(path).alias("path"))
        write_table(manifest, f"{landing}/manifests/{k:05d}", "json")
    return numbers


def for_each_delivery(spark: SparkSession, landing: str, checkpoint: str, apply: Callable[[DataFrame, int, int], None]) -> None:
    """Call ``apply(records, delivery number, micro-batch id)`` for each new delivery, oldest manifest first."""
    stream = spark.readStream.schema(MANIFEST).option("maxFilesPerTrigger", 1).json(f"{landing}/manifests/*")

    def step(micro: DataFrame, batch_id: int) -> None:
        for number, path in micro.collect():  # one manifest
            apply(read_table(spark, path, schema=schemas.REVIEW_BATCH), number, batch_id)

    run_until_drained(stream.writeStream.foreachBatch(step), checkpoint)


def run_until_drained(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (the checkpoint records progress)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- distinct reviewers per business ------------------------------------------------------------


def valid_pairs(reviews: DataFrame) -> DataFrame:
    """Distinct (business, user) pairs of valid review rows; a NULL user is kept as its own value."""
    rows = E.review_rows(reviews).where(E.valid_review_filter())
    return rows.select("business_id", "user_id").distinct()


#: A bucket of the known pairs is made for about so many base reviews, and written by so many tasks.
REVIEWS_PER_BUCKET, TASKS_PER_BUCKET = 500_000, 16


def stream_reviewer_counts_to(
    spark: SparkSession, base_reviews: DataFrame, landing: str, out: str, bucket_size: int = REVIEWS_PER_BUCKET
) -> DataFrame:
    """Keep distinct-reviewer counts current as deliveries stream in; return the current counts.

    State is the set of (business, user) pairs seen so far, in buckets by
    business. A delivery opens only the buckets of the businesses that it
    names. It adds the pairs that are new there and, for each business, how many
    reviewers they bring; a business's current count is the sum of these.
    """
    log = StepLog(spark, out)
    counted = F.count("user_id").cast("int").alias("num_of_user_who_reviewed")

    def add(step: int, pairs: DataFrame, more: dict[str, DataFrame] | None = None) -> None:
        spread = pairs.repartition("bucket", F.pmod(F.xxhash64("user_id"), F.lit(TASKS_PER_BUCKET)))
        counts = pairs.groupBy("business_id").agg(counted)
        log.write(step, {"pairs": spread, "counts": counts} | (more or {}), {"pairs": ["bucket"]})

    def in_buckets(pairs: DataFrame, buckets: int) -> DataFrame:
        return pairs.withColumn("bucket", F.pmod(F.xxhash64("business_id"), F.lit(buckets)).cast("int"))

    if 0 not in log.committed():
        buckets = 1 + base_reviews.count() // bucket_size
        layout = spark.range(1, numPartitions=1).select(F.lit(buckets).cast("int").alias("buckets"))
        add(0, reliable_copy(in_buckets(valid_pairs(base_reviews), buckets), "base-pairs"), {"layout": layout})
    buckets = log.read("layout", 0).first()[0]

    def apply(records: DataFrame, number: int, batch_id: int) -> None:
        if batch_id + 1 in log.committed():
            return
        rows = records.drop("batch_no", "received_at").withColumn("src_file", F.lit(None).cast("string"))
        fresh = in_buckets(valid_pairs(rows), buckets)
        touched = [r[0] for r in fresh.select("bucket").distinct().collect()]
        seen = log.read("pairs").where(F.col("bucket").isin(touched)).select(F.col("business_id").alias("_business"), F.col("user_id").alias("_user"))
        same = (F.col("business_id") == F.col("_business")) & F.col("user_id").eqNullSafe(F.col("_user"))
        add(batch_id + 1, reliable_copy(fresh.join(seen, same, "left_anti"), "new-pairs"))

    for_each_delivery(spark, landing, f"{out}/_checkpoint", apply)
    return log.read("counts").groupBy("business_id").agg(
        F.sum("num_of_user_who_reviewed").cast("int").alias("num_of_user_who_reviewed")
    )


# --- repeated records within seven days ---------------------------------------------------------

CONTENT_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
REPEAT_DAYS = 7


def first_in_window(records: DataFrame, kept: DataFrame | None, days: int = REPEAT_DAYS) -> DataFrame:
    """Records whose content was not kept within the ``days`` before they arrived.

    ``kept`` holds what was kept of earlier deliveries. Equal records that
    arrived together are reduced to one before the shuffle by content, so a
    record repeated very often stays a short list of arrival times.
    """
    rows = records.withColumn("old", F.lit(False))
    if kept is not None:
        since = records.agg(F.min("received_at")).first()[0]
        if since is not None:
            kept = kept.where(F.col("received_at") >= F.lit(since - dt.timedelta(days=days)))
        rows = kept.select(*records.columns).withColumn("old", F.lit(True)).unionByName(rows)
    arrivals = rows.groupBy(*CONTENT_COLUMNS, "received_at").agg(F.max("old").alias("old"), F.min("batch_no").alias("batch_no"))
    by_content = arrivals.groupBy(*CONTENT_COLUMNS).agg(
        F.array_sort(F.collect_list(F.struct("received_at", "old", "batch_no"))).alias("all")
    )
    chosen = F.expr(
        f"""aggregate(all, slice(all, 1, 0), (a, x) -> if(
              size(a) = 0 or x.old or x.received_at > element_at(a, -1).received_at + interval {days} days, concat(a, array(x)), a))"""
    )
    return (
        by_content.select(*CONTENT_COLUMNS, F.explode(F.filter(chosen, lambda x: ~x["old"])).alias("x"))
        .select(*CONTENT_COLUMNS, "x.batch_no", "x.received_at")
        .select(*records.columns)
    )


def stream_review_dedup_to(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Drop delivered records whose equal content was kept within the previous seven days.

    The only state is what was kept, of which a delivery reads the last seven
    days of arrivals.
    """
    log = StepLog(spark, out)

    def apply(records: DataFrame, number: int, batch_id: int) -> None:
        done = log.committed()
        if batch_id not in done:
            log.write(batch_id, {"kept": first_in_window(records, log.read("kept") if done else None)})

    for_each_delivery(spark, landing, f"{out}/_checkpoint", apply)
    return log.read("kept").drop("step")


# --- hourly windows with late records dropped --------------------------------------------------

LATENESS = dt.timedelta(days=2)


def hourly_counts(records: DataFrame, carried_max, lateness: dt.timedelta = LATENESS):
    """Drop late records and count the rest per business and hour of review time.

    A record is late when its review time is more than ``lateness`` before
    the greatest review time among records received strictly earlier. That
    running maximum is computed without ordering all records in one task:
    arrivals are cut into minute buckets, bucket maxima (one row per minute)
    give the maximum of all earlier buckets, and a window per bucket gives
    the maximum of earlier records within it. ``carried_max`` is the greatest
    review time of all earlier micro-batches. Returns (counts, new maximum).
    """
    rows = records.select(
        normalize_id("business_id").alias("business_id"),
        parse_utc_timestamp("date").alias("review_time"),
        F.col("received_at"),
    ).where(F.col("review_time").isNotNull())
    bucketed = rows.withColumn("_bucket", F.date_trunc("minute", F.col("received_at")))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max("review_time").alias("_bmax"))
    before = per_bucket.withColumn(
        "_prior", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", "_prior")
    arrival = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("received_at"))
    within = Window.partitionBy("_bucket").orderBy(arrival).rangeBetween(Window.unboundedPreceding, -1)
    seen = bucketed.withColumn("_inner", F.max("review_time").over(within)).join(before, "_bucket", "left")
    carried = F.lit(carried_max).cast("timestamp") if carried_max is not None else F.lit(None).cast("timestamp")
    known = F.greatest(carried, F.col("_prior"), F.col("_inner"))
    late = known.isNotNull() & (F.col("review_time") < known - F.expr(f"INTERVAL {lateness.days} DAYS"))
    kept = seen.where(~late)
    counts = kept.groupBy("business_id", F.date_trunc("hour", "review_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    new_max = rows.agg(F.max("review_time")).first()[0]
    if carried_max is not None and (new_max is None or new_max < carried_max):
        new_max = carried_max
    return counts, new_max


def stream_hourly_reviews_to(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Hourly review counts per business over the delivery stream, late records dropped.

    Each delivery carries on the greatest review time and the counts of the
    windows that are still open. A window closes, and its count is written for
    good, once it ends before all review times that aren't late. Returns the
    closed windows and those still open at the end.
    """
    log = StepLog(spark, out)

    def apply(records: DataFrame, number: int, batch_id: int) -> None:
        done = log.committed()
        if batch_id in done:
            return
        last = max(done, default=None)
        counts, greatest = hourly_counts(records, log.read("greatest", last).first()[0] if done else None)
        if done:
            counts = counts.unionByName(log.read("open", last))
        counts = counts.groupBy("business_id", "window_start").agg(F.sum("reviews").cast("long").alias("reviews"))
        ended = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(greatest).cast("timestamp") - F.expr(f"INTERVAL {LATENESS.days} DAYS")
        closed = F.coalesce(ended, F.lit(False))
        newest = spark.createDataFrame([(greatest,)], "max_review_time timestamp")
        log.write(batch_id, {"closed": counts.where(closed), "open": counts.where(~closed), "greatest": newest})

    for_each_delivery(spark, landing, f"{out}/_checkpoint", apply)
    return log.read("closed").drop("step").unionByName(log.read("open", max(log.committed())))


# --- landing drops ------------------------------------------------------------------------------


def stream_landing_to(spark: SparkSession, lines_dir: str, out: str) -> DataFrame:
    """Classify raw JSON lines as they land; write parsed records per file and quarantine bad lines."""
    from ledgerlight.sources.landing import FILE_SCHEMAS, classify_lines, quarantine, typed_records

    stream = spark.readStream.schema(schemas.LANDING_LINES).parquet(lines_dir)

    log = StepLog(spark, out)

    def apply(micro: DataFrame, batch_id: int) -> None:
        if batch_id in log.committed():
            return
        classified = micro.transform(classify_lines)
        tables = {name.removesuffix(".json"): typed_records(classified, name) for name in FILE_SCHEMAS}
        status = classified.select("line_id", "file_name", "line_no", "status")
        log.write(batch_id, {**tables, "quarantine": quarantine(classified), "status": status})

    run_until_drained(stream.writeStream.foreachBatch(apply), f"{out}/_checkpoint")
    return log.read("status").drop("step")
