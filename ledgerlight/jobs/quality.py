"""Data-quality findings on the raw records: id collisions, dangling references, conflicting and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions import normalize_id, parse_utc_timestamp
from ledgerlight.jobs.common import read
from ledgerlight.sources.tables import append_union

COLLISION_SOURCES = [("business", "business", "business_id"), ("user", "reviewer", "user_id"), ("review", "review", "review_id")]


def id_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Normalised ids shared by two or more distinct raw ids, per entity.

    Raw ids are made distinct first, so a group holds one row per raw id that
    maps to it, never the entity's rows.
    """
    found = []
    for entity, table, column in COLLISION_SOURCES:
        ids = read(spark, raw_dir, table).select(F.col(column).alias("raw_id")).where(F.col("raw_id").isNotNull()).distinct()
        groups = ids.groupBy(normalize_id("raw_id").alias("normalised_id")).agg(
            F.array_sort(F.collect_list("raw_id")).alias("raw_ids"), F.count(F.lit(1)).alias("raw_count")
        )
        found.append(groups.where(F.col("raw_count") >= 2).select(F.lit(entity).alias("entity"), "*"))
    return append_union(found)


REFERENCES = [
    ("review", "business_id", "business"),
    ("tip", "business_id", "business"),
    ("checkin", "business_id", "business"),
    ("review", "user_id", "user"),
    ("tip", "user_id", "user"),
]


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows referring to a business or user id that has no record, counted per id."""
    known = {
        "business": read(spark, raw_dir, "business").select(normalize_id("business_id").alias("id")).distinct(),
        "user": read(spark, raw_dir, "reviewer").select(normalize_id("user_id").alias("id")).distinct(),
    }
    found = []
    for source, column, ref in REFERENCES:
        refs = read(spark, raw_dir, source).select(normalize_id(column).alias("id")).where(F.col("id").isNotNull())
        missing = refs.join(known[ref], "id", "left_anti")
        found.append(
            missing.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(source).alias("source"), F.lit(ref).alias("ref"), "id", "rows"
            )
        )
    return append_union(found)


CONTENT = ["user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]


def review_id_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw review ids delivered with two or more distinct contents (NULLs and NaNs equal)."""
    versions = read(spark, raw_dir, "review").groupBy("review_id", *CONTENT).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").cast("long").alias("rows")
    )
    return per_id.where(F.col("versions") >= 2)


def _micros(ts: F.Column) -> F.Column:
    """Microseconds since the epoch of a zone-less timestamp, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def late_batch_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered records whose review time is older than one already known for the same review id.

    Known times come from the base reviews (one maximum per delivered id) and from
    records of the same id received strictly earlier (a running maximum over
    a window ordered by arrival, whose frame stops before the current arrival
    time, so records arriving together do not see each other).
    """
    delivered = read(spark, raw_dir, "review_batch").select("review_id").distinct()
    base = (
        read(spark, raw_dir, "review")
        .select("review_id", "date")
        .join(delivered, "review_id", "left_semi")
        .select("review_id", parse_utc_timestamp("date").alias("t"))
        .groupBy("review_id")
        .agg(F.max("t").alias("base_latest"))
    )
    batch = read(spark, raw_dir, "review_batch").select(
        "review_id", "batch_no", "received_at", parse_utc_timestamp("date").alias("review_time")
    )
    arrival = _micros(F.col("received_at"))
    w = Window.partitionBy("review_id").orderBy(arrival).rangeBetween(Window.unboundedPreceding, -1)
    seen = batch.withColumn("earlier_latest", F.max("review_time").over(w))
    known = seen.join(base, "review_id", "left").withColumn(
        "known_latest", F.greatest(F.col("base_latest"), F.col("earlier_latest"))
    )
    return known.where(F.col("review_time") < F.col("known_latest")).select(
        "review_id", "batch_no", "received_at", "review_time", "known_latest"
    )
