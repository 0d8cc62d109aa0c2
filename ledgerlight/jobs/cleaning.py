"""Cleaning jobs: cleaned entity tables, their audit rows, per-business counts and the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions import parse_utc_timestamp
from ledgerlight.jobs.common import load_raw, read
from ledgerlight.operators.audit import dataset_profile, reconcile_counts, shard_counts
from ledgerlight.operators.columns import (
    bound_outliers,
    cast_columns,
    conditional_update as update_where,
    fill_missing,
    flatten_struct,
    order_by_key,
)
from ledgerlight.operators.joins import attach_group_metric
from ledgerlight.plans import entities as E
from ledgerlight.plans.wide import wide_table as build_wide
from ledgerlight.schemas import DAY_NAMES, SHARD_COLUMN
from ledgerlight.sources.tables import read_table, roundtrip, run_folder, write_new_table

# --- cleaned entities -------------------------------------------------------------------------


def clean_business(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned businesses, one row per business and category, ordered by business_id."""
    table = E.clean_business(read(spark, raw_dir, "business")).table
    return order_by_key(table, "business_id", ["categories", "stars", "review_count", "name", "address"])


def business_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.clean_business(read(spark, raw_dir, "business")).audit


def checkin_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_by_key(E.checkin_counts(read(spark, raw_dir, "checkin")), "business_id")


def clean_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned reviews ordered by business_id (ties split by review id so a hot business spans tasks)."""
    table = E.clean_review(read(spark, raw_dir, "review")).table
    return order_by_key(table, "business_id", ["review_id", "user_id", "review_date"])


def review_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.clean_review(read(spark, raw_dir, "review")).audit


def reviewer_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    clean = E.clean_review(read(spark, raw_dir, "review")).table
    return order_by_key(E.reviewer_counts(clean), "business_id")


def clean_tip(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.clean_tip(read(spark, raw_dir, "tip")).table


def tip_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.clean_tip(read(spark, raw_dir, "tip")).audit


def tip_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    clean = E.clean_tip(read(spark, raw_dir, "tip")).table
    return order_by_key(E.tip_counts(clean), "business_id")


def clean_user(spark: SparkSession, raw_dir: str) -> DataFrame:
    table = E.clean_user(read(spark, raw_dir, "reviewer")).table
    return order_by_key(table, "user_id", ["elite", "friends"])


def user_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.clean_user(read(spark, raw_dir, "reviewer")).audit


def business_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.business_dimension(E.clean_business(read(spark, raw_dir, "business")).table)


def user_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.user_dimension(read(spark, raw_dir, "reviewer"))


def pair_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.pair_summary(E.review_ratings(read(spark, raw_dir, "review")))


def wide_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tipped businesses x categories x reviewers with their counts and details."""
    return build_wide(load_raw(spark, raw_dir))


def wide_fill_missing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Wide table with missing check-in and reviewer counts set to 0."""
    return fill_missing(wide_table(spark, raw_dir), {"checkin_count": 0, "num_of_user_who_reviewed": 0})


def review_with_reviewer_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    clean = E.clean_review(read(spark, raw_dir, "review")).table
    return attach_group_metric(clean, E.reviewer_counts(clean), "business_id")


def tip_with_tip_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    clean = E.clean_tip(read(spark, raw_dir, "tip")).table
    return attach_group_metric(clean, E.tip_counts(clean), "business_id")


# --- corrections and appends ------------------------------------------------------------------


def conditional_update(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned businesses with stars corrected to 4.0 for Pennsylvania businesses under 10 reviews."""
    clean = E.clean_business(read(spark, raw_dir, "business")).table
    return update_where(clean, (F.col("state") == "PA") & (F.col("review_count") < 10), "stars", 4.0)


def conform_to(df: DataFrame, target: DataFrame, renames: dict[str, str], types: dict[str, str]) -> DataFrame:
    """Rename and convert new raw rows to a target table's columns and types, by name.

    Text date-times are parsed with the raw layout; other values are converted
    leniently (NULL when they do not fit), then cast to the target type so no
    column is widened by the union.
    """
    renamed = df.withColumnsRenamed(renames)
    converted = cast_columns(renamed, types)
    target_types = dict(target.dtypes)
    return converted.select(*[F.col(c).cast(target_types[c]).alias(c) for c in target.columns])


def append_conformed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned reviews followed by the first delivery's records, conformed to the same columns."""
    clean = E.clean_review(read(spark, raw_dir, "review")).table
    first = read(spark, raw_dir, "review_batch").where(F.col("batch_no") == 1)
    conformed = conform_to(
        first, clean, {"date": "review_date"},
        {"useful": "int", "funny": "int", "cool": "int", "review_date": "timestamp"},
    )
    return clean.unionByName(conformed)


# --- profiles and reconciliation --------------------------------------------------------------

PROFILE_NAMES = {
    "business": "Business Dataset",
    "tip": "Tip Dataset",
    "checkin": "Checkin Dataset",
    "reviewer": "User Dataset",
    "review": "Review Dataset",
}


def raw_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count and field names of each raw entity; sharded entities read as one table."""
    frames = {label: read(spark, raw_dir, name) for name, label in PROFILE_NAMES.items()}
    return dataset_profile(frames, exclude=[SHARD_COLUMN])


def shard_reconcile(spark: SparkSession, raw_dir: str, check: bool = True) -> DataFrame:
    """Rows per shard and in total for the sharded review and user tables.

    With ``check``, the load fails when a combined count differs from the sum
    of its shards.
    """
    counts = shard_counts(read(spark, raw_dir, "review"), "review").unionByName(
        shard_counts(read(spark, raw_dir, "reviewer"), "user")
    )
    if check:
        reconcile_counts(counts)
    return counts


# --- quarantine and bounds --------------------------------------------------------------------


def review_quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw review rows the review filter drops, all raw columns plus the first reason that applies."""
    votes = [E.lenient_int(c) for c in ("useful", "funny", "cool")]
    any_null_vote = votes[0].isNull() | votes[1].isNull() | votes[2].isNull()
    any_neg_vote = (votes[0] < 0) | (votes[1] < 0) | (votes[2] < 0)
    reason = (
        F.when(F.col("stars").isNull(), F.lit("null_stars"))
        .when(F.col("stars") < 0, F.lit("negative_stars"))
        .when(any_null_vote, F.lit("null_votes"))
        .when(any_neg_vote, F.lit("negative_votes"))
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def review_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return review_quarantine_rows(read(spark, raw_dir, "review")).select("review_id", "src_file", "reason")


def review_batch_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered review records that review cleaning rejects, with the first reason; a quarantine table keeps all their columns."""
    rejected = review_quarantine_rows(read(spark, raw_dir, "review_batch"))
    stored = roundtrip(rejected, run_folder(spark, "review_batch_quarantine"))
    return stored.select("review_id", "batch_no", "received_at", "reason")


#: What ``current_reviews`` returns, as DuckDB SQL.
CURRENT_REVIEWS_SQL = r"""
    WITH r AS (
        SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, NULL::TIMESTAMP AS received_at FROM review
        UNION ALL
        SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, received_at FROM review_batch
    )
    SELECT * FROM r
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast(date AS TIMESTAMP) END DESC NULLS LAST,
        received_at DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST,
        useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST, date DESC NULLS LAST) = 1
"""


def current_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each review once, in its newest version over the base table and all deliveries, written to a new table.

    The latest valid date wins, then the later arrival (base rows count as
    earliest), then the greater values, so neither the order of deliveries nor
    repeated ones matter. Structs compare field by field, with NULL lowest and
    NaN highest; the maximum is combined in each task before the shuffle.
    """
    values = ["stars", "text", "user_id", "business_id", "useful", "funny", "cool", "date"]
    batch = read(spark, raw_dir, "review_batch").select("review_id", "received_at", *values)
    base = read(spark, raw_dir, "review").select("review_id", F.lit(None).cast(batch.schema["received_at"].dataType).alias("received_at"), *values)
    version = F.struct(parse_utc_timestamp("date").alias("at"), "received_at", *values)
    newest = base.unionByName(batch).groupBy("review_id").agg(F.max(version).alias("v"))
    columns = ["user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date", "received_at"]
    return roundtrip(newest.select("review_id", *[f"v.{c}" for c in columns]), run_folder(spark, "current_reviews"))


def review_bound_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw reviews with stars clamped to [1, 5] and votes to [0, 100000]."""
    raw = read(spark, raw_dir, "review").select("review_id", "src_file", "stars", "useful", "funny", "cool")
    return bound_outliers(
        raw, {"stars": (1.0, 5.0), "useful": (0, 100000), "funny": (0, 100000), "cool": (0, 100000)}, "clamp"
    )


def business_bound_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw businesses whose stars, review count and coordinates all lie within bounds."""
    return bound_outliers(
        read(spark, raw_dir, "business"),
        {"stars": (1.0, 5.0), "review_count": (0, 10000000), "latitude": (-90.0, 90.0), "longitude": (-180.0, 180.0)},
        "drop",
    )


def business_hours_flat(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each business row with its opening hours as seven ``<Day>_hours`` columns."""
    days = sorted(DAY_NAMES)
    flat = flatten_struct(read(spark, raw_dir, "business").select("business_id", "name", "hours"), "hours", days,
                          "_hours")
    return flat


# --- round trip ------------------------------------------------------------------------------


def entity_roundtrip(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save each cleaned entity to its own new location, read it back and compare.

    ``same_content`` compares the two as multisets with ``exceptAll`` both
    ways (a distributed anti-join), and also requires equal column names,
    order and types.
    """
    root = out_dir or run_folder(spark, "entity_roundtrip")
    raw = load_raw(spark, raw_dir)
    tables = {
        "business": E.clean_business(raw.business).table,
        "checkin": E.checkin_counts(raw.checkin),
        "review": E.clean_review(raw.review).table,
        "tip": E.clean_tip(raw.tip).table,
        "user": E.clean_user(raw.reviewer).table,
    }
    rows = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        write_new_table(df, path)
        back = read_table(spark, path, schema=df.schema)
        same_schema = [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        diff = back.exceptAll(df).unionByName(df.exceptAll(back)).limit(1)
        rows.append(
            back.agg(F.count(F.lit(1)).alias("num_rows")).select(
                F.lit(name).alias("entity"),
                "num_rows",
                (F.lit(same_schema) & F.lit(diff.isEmpty())).alias("same_content"),
            )
        )
    from ledgerlight.sources.tables import append_union

    return append_union(rows)
