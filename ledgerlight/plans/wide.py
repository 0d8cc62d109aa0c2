"""The consolidated wide table: tipped businesses x categories x reviewers.

Built from per-business counts and per-(user, business) summaries, all
aggregated before any join so only summaries move through the join shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.joins import left_enrich, left_join_skew_safe
from ledgerlight.plans import entities as E

WIDE_COLUMNS = [
    "user_id",
    "business_id",
    "tip_count",
    "checkin_count",
    "num_of_user_who_reviewed",
    "business_name",
    "city",
    "state",
    "postal_code",
    "stars",
    "review_count",
    "categories",
    "avg_stars_single_user",
    "latest_review_date",
    "user_name",
    "member_since",
]

# Key of a wide row for history tracking.
WIDE_KEY = ["user_id", "business_id", "categories"]


@dataclass
class RawEntities:
    """The five raw entities (reviews may already include later deliveries)."""

    business: DataFrame
    checkin: DataFrame
    review: DataFrame
    tip: DataFrame
    reviewer: DataFrame


@dataclass
class WideParts:
    tip_counts: DataFrame
    checkin_counts: DataFrame
    reviewer_counts: DataFrame
    business_dimension: DataFrame
    pair_summary: DataFrame
    user_dimension: DataFrame


def wide_parts(raw: RawEntities) -> WideParts:
    business = E.clean_business(raw.business).table
    pairs = E.pair_summary(E.review_ratings(raw.review))
    tips = E.clean_tip(raw.tip).table
    return WideParts(
        tip_counts=E.tip_counts(tips),
        checkin_counts=E.checkin_counts(raw.checkin),
        reviewer_counts=E.rated_reviewer_counts(pairs),
        business_dimension=E.business_dimension(business),
        pair_summary=pairs,
        user_dimension=E.user_dimension(raw.reviewer),
    )


def join_wide(parts: WideParts) -> DataFrame:
    """Attach counts, business attributes, pair summaries and user details to tipped businesses.

    Users are attached to the pair summaries first, while a pair is one narrow
    row; only then is each pair repeated for every category of its business,
    with all the business's columns. That last join is skew-safe, since one
    business can hold a large share of all reviews.

    Every input is already distinct on its columns and each attachment adds
    all columns of the attached row, so the joined rows are distinct: the
    whole-row de-duplication of the definition holds without another shuffle.
    """
    per_business = left_enrich(
        parts.tip_counts,
        [
            (parts.checkin_counts, "business_id"),
            (parts.reviewer_counts, "business_id"),
            (parts.business_dimension, "business_id"),
        ],
    )
    pairs = parts.pair_summary.join(parts.user_dimension, "user_id", "left")
    # Every business with a review has a count of reviewers, if only 0.
    unreviewed = F.col("num_of_user_who_reviewed").isNull()
    return left_join_skew_safe(per_business, pairs, "business_id", unreviewed).select(*WIDE_COLUMNS)


def wide_table(raw: RawEntities) -> DataFrame:
    return join_wide(wide_parts(raw))


def restrict_to_businesses(raw: RawEntities, business_ids: DataFrame) -> RawEntities:
    """Keep only the raw rows whose normalised business_id is in ``business_ids``.

    Every wide row depends only on its own business's rows (and the user
    dimension), so the wide table of a set of businesses is computed from
    their rows alone. Users are not restricted.
    """
    from ledgerlight.functions import normalize_id

    ids = business_ids.select(F.col("business_id").alias("_bid")).distinct()

    def keep(df: DataFrame) -> DataFrame:
        return df.join(ids, normalize_id("business_id") == F.col("_bid"), "left_semi")

    return RawEntities(keep(raw.business), keep(raw.checkin), keep(raw.review), keep(raw.tip), raw.reviewer)


def reviews_with_deliveries(review: DataFrame, batch: DataFrame) -> DataFrame:
    """Review records plus delivered records (delivery columns dropped, no shard name)."""
    delivered = batch.drop("batch_no", "received_at").withColumn("src_file", F.lit(None).cast("string"))
    return review.unionByName(delivered)


def touched_businesses(batch: DataFrame) -> DataFrame:
    """Normalised business ids named by delivered review records."""
    from ledgerlight.functions import normalize_id

    return batch.select(normalize_id("business_id").alias("business_id")).where(
        F.col("business_id").isNotNull()
    ).distinct()


def update_wide(previous_wide: DataFrame, raw_with_delivery: RawEntities, delivery: DataFrame) -> DataFrame:
    """Bring a wide table up to date after a review delivery.

    Rows of businesses the delivery does not name are kept as they are; the
    rows of the named businesses are recomputed from their raw rows (base
    reviews plus everything delivered so far). Equal to a full rebuild.
    """
    touched = touched_businesses(delivery)
    kept = previous_wide.join(touched, "business_id", "left_anti").select(*WIDE_COLUMNS)
    fresh = wide_table(restrict_to_businesses(raw_with_delivery, touched))
    return kept.unionByName(fresh)
