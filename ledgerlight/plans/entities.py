"""Cleaning plans for the five raw entities and the summaries built from them.

Each cleaner is a lazy composition of the generic operators, in a fixed step
order: the order decides which rows an audit sees and whether rows that become
equal through normalising are merged. A cleaner returns the cleaned table and
the audit row computed just before its filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions import lenient_int, normalize_id, parse_flag, parse_utc_date, parse_utc_timestamp
from ledgerlight.operators.audit import quality_audit
from ledgerlight.operators.columns import cross_explode, filter_non_negative, non_negative, split_explode


@dataclass
class Cleaned:
    """A cleaned table and the audit row of the rows its filter looked at."""

    table: DataFrame
    audit: DataFrame
    before_filter: DataFrame


BUSINESS_AUDITED = ["stars", "review_count"]
REVIEW_AUDITED = ["stars", "useful", "funny", "cool"]
TIP_AUDITED = ["compliment_count"]
USER_AUDITED = ["user_review_count", "user_average_stars", "fans"]


def _cleaned(before: DataFrame, audited: list[str], distinct_after: bool = True) -> Cleaned:
    kept = filter_non_negative(before, audited)
    return Cleaned(kept.distinct() if distinct_after else kept, quality_audit(before, audited), before)


# --- business -------------------------------------------------------------------------------


def business_rows(raw: DataFrame) -> DataFrame:
    """Business records as the business filter sees them: one row per category item, typed and normalised."""
    lifted = raw.withColumn("ByAppointmentOnly", parse_flag(F.col("attributes").getField("ByAppointmentOnly")))
    exploded = split_explode(lifted, "categories")
    return exploded.select(
        normalize_id("business_id").alias("business_id"),
        "name",
        "address",
        normalize_id("city").alias("city"),
        normalize_id("state").alias("state"),
        normalize_id("postal_code").alias("postal_code"),
        "stars",
        lenient_int("review_count").alias("review_count"),
        normalize_id("categories").alias("categories"),
        "ByAppointmentOnly",
    )


def clean_business(raw: DataFrame) -> Cleaned:
    """One row per distinct business and category with valid stars and review count."""
    return _cleaned(business_rows(raw), BUSINESS_AUDITED)


def business_dimension(clean: DataFrame) -> DataFrame:
    """Business attributes for the wide table: address and appointment flag dropped, name renamed."""
    return clean.select(
        "business_id",
        F.col("name").alias("business_name"),
        "city",
        "state",
        "postal_code",
        "stars",
        "review_count",
        "categories",
    ).distinct()


# --- check-in -------------------------------------------------------------------------------


def checkin_counts(raw: DataFrame) -> DataFrame:
    """Distinct check-in texts per normalised business.

    ``count_distinct`` is planned as a partial aggregate keyed by (business,
    time) before the shuffle, so the business with the longest list is spread
    over many tasks instead of one.
    """
    items = split_explode(raw, "date", alias="checkin_date")
    return items.groupBy(normalize_id("business_id").alias("business_id")).agg(
        F.count_distinct("checkin_date").cast("int").alias("checkin_count")
    )


def checkin_times(raw: DataFrame) -> DataFrame:
    """Distinct (business, parsed check-in time); unparseable items are dropped."""
    items = split_explode(raw, "date", alias="item")
    return (
        items.select(
            normalize_id("business_id").alias("business_id"), parse_utc_timestamp("item").alias("checkin_time")
        )
        .where(F.col("checkin_time").isNotNull())
        .distinct()
    )


# --- review ---------------------------------------------------------------------------------


def review_rows(raw: DataFrame) -> DataFrame:
    """Review records as the review filter sees them: nine typed, normalised columns."""
    return raw.select(
        normalize_id("review_id").alias("review_id"),
        normalize_id("user_id").alias("user_id"),
        normalize_id("business_id").alias("business_id"),
        "stars",
        lenient_int("useful").alias("useful"),
        lenient_int("funny").alias("funny"),
        lenient_int("cool").alias("cool"),
        "text",
        parse_utc_timestamp("date").alias("review_date"),
    )


def clean_review(raw: DataFrame) -> Cleaned:
    """Valid reviews: no NULL or negative stars or votes, exact duplicates removed."""
    return _cleaned(review_rows(raw), REVIEW_AUDITED)


def rating_rows(raw: DataFrame) -> DataFrame:
    """Valid reviews without their texts, which would be most of what moves; equal reviews are still repeated.

    ``digest`` stands for the columns left out, so that different reviews stay apart.
    """
    values = ["review_id", "useful", "funny", "cool", "text"]
    digest = F.xxhash64(*values, *[F.col(c).isNull() for c in values]).alias("digest")
    valid = filter_non_negative(review_rows(raw), REVIEW_AUDITED)
    return valid.select("user_id", "business_id", "stars", "review_date", digest)


def review_ratings(raw: DataFrame) -> DataFrame:
    """The ratings in :func:`clean_review`, one row each.

    They are dealt out by reviewer and business, which also serves the summaries made of them.
    """
    return rating_rows(raw).repartition("user_id", "business_id").distinct()


def valid_review_filter() -> F.Column:
    return non_negative(["stars", "useful", "funny", "cool"])


def reviewer_counts(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL reviewers per business (0 when only NULL users reviewed)."""
    return clean.groupBy("business_id").agg(
        F.count_distinct("user_id").cast("int").alias("num_of_user_who_reviewed")
    )


def rated_reviewer_counts(pairs: DataFrame) -> DataFrame:
    """:func:`reviewer_counts` from the :func:`pair_summary`.

    Every pair has a mean rating. As both need it, the reviews are read and moved once for both.
    """
    rated = F.when(F.col("avg_stars_single_user").isNotNull(), F.col("user_id"))
    return pairs.groupBy("business_id").agg(F.count(rated).cast("int").alias("num_of_user_who_reviewed"))


def pair_summary(clean: DataFrame, *places: str, **more: Column) -> DataFrame:
    """Mean rating and latest review time per (user, business); NULL users form one group per business.

    ``places`` are columns that follow from user and business, by which the rows may have been dealt out;
    ``more`` are further aggregates by name.
    """
    return clean.groupBy(*places, "user_id", "business_id").agg(
        F.avg("stars").alias("avg_stars_single_user"),
        F.max("review_date").alias("latest_review_date"),
        *[c.alias(name) for name, c in more.items()],
    )


# --- tip ------------------------------------------------------------------------------------


TIP_RAW_COLUMNS = ["user_id", "business_id", "text", "date", "compliment_count"]


def tip_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw tips, then typed and normalised (de-duplication comes first)."""
    distinct_raw = raw.select(*TIP_RAW_COLUMNS).distinct()
    return distinct_raw.select(
        normalize_id("user_id").alias("user_id"),
        normalize_id("business_id").alias("business_id"),
        "text",
        parse_utc_timestamp("date").alias("tip_date"),
        lenient_int("compliment_count").alias("compliment_count"),
    )


def clean_tip(raw: DataFrame) -> Cleaned:
    """Valid tips; rows equal only after normalising are all kept."""
    return _cleaned(tip_rows(raw), TIP_AUDITED, distinct_after=False)


def tip_counts(clean: DataFrame) -> DataFrame:
    """Tips with a known author per business (not distinct)."""
    return clean.groupBy("business_id").agg(F.count("user_id").cast("int").alias("tip_count"))


# --- user -----------------------------------------------------------------------------------


USER_COLUMNS = [
    "user_id",
    "user_name",
    "user_review_count",
    "member_since",
    "user_average_stars",
    "elite",
    "friends",
    "fans",
]


def user_rows(raw: DataFrame) -> DataFrame:
    """Users as the user filter sees them: elite x friends rows, de-duplicated raw, then typed."""
    expanded = cross_explode(raw, ["elite", "friends"]).select(
        "user_id",
        F.col("name").alias("user_name"),
        F.col("review_count").alias("user_review_count"),
        "member_since",
        F.col("average_stars").alias("user_average_stars"),
        "elite",
        "friends",
        "fans",
    )
    return expanded.distinct().select(
        normalize_id("user_id").alias("user_id"),
        "user_name",
        lenient_int("user_review_count").alias("user_review_count"),
        parse_utc_date("member_since").alias("member_since"),
        "user_average_stars",
        "elite",
        normalize_id("friends").alias("friends"),
        lenient_int("fans").alias("fans"),
    )


def clean_user(raw: DataFrame) -> Cleaned:
    """One row per user, elite item and friend item, with valid counts."""
    return _cleaned(user_rows(raw), USER_AUDITED, distinct_after=False)


def user_dimension(raw: DataFrame) -> DataFrame:
    """Distinct (user_id, user_name, member_since) of valid users, straight from raw records.

    Equal to the distinct projection of :func:`clean_user` without building
    its elite x friends rows: a non-NULL packed list always yields at least one
    item, so requiring both lists to be non-NULL keeps exactly the same users.
    """
    valid = raw.where(
        F.col("elite").isNotNull()
        & F.col("friends").isNotNull()
        & (lenient_int("review_count") >= 0)
        & (lenient_int("fans") >= 0)
        & (F.col("average_stars") >= 0)
    )
    return valid.select(
        normalize_id("user_id").alias("user_id"),
        F.col("name").alias("user_name"),
        parse_utc_date("member_since").alias("member_since"),
    ).distinct()
