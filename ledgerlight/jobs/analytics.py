"""Reports over the cleaned entities: ratings, volumes, rankings, rollups and time profiles.

All are grouped aggregates; Spark combines partial aggregates per task before
each shuffle, so a business holding a large share of reviews costs one
partial row per task, not one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions import elite_years, normalize_id, not_nan, parse_utc_date, text_length, utc_date
from ledgerlight.jobs.common import read
from ledgerlight.plans import entities as E


def _clean_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.clean_review(read(spark, raw_dir, "review")).table


def utc_wall(ts) -> F.Column:
    """Shift a timestamp so that session-time-zone field functions read its UTC fields."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def business_rating_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per business: valid reviews, distinct reviewers, mean of non-NaN stars, first and last review."""
    return _clean_reviews(spark, raw_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        F.avg(not_nan("stars")).alias("mean_stars"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )


def monthly_review_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid reviews and mean rating per business and calendar month (UTC)."""
    rows = _clean_reviews(spark, raw_dir).where(F.col("review_date").isNotNull())
    return rows.groupBy("business_id", F.trunc(utc_date("review_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(not_nan("stars")).alias("mean_stars")
    )


def stars_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One column per whole star value, plus the rest (0, above 5, fractional, NaN)."""
    stars = F.col("stars")
    buckets = [F.count_if(stars == float(v)).alias(f"stars_{v}") for v in range(1, 6)]
    hist = _clean_reviews(spark, raw_dir).groupBy("business_id").agg(*buckets, F.count(F.lit(1)).alias("_all"))
    named = sum((F.col(f"stars_{v}") for v in range(1, 6)), F.lit(0))
    return hist.select("business_id", *[f"stars_{v}" for v in range(1, 6)], (F.col("_all") - named).alias("stars_other"))


def business_review_stats(clean_reviews: DataFrame) -> DataFrame:
    """Per business: mean of non-NaN stars (``rating``) and valid review rows (``reviews``)."""
    return clean_reviews.groupBy("business_id").agg(
        F.avg(not_nan("stars")).alias("rating"), F.count(F.lit(1)).alias("reviews")
    )


def city_category_top(spark: SparkSession, raw_dir: str, k: int = 3, min_reviews: int = 10) -> DataFrame:
    """Top ``k`` businesses of each (city, category) by rating, then reviews, then id."""
    placement = E.business_dimension(E.clean_business(read(spark, raw_dir, "business")).table).select(
        "city", "categories", "business_id"
    ).distinct()
    stats = business_review_stats(_clean_reviews(spark, raw_dir)).where(F.col("reviews") >= min_reviews)
    ranked = placement.join(stats, "business_id").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("city", "categories").orderBy(
                F.col("rating").desc_nulls_last(), F.col("reviews").desc(), F.col("business_id").asc()
            )
        ),
    )
    return ranked.where(F.col("rank") <= k).select("city", "categories", "rank", "business_id", "rating", "reviews")


def top_reviewers(spark: SparkSession, raw_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` reviewers with the most valid reviews (ties by user id).

    Reviewers are aggregated first (one row each); the top ``k`` are then
    taken with a per-task top-k and a final merge of ``k`` rows per task, so
    no task or driver sees more than that.
    """
    per_user = (
        _clean_reviews(spark, raw_dir)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("business_id").alias("businesses"),
            F.avg(not_nan("stars")).alias("mean_stars"),
        )
    )
    top = per_user.orderBy(F.col("reviews").desc(), F.col("user_id").asc()).limit(k)
    order = Window.orderBy(F.col("reviews").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "user_id", "reviews", "businesses", "mean_stars")


def category_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category: distinct businesses, mean listed stars, and valid reviews of its businesses."""
    rows = E.clean_business(read(spark, raw_dir, "business")).table
    per_category = rows.groupBy("categories").agg(
        F.count_distinct("business_id").alias("businesses"), F.avg(not_nan("stars")).alias("mean_listed_stars")
    )
    review_counts = _clean_reviews(spark, raw_dir).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    members = rows.select("categories", "business_id").distinct()
    reviews = members.join(review_counts, "business_id", "left").groupBy("categories").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews")
    )
    return per_category.join(reviews, "categories", "left").select(
        "categories", "businesses", "mean_listed_stars", F.coalesce("reviews", F.lit(0)).alias("reviews")
    )


def state_city_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct businesses per (state, city), per state and overall, in one ``rollup``."""
    biz = read(spark, raw_dir, "business").select(
        normalize_id("business_id").alias("business_id"),
        normalize_id("state").alias("state"),
        normalize_id("city").alias("city"),
    )
    rolled = biz.rollup("state", "city").agg(
        F.count_distinct("business_id").alias("businesses"), F.grouping_id("state", "city").alias("_g")
    )
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state", "city", "businesses")


def checkin_hour_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct check-in times per business, weekday (1 Monday .. 7 Sunday) and hour (UTC)."""
    times = E.checkin_times(read(spark, raw_dir, "checkin"))
    wall = utc_wall(F.col("checkin_time"))
    return times.groupBy(
        "business_id", (F.weekday(wall) + 1).alias("weekday"), F.hour(wall).alias("hour")
    ).agg(F.count(F.lit(1)).alias("checkins"))


def checkin_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.checkin_times(read(spark, raw_dir, "checkin"))


def checkin_span(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per business: first and last check-in, distinct check-ins and days, days spanned."""
    times = E.checkin_times(read(spark, raw_dir, "checkin")).withColumn("_day", utc_date("checkin_time"))
    agg = times.groupBy("business_id").agg(
        F.min("checkin_time").alias("first_checkin"),
        F.max("checkin_time").alias("last_checkin"),
        F.count(F.lit(1)).alias("checkins"),
        F.count_distinct("_day").alias("active_days"),
        F.min("_day").alias("_d0"),
        F.max("_day").alias("_d1"),
    )
    return agg.select(
        "business_id", "first_checkin", "last_checkin", "checkins", "active_days",
        F.datediff("_d1", "_d0").cast("int").alias("span_days"),
    )


def _gap(found_by: str, claimed: DataFrame, claimed_name: str, clean: DataFrame) -> DataFrame:
    found = clean.groupBy(found_by).agg(F.count(F.lit(1)).alias("found"))
    joined = claimed.join(found, found_by, "left")
    return joined.select(
        found_by,
        claimed_name,
        F.coalesce("found", F.lit(0)).alias("found"),
        (F.col(claimed_name) - F.coalesce("found", F.lit(0))).alias("gap"),
    )


def user_review_count_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claimed review count of each user against the valid reviews found for it."""
    claimed = read(spark, raw_dir, "reviewer").groupBy(normalize_id("user_id").alias("user_id")).agg(
        F.max("review_count").alias("claimed")
    )
    return _gap("user_id", claimed, "claimed", _clean_reviews(spark, raw_dir))


def business_review_count_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Listed review count of each business against the valid reviews found for it."""
    listed = read(spark, raw_dir, "business").groupBy(normalize_id("business_id").alias("business_id")).agg(
        F.max("review_count").alias("listed")
    )
    return _gap("business_id", listed, "listed", _clean_reviews(spark, raw_dir))


def review_text_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per business: valid reviews, blank texts, mean and longest length of the others."""
    blank = F.col("text").isNull() | F.col("text").rlike(r"^\s*$")
    length = F.when(~blank, text_length("text"))
    return _clean_reviews(spark, raw_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(blank).alias("empty_texts"),
        F.avg(length).alias("mean_chars"),
        F.max(length).cast("int").alias("max_chars"),
    )


def tip_compliment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per business: valid tips, compliments earned, distinct tippers and latest tip."""
    return E.clean_tip(read(spark, raw_dir, "tip")).table.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"),
        F.sum("compliment_count").cast("long").alias("compliments"),
        F.count_distinct("user_id").alias("tippers"),
        F.max("tip_date").alias("last_tip"),
    )


def business_geo_grid(spark: SparkSession, raw_dir: str, cell_degrees: float = 0.1) -> DataFrame:
    """Distinct businesses and mean listed rating per latitude/longitude cell."""
    scale = 1.0 / cell_degrees
    rows = read(spark, raw_dir, "business").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    good_stars = F.when(F.col("stars").isNotNull() & ~F.isnan("stars") & (F.col("stars") >= 0), F.col("stars"))
    return rows.groupBy(
        F.floor(F.col("latitude") * scale).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * scale).cast("int").alias("lon_cell"),
    ).agg(F.count_distinct(normalize_id("business_id")).alias("businesses"), F.avg(good_stars).alias("mean_stars"))


def likely_duplicate_businesses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct business ids sharing a name and address once case, spacing and punctuation are ignored."""
    def key(c: str) -> F.Column:
        return F.lower(F.regexp_replace(F.col(c), "[^A-Za-z0-9]", ""))

    rows = (
        read(spark, raw_dir, "business")
        .where(F.col("name").isNotNull() & F.col("address").isNotNull())
        .select(key("name").alias("name_key"), key("address").alias("address_key"), "business_id")
        .where(F.col("address_key") != "")
        .distinct()
    )
    groups = rows.groupBy("name_key", "address_key").agg(
        F.array_sort(F.collect_list("business_id")).alias("business_ids"), F.count(F.lit(1)).alias("id_count")
    )
    return groups.where(F.col("id_count") >= 2)


# --- users --------------------------------------------------------------------------------------


def elite_year_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct users holding elite status in each year."""
    years = read(spark, raw_dir, "reviewer").select(
        normalize_id("user_id").alias("user_id"), F.explode(elite_years("elite")).alias("year")
    )
    return years.groupBy("year").agg(F.count_distinct("user_id").alias("elite_users"))


def user_elite_years(reviewer: DataFrame) -> DataFrame:
    """Distinct (user_id, year) elite pairs from all of a user's records."""
    return reviewer.select(
        normalize_id("user_id").alias("user_id"), F.explode(elite_years("elite")).alias("year")
    ).distinct()


def user_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Users by join year: how many, how many reviewed, and their valid reviews."""
    joined = read(spark, raw_dir, "reviewer").select(
        normalize_id("user_id").alias("user_id"), F.year(parse_utc_date("member_since")).alias("y")
    ).groupBy("user_id").agg(F.min("y").alias("join_year")).where(F.col("join_year").isNotNull())
    written = _clean_reviews(spark, raw_dir).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return joined.join(written, "user_id", "left").groupBy("join_year").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("n").alias("reviewing_users"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"),
    ).select(F.col("join_year").cast("int").alias("join_year"), "users", "reviewing_users", "reviews")


def elite_review_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per business, the share of valid reviews written by users elite in the review's year."""
    elite = user_elite_years(read(spark, raw_dir, "reviewer")).withColumn("_elite", F.lit(True))
    reviews = _clean_reviews(spark, raw_dir).where(
        F.col("user_id").isNotNull() & F.col("review_date").isNotNull()
    ).select("business_id", "user_id", F.year(utc_date("review_date")).alias("year"))
    flagged = reviews.join(elite, ["user_id", "year"], "left")
    agg = flagged.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("_elite").alias("elite_reviews")
    )
    return agg.withColumn("elite_share", F.col("elite_reviews") / F.col("reviews"))


def business_weekly_hours(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open days and weekly open minutes of each business record with opening hours.

    A day ``H:M-H:M`` is open from the first time to the second, past
    midnight when the second is not later (so ``0:0-0:0`` is a full day). Any
    non-NULL day that does not match makes the weekly minutes NULL.
    """
    from ledgerlight.schemas import DAY_NAMES

    pattern = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})\z"
    rows = read(spark, raw_dir, "business").where(F.col("hours").isNotNull())

    def day_minutes(day: str) -> tuple[F.Column, F.Column]:
        v = F.col("hours").getField(day)
        parts = [F.regexp_extract(v, pattern, i).try_cast("int") for i in range(1, 5)]
        h1, m1, h2, m2 = parts
        valid = v.rlike(pattern) & (h1 <= 23) & (h2 <= 23) & (m1 <= 59) & (m2 <= 59)
        start, end = h1 * 60 + m1, h2 * 60 + m2
        minutes = F.when(end > start, end - start).otherwise(end - start + 1440)
        return F.when(v.isNull(), F.lit(0)).when(valid, minutes), F.when(valid, 1).otherwise(0)

    parts = [day_minutes(d) for d in DAY_NAMES]
    weekly = parts[0][0]
    for m, _ in parts[1:]:
        weekly = weekly + m
    open_days = parts[0][1]
    for _, d in parts[1:]:
        open_days = open_days + d
    return rows.select("business_id", open_days.cast("int").alias("open_days"), weekly.cast("int").alias("weekly_minutes"))

