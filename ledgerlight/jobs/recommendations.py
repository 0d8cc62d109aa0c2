"""Recommend businesses to reviewers from what people with similar taste liked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.jobs.common import read
from ledgerlight.plans import entities as E
from ledgerlight.sources.tables import reliable_copy

#: In how many circles of similar people each reviewer is.
CIRCLES = 16
#: How many of its best businesses a circle recommends.
CIRCLE_TOP = 50
#: A business counts as though it had so many more ratings of average height, so that few ratings don't win.
CAUTION = 2.0


def recommend(ratings: DataFrame, per_user: int = 10) -> DataFrame:
    """Up to ``per_user`` businesses that each user has not rated, with ``rank`` from 1 and ``score``.

    ``ratings`` holds one row per ``user_id`` and ``business_id`` with ``stars``.
    For each of several random orders of all businesses, the first one that a
    user liked is the circle that the user joins: two people meet in a circle
    with the probability of the overlap of what they like (MinHash). A circle
    scores businesses by its members' ratings against the average, and its best
    ones are added up over a user's circles. The best of all businesses fill
    the places that are left, as for people who liked nothing yet; a user who
    has rated those too gets fewer.

    The work grows with the number of ratings, however popular a business or
    busy a reviewer is: no two people and no two businesses are ever paired.
    """
    ratings = ratings.where("user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)")
    ratings = reliable_copy(ratings.select("user_id", "business_id", "stars"), "ratings")
    mean = ratings.agg(F.avg("stars")).first()[0] or 0.0
    merit = (F.sum(F.col("stars") - F.lit(mean)) / (F.count("*") + F.lit(CAUTION)) * F.log1p(F.count("*"))).alias("merit")

    # Short numbers in the order of the ids stand for businesses in the lists that move below.
    names = ratings.select("business_id").distinct().orderBy("business_id")
    names = reliable_copy(names.select("business_id", F.monotonically_increasing_id().alias("b")), "businesses")
    orders = [F.xxhash64(F.lit(i), "business_id").alias(f"at{i}") for i in range(CIRCLES)]
    rated = reliable_copy(ratings.join(names, "business_id").select("user_id", "b", "stars"), "rated")

    first = [F.min(F.struct(f"at{i}", "b"))["b"] for i in range(CIRCLES)]
    seats = F.array(*[F.struct(F.lit(i).alias("order"), f.alias("first")) for i, f in enumerate(first)]).alias("seats")
    liked = rated.where(F.col("stars") > mean).join(names.select("b", *orders), "b").groupBy("user_id").agg(seats)
    liked = reliable_copy(liked, "circles")

    # A rating moves once for each business that leads circles of its reviewer, not once for each circle.
    led = lambda f: F.transform(F.filter("seats", lambda s: s["first"] == f), lambda s: s["order"])
    leaders = F.transform(F.array_distinct("seats.first"), lambda f: F.struct(f.alias("first"), led(f).alias("orders")))
    heard = liked.select("user_id", F.inline(leaders)).join(rated, "user_id").repartition("first", "b")
    scored = heard.select("first", "b", "stars", F.explode("orders").alias("order")).groupBy("order", "first", "b").agg(merit).where("merit > 0")
    best = Window.partitionBy("order", "first").orderBy(F.desc("merit"), "b")
    tops = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= CIRCLE_TOP)
    tops = tops.groupBy("order", "first").agg(F.collect_list("b").alias("b"), F.collect_list("merit").alias("merit"))

    # All lists about a reviewer meet once, and are added up where they meet.
    near = liked.select("user_id", F.inline("seats")).join(tops, ["order", "first"]).select("user_id", "b", "merit")
    known = rated.select("user_id", F.array("b").alias("b"), F.array(F.lit(None).cast("double")).alias("merit"))
    lists = near.unionByName(known).groupBy("user_id").agg(F.collect_list(F.struct("b", "merit")).alias("lists"))
    popular = [r.b for r in rated.groupBy("b").agg(merit).orderBy(F.desc("merit"), "b").limit(CIRCLE_TOP).collect()]
    everyone = F.array(*[F.lit(b) for b in popular]).cast("array<bigint>")
    filler = F.array(F.struct(everyone.alias("b"), F.transform(everyone, lambda b: F.lit(0.0)).alias("merit")))
    offers = lists.select("user_id", F.explode(F.concat("lists", filler)).alias("l")).select("user_id", F.inline(F.arrays_zip("l.b", "l.merit")))
    offers = offers.groupBy("user_id", "b").agg(F.sum("merit").alias("score"), F.count_if(F.col("merit").isNull()).alias("known")).where("known = 0")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.array_position(everyone, F.col("b")), "b")
    ranked = offers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_user)
    return ranked.join(names, "b").select("user_id", "rank", "business_id", "score")


def business_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten businesses for every reviewer with a valid review, by the mean rating of each pair."""
    pairs = E.pair_summary(E.review_ratings(read(spark, raw_dir, "review")))
    return recommend(pairs.select("user_id", "business_id", F.col("avg_stars_single_user").alias("stars")))
