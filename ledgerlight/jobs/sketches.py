"""Approximate per-business statistics with bounded memory per group, and frequent categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions import normalize_id, split_list, text_length
from ledgerlight.jobs.common import read
from ledgerlight.plans import entities as E

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def reviewer_sketches(clean_reviews: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Mergeable HyperLogLog sketch of the distinct reviewers of each business.

    Sketches of separate inputs combine with ``hll_union_agg`` and give the
    estimate of the merged input.
    """
    return clean_reviews.groupBy("business_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("reviewers_sketch"))


def approx_distinct_reviewers(spark: SparkSession, raw_dir: str) -> DataFrame:
    clean = E.clean_review(read(spark, raw_dir, "review")).table
    return reviewer_sketches(clean).select(
        "business_id", F.hll_sketch_estimate("reviewers_sketch").cast("double").alias("reviewers_estimate")
    )


def approx_text_length_quantiles(spark: SparkSession, raw_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length per business.

    ``percentile_approx`` keeps a Greenwald-Khanna summary of at most about
    ``accuracy`` entries per business and returns values taken from the data.
    """
    clean = E.clean_review(read(spark, raw_dir, "review")).table.where(F.col("text").isNotNull())
    q = clean.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("texts"),
        F.percentile_approx(text_length("text"), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("business_id", "texts", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def frequent_categories(spark: SparkSession, raw_dir: str, share: float = 0.01) -> DataFrame:
    """Categories making up at least ``share`` of all business-category items.

    Counts are exact: a grouped count with map-side combining needs memory
    per distinct category only, and the total is one number computed by Spark.
    """
    items = read(spark, raw_dir, "business").select(F.explode(split_list("categories")).alias("c")).select(
        normalize_id("c").alias("categories")
    )
    counts = items.groupBy("categories").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = counts.agg(F.sum("count_estimate")).first()[0] or 0
    return counts.where(F.col("count_estimate") >= F.lit(share * total))
