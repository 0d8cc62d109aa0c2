"""The friendship graph: edges from packed friend lists, degrees, mutual pairs, communities and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions import normalize_id, split_list
from ledgerlight.jobs.common import read
from ledgerlight.operators.graph import connected_components, pagerank
from ledgerlight.plans import entities as E


def edges_from_lists(reviewer: DataFrame) -> DataFrame:
    """Distinct directed (user_id, friend_id) edges of normalised ids; no blanks, no self pairs."""
    items = reviewer.where(F.col("friends").isNotNull()).select(
        "user_id", F.explode(split_list("friends")).alias("item")
    )
    edges = items.where(~F.col("item").isin("None", "")).select(
        normalize_id("user_id").alias("user_id"), normalize_id("item").alias("friend_id")
    )
    return edges.where(
        (F.col("user_id") != "") & (F.col("friend_id") != "") & (F.col("user_id") != F.col("friend_id"))
    ).distinct()


def friend_edges(spark: SparkSession, raw_dir: str) -> DataFrame:
    return edges_from_lists(read(spark, raw_dir, "reviewer"))


def friend_degree(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Friends each user lists (out) and users listing them (in), for every id on an edge."""
    edges = friend_edges(spark, raw_dir)
    out_deg = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("friend_id").alias("user_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return out_deg.join(in_deg, "user_id", "full").select(
        "user_id", F.coalesce("out_degree", F.lit(0)).alias("out_degree"), F.coalesce("in_degree", F.lit(0)).alias("in_degree")
    )


def mutual_friends(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unordered pairs of users who list each other (user_a < user_b)."""
    edges = friend_edges(spark, raw_dir)
    forward = edges.where(F.col("user_id") < F.col("friend_id")).select(
        F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b")
    )
    backward = edges.where(F.col("user_id") > F.col("friend_id")).select(
        F.col("friend_id").alias("user_a"), F.col("user_id").alias("user_b")
    )
    return forward.join(backward, ["user_a", "user_b"], "left_semi")


def friend_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected communities of the undirected friendship graph, named by their smallest id."""
    labels = connected_components(friend_edges(spark, raw_dir), "user_id", "friend_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def friend_influence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Random-surfer (PageRank) score of every user in the directed friendship graph."""
    return pagerank(friend_edges(spark, raw_dir), "user_id", "friend_id").select(
        F.col("id").alias("user_id"), "score"
    )


def friend_co_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each (user, business) reviewed, how many listed friends also reviewed the business.

    Each user's own reviews meet their own friends list, and a friend stays
    where that friend reviewed the business too (a semi-join on the pair). So
    a prolific reviewer whom many users list doesn't multiply rows, and no
    pairs of reviewers of a business are ever formed.
    """
    edges = friend_edges(spark, raw_dir)
    reviewed = E.clean_review(read(spark, raw_dir, "review")).table.where(F.col("user_id").isNotNull()).select(
        "user_id", "business_id"
    ).distinct()
    listed = reviewed.join(edges, "user_id")
    both = listed.join(reviewed.withColumnRenamed("user_id", "friend_id"), ["friend_id", "business_id"], "left_semi")
    return both.groupBy("user_id", "business_id").agg(F.count_distinct("friend_id").alias("friends_reviewed"))
