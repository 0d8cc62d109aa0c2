"""Graph algorithms over edge DataFrames, iterated as Spark jobs.

Each round is a handful of joins and grouped aggregates; lineage is cut with
``DataFrame.checkpoint()`` (reliable checkpoints in the session's checkpoint
folder) so long runs neither grow their plans nor lose work when an executor
goes away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reliable(df: DataFrame) -> DataFrame:
    from ledgerlight.sources.tables import reliable_copy

    return reliable_copy(df)


def _digest(edges: DataFrame) -> tuple:
    """Count and 128 bits of hashes of a set of edges, which tell whether it changed without dealing it out again."""
    low, high = F.xxhash64("u", "v"), F.xxhash64("v", F.lit(1), "u")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(low), F.bit_xor(high)).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest vertex id of its undirected component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
    in O(log^2 n) rounds whatever the graph's diameter. Each step is a
    grouped ``min`` and a join, so a vertex of huge degree costs one partial
    aggregate per task. Returns ``(vertex, component)`` for every vertex on an
    edge.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v")).distinct()
    e = _reliable(e)
    now = _digest(e)
    for _ in range(max_rounds):
        # Large star: connect every larger neighbour of u to the minimum of u's closed neighbourhood.
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v"))
        # Small star: connect u and its smaller neighbours to the minimum among them.
        oriented = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        m2 = oriented.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        members = oriented.unionByName(oriented.select("u", F.col("u").alias("v")))
        small = members.join(m2, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _reliable(small.where(F.col("u") != F.col("v")).distinct())
        e, before = small, now
        now = _digest(e)
        if now == before:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    vertices = edges.select(F.col(src).alias("vertex")).unionByName(edges.select(F.col(dst).alias("vertex"))).distinct()
    pointer = e.groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("m"))
    return vertices.join(pointer, "vertex", "left").select(
        "vertex", F.least(F.col("vertex"), F.coalesce(F.col("m"), F.col("vertex"))).alias("component")
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """Random-surfer scores summing to 1; mass of vertices without out-edges is spread evenly.

    Iterates s(v) = (1-d)/N + d * (sum of s(u)/outdeg(u) over edges u->v +
    dangling mass / N) until no score's relative change between checks is
    ``tolerance`` or more. The dangling mass and the change are single numbers per
    iteration; everything else stays in DataFrames.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct()
    # Numbers stand for the vertices, as every edge moves in every iteration.
    e = _reliable(e)
    names = e.select(F.col("u").alias("name")).unionByName(e.select(F.col("v").alias("name"))).distinct()
    names = _reliable(names.select("name", F.monotonically_increasing_id().alias("id")))
    for end in ("u", "v"):
        e = e.withColumnRenamed(end, "name").join(names, "name").drop("name").withColumnRenamed("id", end)
    out_deg = e.groupBy("u").agg(F.count(F.lit(1)).alias("deg"))
    weighted = _reliable(e.join(out_deg, "u").select("u", "v", (1.0 / F.col("deg")).alias("w")))
    vertices = _reliable(names.select("id").join(out_deg.withColumnRenamed("u", "id"), "id", "left"))
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "id string, score double")
    ranks = _reliable(vertices.select("id", "deg", F.lit(1.0 / n).alias("s")))
    previous = ranks
    for i in range(1, max_iterations + 1):
        dangling = ranks.where(F.col("deg").isNull()).agg(F.sum("s")).first()[0] or 0.0
        contrib = weighted.join(ranks.select(F.col("id").alias("u"), "s"), "u").groupBy(F.col("v").alias("id")).agg(
            F.sum(F.col("s") * F.col("w")).alias("c")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        ranks = ranks.select("id", "deg").join(contrib, "id", "left").select(
            "id", "deg", (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("s")
        )
        ranks = _reliable(ranks)
        if i % check_every == 0:
            delta = ranks.alias("a").join(previous.alias("b"), "id").agg(
                F.max(F.abs(F.col("a.s") - F.col("b.s")) / F.col("a.s"))
            ).first()[0]
            previous = ranks
            if delta is not None and delta < tolerance:
                break
    else:
        raise RuntimeError(f"scores still change after {max_iterations} iterations")
    return ranks.join(names, "id").select(F.col("name").alias("id"), F.col("s").alias("score"))
