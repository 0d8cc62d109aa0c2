"""Find near-copies among embeddings with a neighbour graph that improves itself.

Each vector keeps a short list of its nearest neighbours, first from vectors
that lie on the same side of random planes. Then neighbours of neighbours are
compared, as they are likely to be neighbours, until little changes. A list
that holds nothing but near-copies may be too short; groups with such lists are
joined where their vectors link, and each is then compared whole, in blocks.
Recall is measured against an exact search for a sample of the vectors, and more
planes are added while it is too low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.common import Stored
from ledgerlight.operators.graph import connected_components

#: Cosine from which vectors link, and neighbours in a list.
COSINE, NEIGHBOURS = 0.95, 10
#: Orders by random planes at the start, and consecutive vectors of an order that are compared with each other.
ORDERS, BLOCK = 8, 256
#: Vectors whose links are checked by exact search, the recall to reach, and how often planes are added to reach it.
AUDITED, RECALL, RETRIES = 1000, 0.97, 3
ROUNDS = 3
GROUP_BLOCK = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision and safe from overflow."""
    x = vectors.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows of unit length."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return unit(values.reshape(len(column), -1)) if len(column) else np.zeros((0, 1))


def distinct_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Usable vectors, once each: ``node`` (the smallest key that has it), ``copies`` and ``vector``."""
    usable = F.expr(
        f"size(`{vector}`) > 0 and forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        f"and exists(`{vector}`, x -> x <> 0)"
    )
    values = F.transform(vector, lambda x: x.cast("double") + 0.0).cast("array<double>")
    return df.where(usable).groupBy(values.alias("vector")).agg(F.min(key).alias("node"), F.count(F.lit(1)).alias("copies"))


def _best(edges: DataFrame, size: int) -> DataFrame:
    """Each node's ``size`` most similar neighbours, as rows (a, b, cos)."""
    ranked = edges.groupBy("a", "b").agg(F.max("cos").alias("cos"))
    return ranked.selectExpr("*", "row_number() over (partition by a order by cos desc, b) as place").where(F.col("place") <= size).drop("place")


def by_planes(nodes: DataFrame, orders: range, bits: int) -> DataFrame:
    """``nodes`` once for each order, sorted by the sides of random planes that ``vector`` lies on.

    Orders are dealt by range, with ``node`` as the last part, so one crowded
    side of all planes spreads over many tasks.
    """

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            for order in orders:
                planes = np.random.default_rng(order).normal(size=(vectors.shape[1], bits))
                code = (vectors @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                same = pa.array(np.full(len(batch), order, np.int32))
                yield pa.RecordBatch.from_arrays([same, pa.array(code), *batch.columns], ["order", "code", *batch.schema.names])

    columns = ", ".join(f"{c} {kind}" for c, kind in nodes.dtypes)
    coded = nodes.mapInArrow(codes, f"order int, code bigint, {columns}")
    return coded.repartitionByRange("order", "code", "node").sortWithinPartitions("order", "code", "node").select(*nodes.columns)


def first_neighbours(nodes: DataFrame, orders: range, size: int, bits: int) -> DataFrame:
    """Candidate edges from blocks of vectors that follow each other in orders by random planes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = matrix(batch.column(1)), batch.column(0).to_numpy()
            for start in range(0, len(ids), BLOCK // 2):
                part, own = vectors[start : start + BLOCK], ids[start : start + BLOCK]
                if len(own) > 1:
                    yield nearest(part, own, size)

    return by_planes(nodes.select("node", "vector"), orders, bits).mapInArrow(compare, "a bigint, b bigint, cos double")


def nearest(vectors: np.ndarray, ids: np.ndarray, size: int) -> pa.RecordBatch:
    """The ``size`` best neighbours of each row among the others."""
    cos = vectors @ vectors.T
    cos[ids[:, None] == ids[None, :]] = -2
    size = min(size, len(ids) - 1)
    best = np.argpartition(-cos, size - 1, axis=1)[:, :size]
    found = np.take_along_axis(cos, best, axis=1).ravel()
    ok = found > -2
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(ids, size)[ok]), pa.array(ids[best].ravel()[ok]), pa.array(found[ok])], ["a", "b", "cos"]
    )


def neighbours_of_neighbours(edges: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """New edges between vectors that meet in some node's list, or have that node in theirs, and beat what they know."""
    lists = edges.groupBy("a").agg(F.min("cos").alias("worst"), F.collect_list("b").alias("known"), F.count(F.lit(1)).alias("n"))
    members = nodes.join(lists, nodes["node"] == lists["a"]).select(
        F.struct("node", F.when(F.col("n") < size, -2.0).otherwise(F.col("worst")).alias("worst"), "known", "vector").alias("m")
    )
    back = edges.selectExpr("b as pivot", "a as member", "row_number() over (partition by b order by cos desc, a) as place")
    meet = edges.select(F.col("a").alias("pivot"), F.col("b").alias("member")).unionByName(
        back.where(F.col("place") <= size).select("pivot", "member")
    )
    groups = meet.distinct().join(members, F.col("member") == F.col("m.node")).groupBy("pivot").agg(F.collect_list("m").alias("m"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            flat = groups.flatten()
            ids, worst, vectors = flat.field("node").to_numpy(), flat.field("worst").to_numpy(), matrix(flat.field("vector"))
            known = flat.field("known")
            near, ends = known.flatten().to_numpy(), known.offsets.to_numpy() - known.offsets[0].as_py()
            bounds = groups.offsets.to_numpy() - groups.offsets[0].as_py()
            found: list[list[np.ndarray]] = [[], [], []]
            for i, j in zip(bounds[:-1], bounds[1:], strict=True):
                cos = vectors[i:j] @ vectors[i:j].T
                a, b = np.nonzero((cos > worst[i:j, None]) & (ids[i:j, None] != ids[None, i:j]))
                for x, values in zip(found, (ids[i:j][a], ids[i:j][b], cos[a, b]), strict=True):
                    x.append(values)
                if len(a):
                    old = [near[ends[i + k] : ends[i + k + 1]] for k in range(j - i)]
                    fresh = np.array([y not in old[x] for x, y in zip(a, ids[i:j][b], strict=True)], bool)
                    for x in found:
                        x[-1] = x[-1][fresh]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["a", "b", "cos"])

    return groups.select("m").mapInArrow(compare, "a bigint, b bigint, cos double")


def linked_groups(members: DataFrame, orders: range, bits: int, cosine: float) -> DataFrame:
    """Pairs (a, b) of components that a link joins, seen in blocks of vectors that follow each other in orders by random planes.

    A block names each component once at most, with the smallest one that links lead to from it.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, own = matrix(batch.column(1)), batch.column(2).to_numpy()
            for start in range(0, len(own), BLOCK // 2):
                names, group = np.unique(own[start : start + BLOCK], return_inverse=True)
                if len(names) == 1:
                    continue
                part = vectors[start : start + BLOCK]
                a, b = np.nonzero(part @ part.T >= cosine)
                linked = np.eye(len(names), dtype=bool)
                linked[group[a], group[b]] = True
                lowest, before = np.arange(len(names)), None
                while before is None or (lowest != before).any():
                    lowest, before = np.where(linked, lowest[None, :], len(names)).min(axis=1), lowest
                joined = lowest != np.arange(len(names))
                yield pa.RecordBatch.from_arrays([pa.array(names[joined]), pa.array(names[lowest[joined]])], ["a", "b"])

    # Hashed, so that vectors on the same side of all planes are mixed whatever order their keys were given in.
    mixed = members.select(F.xxhash64("node").alias("node"), "vector", "component")
    return by_planes(mixed, orders, bits).mapInArrow(compare, "a bigint, b bigint").distinct()


def join_groups(grouped: Stored, full: DataFrame, nodes: DataFrame, first: int, bits: int, cosine: float) -> Stored:
    """``grouped`` (``node``, ``component``) with components made one where links lead from one to another.

    Lists hold all links of a vector unless they are ``full``, so a link that is
    missing between two components has such a vector at both ends. Only these are
    compared, in new orders from ``first`` on until some join nothing more.
    """
    while True:
        members = grouped.df.join(full, "node").join(nodes, "node")
        pairs = Stored(linked_groups(members, range(first, first + ORDERS), bits, cosine), "pairs")
        if pairs.df.isEmpty():
            pairs.drop()
            return grouped
        wider = connected_components(pairs.df, "a", "b").select(F.col("vertex").alias("component"), F.col("component").alias("wider"))
        joined = grouped.df.join(wider, "component", "left").select("node", F.coalesce("wider", "component").alias("component"))
        before, grouped = grouped, Stored(joined, "grouped")
        before.drop()
        pairs.drop()
        first += ORDERS


def group_links(members: DataFrame, cosine: float) -> DataFrame:
    """``node`` and ``links`` (vectors of its group that link with it), all members of a group compared in blocks.

    ``members`` has ``component``, ``size``, ``node``, ``copies`` and ``vector``. A
    group of n blocks makes n (n + 1) / 2 pairs of blocks, dealt out separately; only counts leave them.
    """
    blocks = F.ceil(F.col("size") / GROUP_BLOCK)
    own = members.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("node"), blocks).cast("int")})
    paired = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "vector"
    )

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = matrix(table.column("vector").chunk(0))
        ids, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        links = vectors @ vectors.T >= cosine
        links &= ids[:, None] != ids[None, :]
        if low != high:
            links &= block[:, None] != block[None, :]
        return pa.table({"node": ids, "links": links @ copies})

    counted = paired.groupBy("component", "low", "high").applyInArrow(count, "node bigint, links bigint")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def true_links(nodes: DataFrame, cosine: float) -> DataFrame:
    """``node`` and ``truth``, the links of a bounded sample of vectors found by comparing them with all others."""
    sample = nodes.select("node").orderBy(F.xxhash64("node")).limit(AUDITED)
    picked = nodes.join(F.broadcast(sample), "node").select("node", "vector").toArrow().combine_chunks()
    if not picked.num_rows:
        return nodes.selectExpr("node", "copies as truth")
    shared = nodes.sparkSession.sparkContext.broadcast((picked.column(0).to_numpy(), matrix(picked.column(1).chunk(0))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = shared.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            links = (vectors @ matrix(batch.column(2)).T >= cosine) & (ids[:, None] != batch.column(0).to_numpy()[None, :])
            total += links @ batch.column(1).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["node", "truth"])

    return nodes.select("node", "copies", "vector").mapInArrow(count, "node bigint, truth bigint").groupBy("node").agg(F.sum("truth").alias("truth"))


def near_copies(df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row; ``key`` is a whole number, unique and not null.

    ``n_links`` counts the other vectors at ``cosine`` or more, and
    ``component_id`` is the smallest key that links reach, the own one
    included; ``kept`` marks the rows that have that key. Vectors that are
    null, empty, zero, or hold null or non-finite parts link with nothing. All
    others must have the same length. An empty table gives no rows. Raises
    RuntimeError if too few links are found even with more planes.
    """
    nodes = Stored(distinct_vectors(df, key, vector), "nodes")
    total = nodes.df.count()
    bits = max(1, int(max(total, 1) / BLOCK).bit_length() + 1)
    truth = Stored(true_links(nodes.df, cosine), "truth")
    edges = Stored(_best(first_neighbours(nodes.df, range(ORDERS), NEIGHBOURS, bits), NEIGHBOURS), "edges")
    old: list[Stored] = []
    for attempt in range(1 + RETRIES):
        for _ in range(ROUNDS):
            better = Stored(neighbours_of_neighbours(edges.df, nodes.df, NEIGHBOURS), "better")
            changed = better.df.count()
            old += [edges, better]
            edges = Stored(_best(edges.df.unionByName(better.df), NEIGHBOURS), "edges")
            if changed < 0.05 * total:
                break
        links, grouped = _count_links(edges.df, nodes.df, ORDERS * attempt, bits, cosine)
        sums = truth.df.join(links.df, "node", "left").agg(F.sum("truth"), F.sum(F.least("truth", F.coalesce("links", F.lit(0))))).first()
        if not sums[0] or sums[1] >= RECALL * sums[0]:
            break
        if attempt == RETRIES:
            raise RuntimeError(f"only {sums[1]} of {sums[0]} links of the checked vectors were found")
        more = first_neighbours(nodes.df, range(ORDERS * (attempt + 1), ORDERS * (attempt + 2)), NEIGHBOURS, bits)
        old += [edges, links, grouped]
        edges = Stored(_best(edges.df.unionByName(more), NEIGHBOURS), "edges")

    values = F.transform(vector, lambda x: x.cast("double") + 0.0).cast("array<double>")
    found = nodes.df.join(links.df, "node", "left").join(grouped.df, "node", "left").select(
        F.col("vector").alias("_vector"), "copies", "links", F.coalesce("component", "node").alias("component")
    )
    out = df.select(F.col(key).alias("_key"), values.alias("_vector")).join(found, "_vector", "left").select(
        F.col("_key").alias(key),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("component", "_key").alias("component_id"),
    )
    result = Stored(out.withColumn("kept", F.col(key) == F.col("component_id")), "near")
    for table in (nodes, truth, edges, links, grouped, *old):
        table.drop()
    return result.df


def _count_links(edges: DataFrame, nodes: DataFrame, first: int, bits: int, cosine: float) -> tuple[Stored, Stored]:
    """Links of each node, and the component of each linked one.

    Where a list is full of links, it may have been too short. Its component is
    then joined with others that it links with, and compared whole.
    """
    near = edges.where(F.col("cos") >= cosine).select("a", "b")
    linked = Stored(near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "linked")
    grouped = Stored(connected_components(linked.df, "a", "b").select(F.col("vertex").alias("node"), "component"), "grouped")
    full = linked.df.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= NEIGHBOURS).select("node")
    grouped = join_groups(grouped, full, nodes, first, bits, cosine)
    crowded = grouped.df.join(full, "node").select("component").distinct()
    sizes = grouped.df.groupBy("component").agg(F.count(F.lit(1)).alias("size")).join(crowded, "component")
    wide = group_links(grouped.df.join(sizes, "component").join(nodes, "node"), cosine)
    few = linked.df.join(nodes.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("links"))
    few = few.join(grouped.df, "node").join(crowded, "component", "left_anti").select("node", "links")
    links = Stored(few.unionByName(wide), "links")
    linked.drop()
    return links, grouped
