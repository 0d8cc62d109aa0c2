"""Find documents whose sets of word shingles are alike, by joining parity sketches.

A set is split by hash into parts, and each part's shingle hashes are XORed
into one 64-bit word. Words of two sets can differ only where the sets do, so
the number of differing words is at most the size of the symmetric difference.
Sets that are alike enough differ little for their size. So one of the first
few words of either must be the same, which makes those words join keys. What
meets that way is verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.common import SpanHash, Stored, likely_in, mix, text_slices
from ledgerlight.operators.graph import connected_components

#: Similarity from which documents link, in hundredths, and words in a shingle.
SIMILARITY, SHINGLE = 80, 5
#: Texts whose shingles are counted to find common ones, and how many of them must share a shingle to make it common.
COMMON_SAMPLE, COMMON_COUNT = 10_000, 5

#: Bits in the sketch that tells most pairs apart before their texts are fetched.
SKETCH_BITS = 2048
#: 64-bit words of the sketch that is looked at first.
SHORT = 8
#: Members of a large group that meet those of another block in one task.
GROUP_BLOCK = 512

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are runs of other bytes than ASCII white space, with A-Z in lower
    case. A text with fewer words than a shingle has all of them as one.
    """
    data = LOWER[data]
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    words = SpanHash(data)(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    places = [pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(size)]
    count = max(0, len(words) - size + 1)
    joined = np.zeros(count, np.uint64)
    for k, factor in enumerate(places):
        joined += words[k : k + count] * np.uint64(factor)
    joined = mix(joined)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= size:
            sets.append(np.unique(joined[first : last - size + 1]))
        elif last > first:
            own = words[first:last] * np.array(places[: last - first], np.uint64)
            sets.append(mix(own.sum(dtype=np.uint64, keepdims=True) + np.uint64(last - first)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def most_different(n: int, similarity: int = SIMILARITY) -> int:
    """The largest symmetric difference between a set of ``n`` shingles and any set alike enough.

    With sizes a and b and similarity s, it is at most (a + b)(1 - s)/(1 + s),
    and the other set has at most n / s shingles.
    """
    return (n + n * 100 // similarity) * (100 - similarity) // (100 + similarity)


def sketch_keys(hashes: np.ndarray, band: int, needed: int) -> tuple[np.ndarray, bool]:
    """The first ``needed`` non-empty sketch words for a size band as join keys; whether there are that many."""
    parts = np.uint64((3 << band) // 10 + 8)
    part = ((hashes >> np.uint64(32)) * parts) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))[: needed + 1]
    enough = len(starts) >= needed
    words = np.bitwise_xor.reduceat(hashes, starts)[:needed]
    return mix(words + (part[starts[:needed]] << np.uint64(8)) + np.uint64(band)), enough


def join_keys(hashes: np.ndarray, common: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Keys of which two sets that are alike enough always share one.

    A band holds sizes up to a power of two. A set uses the sketch of its own
    band and, if a smaller partner may be in the band below, of that one too.
    Common shingles are left out first, which can only lessen the difference.
    Where that leaves too few words, single shingles are keys, smallest first;
    where it leaves too few shingles, the whole set is treated likewise.
    """
    n = len(hashes)
    if not n:
        return hashes
    needed = most_different(n, similarity) + 1
    band = int(n - 1).bit_length()
    bands = [band] + [band - 1] * (band > 0 and n * similarity <= 100 << (band - 1))
    rare = hashes[common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] != hashes] if len(common) else hashes
    keys = []
    for b in bands:
        for scheme, part in enumerate((rare, hashes)):
            if len(part):
                found, enough = sketch_keys(part, b, needed)
                keys.append(found ^ np.uint64(scheme))
                if enough:
                    break
                keys.append(mix(part[:needed] + np.uint64(2 * b + scheme)))
                if len(part) >= needed:
                    break
    return np.concatenate(keys)


def bit_sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit for each of ``SKETCH_BITS`` hash values: whether an odd number of shingles has it."""
    odd = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def common_shingles(docs: DataFrame, key: str, text: str) -> np.ndarray:
    """Shingles that many texts of a bounded sample share.

    They only steer which keys are used, so any sample gives the same links.
    """
    picked = docs.select(F.col(key).alias("key")).orderBy(F.xxhash64("key"), "key").limit(COMMON_SAMPLE)
    texts = docs.join(picked, F.col(key) == F.col("key"), "left_semi").select(F.col(text).alias("text")).distinct()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch):
                hashes = np.concatenate(shingle_sets(data, offsets))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["shingle"])

    counted = texts.mapInArrow(shingles, "shingle bigint").groupBy("shingle").count().where(F.col("count") >= COMMON_COUNT)
    return np.sort(np.array([r.shingle for r in counted.select("shingle").collect()], np.int64).view(np.uint64))


def document_sketches(docs: DataFrame, key: str, text: str, similarity: int) -> DataFrame:
    """``key``, ``n_shingles``, ``node`` (a hash of the whole set: copies share it, null if empty), ``keys`` and ``bits``.

    Of copies in one task only the first has keys, so a text that was copied
    very often doesn't crowd its keys.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, key, text))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = shared.value, set()
        for batch in batches:
            for first, last, data, offsets in text_slices(batch):
                sets = shingle_sets(data, offsets)
                nodes = [int(mix(np.array([np.bitwise_xor.reduce(s) + np.uint64(len(s))])).view(np.int64)[0]) if len(s) else None for s in sets]
                keys = []
                for node, hashes in zip(nodes, sets, strict=True):
                    keys.append(hashes[:0] if node in seen else join_keys(hashes, common, similarity))
                    seen.add(node)
                places = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(nodes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(keys).view(np.int64))),
                        pa.array([bit_sketch(s) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["key", "n_shingles", "node", "keys", "bits"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(sketch, f"key {kind}, n_shingles bigint, node bigint, keys array<bigint>, bits array<bigint>")


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, key: str, text: str, similarity: int) -> Stored:
    """Those of the distinct pairs (a, b) of nodes whose shingle sets are alike enough.

    The bits in which two sketches differ are at most the shingles in which the
    sets do. That rules out most pairs; only for the others are texts fetched.
    """
    # Most pairs fall by their sizes and a short sketch, folded from the whole one, so few carry whole sketches along.
    short = F.transform(F.sequence(F.lit(1), F.lit(SHORT)), lambda i: F.aggregate(
        F.sequence(i, F.lit(SKETCH_BITS // 64), F.lit(SHORT)), F.lit(0).cast("long"), lambda x, k: x.bitwiseXOR(F.element_at("bits", k.cast("int")))
    ))
    differing = "(100 + {0}) * aggregate(zip_with(a_bits, b_bits, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x) <= (100 - {0}) * (a_n + b_n)"
    close = pairs
    for bits in (short, F.col("bits")):
        sketch = nodes.select("node", "n", bits.alias("bits"))
        side = lambda x, sketch=sketch: sketch.select(F.col("node").alias(x), F.col("n").alias(f"{x}_n"), F.col("bits").alias(f"{x}_bits"))
        alike = 100 * F.least("a_n", "b_n") >= similarity * F.greatest("a_n", "b_n")
        close = close.join(side("a"), "a").join(side("b"), "b").where(alike & F.expr(differing.format(similarity))).select("a", "b")
    near = Stored(close, "near")
    wanted = near.df.select(F.col("a").alias("node")).unionByName(near.df.select(F.col("b").alias("node"))).distinct()
    firsts = Stored(nodes.join(wanted, "node").select(F.col("first").alias(key), "node"), "wanted")
    texts = likely_in(docs.select(key, text), key, firsts.df).join(firsts.df, key).select("node", F.col(text).alias("text"))
    sets = Stored(texts.mapInArrow(_node_sets, "node bigint, shingles array<bigint>"), "shingles")
    left = sets.df.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.df.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = near.df.join(left, "a").join(right, "b").withColumn("same", F.size(F.array_intersect("x", "y")))
    enough = 100 * F.col("same") >= similarity * (F.size("x") + F.size("y") - F.col("same"))
    links = Stored(both.where(enough).select("a", "b"), "links")
    for table in (near, firsts, sets):
        table.drop()
    return links


def split_pairs(members: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """Pairs of nodes with a key ``k`` in common, in different components ``own``, whose sketches differ little enough.

    Large groups are dealt out as pairs of blocks, and only close pairs leave
    them, so near-copies that don't link make no rows.
    """
    blocks = members.groupBy("k").agg(F.ceil(F.count(F.lit(1)) / GROUP_BLOCK).cast("int").alias("blocks"))
    own = members.join(blocks, "k").join(nodes.select("node", "n", "bits"), "node")
    own = own.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = dealt.groupBy("k", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("node", "own", "n", "bits")).alias("m")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            flat = lists.flatten()
            node, own, n = (flat.field(c).to_numpy() for c in ("node", "own", "n"))
            bits = flat.field("bits").flatten().to_numpy().reshape(len(node), -1)
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            pairs = [np.zeros((0, 2), np.int64)]
            for i, j in zip(bounds[:-1], bounds[1:], strict=True):
                ones = np.unpackbits(np.ascontiguousarray(bits[i:j]).view(np.uint8), axis=1).astype(np.float32)
                count = ones.sum(axis=1)
                differing = count[:, None] + count[None, :] - 2 * (ones @ ones.T)
                close = (100 + similarity) * differing <= (100 - similarity) * (n[i:j, None] + n[None, i:j])
                a, b = np.nonzero(close & (own[i:j, None] != own[None, i:j]) & (node[i:j, None] < node[None, i:j]))
                pairs.append(np.stack([node[i:j][a], node[i:j][b]], axis=1))
            found = np.unique(np.concatenate(pairs), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

    return groups.select("m").mapInArrow(compare, "a bigint, b bigint")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``: the smallest key that can be reached by links, the document's own included.

    Null texts and texts without words have no shingles and link with nothing.
    Repeated and equal texts share a component. Keys must be unique and not
    null. An empty table gives no rows.
    """
    docs = docs.select(key, text)
    sketches = Stored(document_sketches(docs, key, text, similarity), "sketches")
    sizes = Stored(sketches.df.select("key", "n_shingles", "node"), "sizes")
    known = sketches.df.where("node is not null").groupBy("node")
    nodes = Stored(known.agg(F.min("key").alias("first"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits")), "nodes")
    keyed = sketches.df.select("node", F.explode("keys").alias("k"))
    shared = Stored(keyed.selectExpr("k", "node", "count(*) over (partition by k) as n").where("n > 1").distinct(), "shared")
    sketches.drop()

    # Nodes with a key in common, each beside the one that meets most others: likely the text that they were copied from.
    meets = shared.df.groupBy("node").agg(F.sum("n").alias("meets"))
    ranked = shared.df.join(meets, "node").selectExpr("k", "node as b", "first(node) over (partition by k order by meets desc, node) as a")
    met = Stored(ranked.where("a <> b"), "meeting")
    shared.drop()
    star = Stored(met.df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    links = verified(star.df, nodes.df, docs, key, text, similarity)
    found = connected_components(links.df, "a", "b")
    wanted = star.df.select(F.col("a").alias("node")).unionByName(star.df.select(F.col("b").alias("node"))).distinct()

    # Nodes that share a key but no component yet may still link with each other rather than with the smallest.
    label = Stored(
        wanted.join(found.select(F.col("vertex").alias("node"), "component"), "node", "left").select(
            "node", F.coalesce("component", "node").alias("component")
        ),
        "labels",
    )
    ends = lambda side: label.df.select(F.col("node").alias(side), F.col("component").alias(f"{side}_in"))
    split = met.df.join(ends("a"), "a").join(ends("b"), "b")
    open_keys = split.where("a_in <> b_in").select("k").distinct()
    members = split.join(open_keys, "k", "left_semi")
    members = members.select("k", F.col("a").alias("node"), F.col("a_in").alias("own")).distinct().unionByName(
        members.select("k", F.col("b").alias("node"), F.col("b_in").alias("own"))
    )
    open_members = Stored(members, "open")
    rest = split_pairs(open_members.df, nodes.df, similarity).distinct().join(star.df, ["a", "b"], "left_anti")
    more = verified(rest, nodes.df, docs, key, text, similarity)
    if not more.df.isEmpty():
        found = connected_components(links.df.unionByName(more.df), "a", "b")

    grouped = nodes.df.select("node", "first").join(found.withColumnRenamed("vertex", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_node = Stored(grouped.join(smallest, "component").select("node", "component_id"), "components")
    out = Stored(
        sizes.df.join(of_node.df, "node", "left")
        .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")),
        "similar",
    )
    for table in (sizes, nodes, met, star, links, label, open_members, more, of_node):
        table.drop()
    return out.df


def _node_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch):
            sets = shingle_sets(data, offsets)
            places = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), shingles], ["node", "shingles"])
