"""Join operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.sources.tables import append_union, reliable_copy


def left_enrich(base: DataFrame, parts: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Chain of left equi-joins; each key appears once; NULL keys never match."""
    for other, key in parts:
        base = base.join(other, key, "left")
    return base


def left_join_skew_safe(small: DataFrame, big: DataFrame, key: str, unmatched: Column | None = None) -> DataFrame:
    """``small LEFT JOIN big USING (key)`` when ``big`` may hold one very hot key.

    Adaptive execution can split an oversized partition only on the side whose
    rows are not preserved by an outer join, so a plain left join would send
    all rows of a hot key of ``big`` to one task. This computes the matched rows
    with an inner join (splittable on either side) and adds the unmatched rows
    of ``small`` through an anti join against the distinct keys of ``big``, or,
    where columns of ``small`` tell which rows those are, by ``unmatched``.
    Output columns: ``key``, the other columns of ``small``, then of ``big``.
    """
    big_cols = [c for c in big.columns if c != key]
    small_cols = [c for c in small.columns if c != key]
    matched = small.join(big, key, "inner").select(key, *small_cols, *big_cols)
    if unmatched is None:
        alone = small.join(big.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    else:
        alone = small.where(unmatched)
    types = dict(big.dtypes)
    alone = alone.select(key, *small_cols, *[F.lit(None).cast(types[c]).alias(c) for c in big_cols])
    return append_union([matched, alone])


def attach_group_metric(detail: DataFrame, metric: DataFrame, key: str) -> DataFrame:
    """Put a per-key metric on every detail row (detail rows and order of columns kept)."""
    return detail.join(metric, key, "left").select(*detail.columns, *[c for c in metric.columns if c != key])


def distinct_by_few(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df.distinct()`` for wide rows that seldom repeat, where ``columns`` tell nearly all of them apart.

    Only rows that agree with another one in a hash of these columns are moved to be compared.
    """
    mark = F.xxhash64(*columns)
    shared = reliable_copy(df.groupBy(mark.alias("_mark")).count().where("count > 1").select("_mark"), "shared-marks")
    alone = df.join(shared, mark == F.col("_mark"), "left_anti")
    return alone.unionByName(df.join(shared, mark == F.col("_mark"), "left_semi").distinct())
