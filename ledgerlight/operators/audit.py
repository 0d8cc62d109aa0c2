"""Data-quality counters and profiles, each a small aggregate computed by Spark."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.sources.tables import append_union


def audit_terms(columns: Iterable[str]) -> list:
    cols = list(columns)
    negative = [F.count_if(F.col(c) < 0).alias(f"{c}_negative_count") for c in cols]
    missing = [F.count_if(F.col(c).isNull()).alias(f"{c}_null_count") for c in cols]
    return negative + missing


def quality_audit(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row: ``<c>_negative_count`` for every column, then ``<c>_null_count``.

    NaN is neither negative nor NULL; empty input gives zeros. Partial counts
    are combined per task, so only one row per task crosses the shuffle.
    """
    return df.agg(*audit_terms(columns))


def observe_audit(df: DataFrame, name: str, columns: Iterable[str]):
    """Attach the audit counters to ``df`` as observed metrics.

    The counters are then gathered by whatever action runs on the returned
    frame (for example the write of the cleaned table), without a second scan.
    Returns ``(frame, observation)``; read ``observation.get`` after the action.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    return df.observe(obs, *audit_terms(columns)), obs


def dataset_profile(datasets: Mapping[str, DataFrame], exclude: Iterable[str] = ()) -> DataFrame:
    """One row per dataset: ``dataset_name``, ``num_rows`` and its field names joined by ``', '``."""
    skip = set(exclude)
    rows = []
    for name, df in datasets.items():
        fields = ", ".join(c for c in df.columns if c not in skip)
        rows.append(
            df.agg(F.count(F.lit(1)).alias("num_rows")).select(
                F.lit(name).alias("dataset_name"), F.col("num_rows"), F.lit(fields).alias("column_names")
            )
        )
    return append_union(rows)


def shard_counts(shards: DataFrame, dataset: str, combined: DataFrame | None = None, shard_column: str = "src_file") -> DataFrame:
    """Rows of each shard, plus a row with a NULL shard that counts the ``combined`` table on its own.

    The two counts come from separate scans, so a shard that got lost or was
    loaded twice on the way into ``combined`` shows as a difference.
    """
    whole = shards if combined is None else combined
    parts = shards.groupBy(F.col(shard_column).alias("src_file")).agg(F.count(F.lit(1)).alias("num_rows"))
    total = whole.agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(None).cast("string").alias("src_file"), "num_rows")
    return parts.unionByName(total).select(F.lit(dataset).alias("dataset"), "src_file", "num_rows")


def reconcile_counts(counts: DataFrame) -> None:
    """Fail when a dataset's total differs from the sum of its shard counts.

    ``counts`` is the output of :func:`shard_counts`: a handful of rows, one
    per shard, so only that small summary reaches the driver.
    """
    check = counts.groupBy("dataset").agg(
        F.coalesce(F.sum(F.when(F.col("src_file").isNotNull(), F.col("num_rows"))), F.lit(0)).alias("parts"),
        F.max(F.when(F.col("src_file").isNull(), F.col("num_rows"))).alias("whole"),
    )
    bad = check.where(~F.col("parts").eqNullSafe(F.col("whole"))).collect()
    if bad:
        raise ValueError(f"combined row counts differ from their shards: {[r.asDict() for r in bad]}")
