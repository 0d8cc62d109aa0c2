"""History jobs: start, merge into and read the type-2 history of the wide table.

Merges of whole snapshots return the new history and leave the old one as it
is. Weekly deliveries are taken in by :mod:`ledgerlight.jobs.delivered_history`,
which reads and writes only what they touch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.jobs.common import CATCH_UP_DAY, HISTORY_START, load_raw, read, with_deliveries
from ledgerlight.jobs.delivered_history import DeliveredHistory, Delivery, follow_deliveries
from ledgerlight.operators import history as H
from ledgerlight.plans.wide import WIDE_COLUMNS, WIDE_KEY, update_wide, wide_table
from ledgerlight.sources.tables import (
    export_snapshot as copy_snapshot,
    read_table,
    reliable_copy,
    run_folder,
    write_new_table,
)


def base_history(spark: SparkSession, raw_dir: str, as_of=HISTORY_START) -> DataFrame:
    return H.scd2_init(wide_table(load_raw(spark, raw_dir)), as_of)


def scd2_init(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History of the base wide table, every row opened on the day before the first delivery."""
    return base_history(spark, raw_dir)


def snapshot_with_all_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = with_deliveries(load_raw(spark, raw_dir), read(spark, raw_dir, "review_batch"))
    return wide_table(raw)


def detect_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of the caught-up wide table that are new or carry a later review time."""
    changes, _ = H.detect_changes(base_history(spark, raw_dir), snapshot_with_all_deliveries(spark, raw_dir), WIDE_KEY)
    return changes


def merge_expire_insert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Close changed keys' open rows and insert new keys, without successors."""
    return H.merge_expire_insert(
        base_history(spark, raw_dir), snapshot_with_all_deliveries(spark, raw_dir), WIDE_KEY, CATCH_UP_DAY
    ).history


def scd2_apply(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apply the caught-up wide table to the base history in one merge (mode ``newer``)."""
    return H.scd2_apply(
        base_history(spark, raw_dir), snapshot_with_all_deliveries(spark, raw_dir), WIDE_KEY, CATCH_UP_DAY
    ).history


def scd2_apply_attributes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """As :func:`scd2_apply`, but any difference in a non-key column is a change."""
    return H.scd2_apply(
        base_history(spark, raw_dir),
        snapshot_with_all_deliveries(spark, raw_dir),
        WIDE_KEY,
        CATCH_UP_DAY,
        mode="attributes",
        rounding={"avg_stars_single_user": 6},
    ).history


# --- weekly deliveries ------------------------------------------------------------------------


def delivery_numbers(*batches: DataFrame) -> list[int]:
    """Delivery numbers present in any of the tables, ascending (one per weekly drop, so a short list)."""
    numbers = reduce(DataFrame.union, [b.select("batch_no").where(F.col("batch_no").isNotNull()).distinct() for b in batches])
    return sorted({r[0] for r in numbers.collect()})


def run_incremental_history(
    spark: SparkSession, raw_dir: str, root: str, stop_after: int | None = None
) -> DataFrame:
    """Apply every weekly review delivery in order, resuming after the last committed one.

    ``stop_after`` applies only deliveries up to that number (a run stopped
    part way). Returns the latest history.
    """
    batch = read(spark, raw_dir, "review_batch")
    reviews = lambda k: Delivery(batch.where(F.col("batch_no") == k))
    return follow_deliveries(DeliveredHistory(spark, root), load_raw(spark, raw_dir), delivery_numbers(batch), reviews, stop_after)


def incremental_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History after applying every weekly delivery once, in order."""
    return run_incremental_history(spark, raw_dir, run_folder(spark, "incremental_history"))


def run_full_delivery_history(
    spark: SparkSession, raw_dir: str, root: str, stop_after: int | None = None
) -> DataFrame:
    """As :func:`run_incremental_history`, with changed businesses and reviewers, and every changed attribute tracked."""
    batches = {name: read(spark, raw_dir, f"{name}_batch") for name in ("review", "business", "reviewer")}
    records = lambda k: Delivery(*[b.where(F.col("batch_no") == k) for b in batches.values()])
    history = DeliveredHistory(spark, root, "attributes")
    return follow_deliveries(history, load_raw(spark, raw_dir), delivery_numbers(*batches.values()), records, stop_after)


def full_delivery_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History over all deliveries of reviews, businesses and reviewers."""
    return run_full_delivery_history(spark, raw_dir, run_folder(spark, "full_delivery_history"))


def history_compact(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """The incremental history, compacted after delivery 5 and again at the end."""
    folder = root or run_folder(spark, "history_compact")
    run_incremental_history(spark, raw_dir, folder, stop_after=5)
    DeliveredHistory(spark, folder).compact()
    run_incremental_history(spark, raw_dir, folder)
    history = DeliveredHistory(spark, folder)
    history.compact()
    return history.table()


def history_withdraw_delivery(spark: SparkSession, raw_dir: str, number: int = 4) -> DataFrame:
    """The incremental history after its delivery ``number`` was found faulty and taken back."""
    folder = run_folder(spark, "history_withdraw_delivery")
    run_incremental_history(spark, raw_dir, folder)
    history = DeliveredHistory(spark, folder)
    history.withdraw(number)
    return history.table()


def history_as_of(spark: SparkSession, raw_dir: str, day: dt.date = dt.date(2022, 2, 20)) -> DataFrame:
    return H.history_as_of(incremental_history(spark, raw_dir), day)


def history_changes_between(
    spark: SparkSession, raw_dir: str, start: dt.date = dt.date(2022, 2, 1), end: dt.date = dt.date(2022, 3, 15)
) -> DataFrame:
    return H.changes_between(incremental_history(spark, raw_dir), WIDE_KEY, start, end)


def history_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    # Every check goes through the rows, whose ends are worked out as they are read, so that is done once.
    intervals = incremental_history(spark, raw_dir).select(*WIDE_KEY, *H.VALIDITY)
    return H.history_check(reliable_copy(intervals, "intervals"), WIDE_KEY)


def export_snapshot(spark: SparkSession, raw_dir: str, destination: str | None = None) -> DataFrame:
    """Copy the base history to a new destination and return the copy as read back."""
    dest = destination or f"{run_folder(spark, 'export_snapshot')}/snapshot"
    return copy_snapshot(base_history(spark, raw_dir), dest)


def wide_table_incremental(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Wide table after deliveries 1-3, recomputing only the businesses they name."""
    folder = root or run_folder(spark, "wide_table_incremental")
    raw = load_raw(spark, raw_dir)
    write_new_table(wide_table(raw), f"{folder}/base")
    stored = read_table(spark, f"{folder}/base")
    delivered = read(spark, raw_dir, "review_batch").where(F.col("batch_no") <= 3)
    updated = update_wide(stored, with_deliveries(raw, delivered), delivered)
    write_new_table(updated, f"{folder}/updated")
    return read_table(spark, f"{folder}/updated").select(*WIDE_COLUMNS)
