"""Applying review deliveries to the wide-table history as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.jobs.common import load_raw
from ledgerlight.jobs.delivered_history import DeliveredHistory, Delivery
from ledgerlight.streaming.deliveries import for_each_delivery


def stream_history_to(spark: SparkSession, raw_dir: str, landing: str, root: str) -> DataFrame:
    """Apply each streamed delivery once, in delivery order, as one step of the incremental history.

    A micro-batch applies one whole delivery. One that is already in the history
    is skipped, so replaying a micro-batch after a failure changes nothing; one
    that comes after a later delivery is an error. Returns the latest history.
    """
    history = DeliveredHistory(spark, root)
    history.start(load_raw(spark, raw_dir))
    for_each_delivery(spark, landing, f"{root}/_checkpoint", lambda records, number, _: history.take(number, Delivery(records)))
    return history.table()
