"""Loading the raw entities of a folder, and settings shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.plans.wide import RawEntities, reviews_with_deliveries
from ledgerlight.sources.tables import read_entity

# History starts the day before the first weekly delivery; deliveries are a week apart.
HISTORY_START = dt.date(2022, 1, 19)
DELIVERY_INTERVAL_DAYS = 7
# Day on which a single catch-up merge of all deliveries is applied.
CATCH_UP_DAY = dt.date(2022, 4, 15)


def read(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_entity(spark, raw_dir, name)


def load_raw(spark: SparkSession, raw_dir: str) -> RawEntities:
    """The five raw entities of ``raw_dir``, each read with its declared schema."""
    return RawEntities(
        business=read(spark, raw_dir, "business"),
        checkin=read(spark, raw_dir, "checkin"),
        review=read(spark, raw_dir, "review"),
        tip=read(spark, raw_dir, "tip"),
        reviewer=read(spark, raw_dir, "reviewer"),
    )


def with_deliveries(raw: RawEntities, batch: DataFrame) -> RawEntities:
    """The same entities with delivered review records added to the reviews."""
    return RawEntities(raw.business, raw.checkin, reviews_with_deliveries(raw.review, batch), raw.tip, raw.reviewer)


def delivery_day(batch_no: int) -> dt.date:
    return HISTORY_START + dt.timedelta(days=DELIVERY_INTERVAL_DAYS * batch_no)
