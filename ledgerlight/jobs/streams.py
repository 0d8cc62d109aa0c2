"""Streaming jobs over the given tables: deliveries and drops are staged as landing files, then streamed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.jobs.common import read
from ledgerlight.sources.tables import run_folder, write_new_table
from ledgerlight.streaming.deliveries import (
    stage_deliveries,
    stream_hourly_reviews_to,
    stream_landing_to,
    stream_review_dedup_to,
    stream_reviewer_counts_to,
)
from ledgerlight.streaming.history import stream_history_to


def _landing(spark: SparkSession, raw_dir: str, folder: str) -> str:
    landing = f"{folder}/landing"
    stage_deliveries(read(spark, raw_dir, "review_batch"), landing)
    return landing


def stream_reviewer_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_reviewer_counts")
    return stream_reviewer_counts_to(spark, read(spark, raw_dir, "review"), _landing(spark, raw_dir, folder),
                                     f"{folder}/out")


def stream_review_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_review_dedup")
    return stream_review_dedup_to(spark, _landing(spark, raw_dir, folder), f"{folder}/out")


def stream_hourly_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_hourly_reviews")
    return stream_hourly_reviews_to(spark, _landing(spark, raw_dir, folder), f"{folder}/out")


def stream_history_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_history_upsert")
    return stream_history_to(spark, raw_dir, _landing(spark, raw_dir, folder), f"{folder}/history")


def stream_landing_parse(spark: SparkSession, raw_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_landing_parse")
    write_new_table(read(spark, raw_dir, "landing_lines"), f"{folder}/landing")
    return stream_landing_to(spark, f"{folder}/landing", f"{folder}/out")
