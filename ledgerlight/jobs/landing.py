"""Landing-drop jobs: classify raw JSON lines and read typed records from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.jobs.common import read
from ledgerlight.sources.landing import classify_lines, typed_records


def landing_parse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Status of every line of the drop: ok, mismatch, corrupt or empty."""
    return classify_lines(read(spark, raw_dir, "landing_lines")).select("line_id", "file_name", "line_no", "status")


def landing_business(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed business records from the drop's business file, nested fields kept."""
    return typed_records(classify_lines(read(spark, raw_dir, "landing_lines")), "business.json")
