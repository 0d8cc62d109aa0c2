"""Session settings for running the jobs on large inputs.

The jobs never change session settings themselves. ``configure_for_scale``
applies the settings they are designed around: adaptive execution with skew
splitting and partition coalescing, shuffle and scan partitions sized so a
task's share fits executor memory, and the planner's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scale_settings(input_bytes: int, cores: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Settings for reading about ``input_bytes`` with ``cores`` executor cores in total.

    Every scan task writes a block for every shuffle partition, and the driver
    keeps track of all of them. So scan tasks grow with the input, from
    ``target_partition_mb`` up to four times that, once each core has 16 of
    them. Shuffles carry only the needed columns; they start with a partition
    for eight times ``target_partition_mb`` of input (at least two per core),
    and adaptive execution coalesces small partitions and splits skewed ones.
    """
    scan_mb = min(4 * target_partition_mb, max(target_partition_mb, input_bytes // (16 * cores * MB)))
    partitions = max(2 * cores, -(-input_bytes // (8 * target_partition_mb * MB)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": f"{scan_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def configure_for_scale(spark: SparkSession, input_bytes: int, cores: int, target_partition_mb: int = 256) -> None:
    """Apply :func:`scale_settings` to a running session (runtime settings only)."""
    for key, value in scale_settings(input_bytes, cores, target_partition_mb).items():
        spark.conf.set(key, value)
