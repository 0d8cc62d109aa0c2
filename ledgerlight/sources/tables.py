"""Scans and sinks.

Raw entities are read with their declared schema; multi-file entities are read
as one table (one scan over all shards, shards told apart by ``src_file``).
Result tables are always written to a location that does not exist yet: Parquet
has no transactions, so a new version never overwrites the one being read.
Filesystem calls go through the Hadoop ``FileSystem`` of the session, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlight import schemas

FILE_FORMATS = ("parquet", "json", "orc")


def _entity_paths(source: str | list[str], name: str, fmt: str) -> list[str]:
    if isinstance(source, (list, tuple)):
        return list(source)
    if source.endswith(f".{fmt}") or source.endswith(".json"):
        return [source]
    return [f"{source.rstrip('/')}/{name}.{fmt}"]


def read_entity(
    spark: SparkSession,
    source: str | list[str],
    name: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read one raw entity with its declared schema.

    ``source`` is a folder holding ``<name>.<fmt>``, one file, or a list of
    shard paths read together as one table (repeated rows are kept). JSON
    lines are parsed permissively, as the raw drops require.
    """
    if fmt not in FILE_FORMATS:
        raise ValueError(f"format {fmt!r} not supported; choose from {FILE_FORMATS}")
    declared = schema if schema is not None else schemas.ENTITIES[name]
    reader = spark.read.schema(declared)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(_entity_paths(source, name, fmt))


def append_union(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; every frame must carry the same columns."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    hpath, fs = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which appears at once or not at all."""
    hpath, fs = _jvm_path(spark, path)
    if not fs.createNewFile(hpath):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, in place of one of the same name."""
    hpath, fs = _jvm_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    hsrc, fs = _jvm_path(spark, src)
    hdst, _ = _jvm_path(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run (staging output)."""
    hpath, fs = _jvm_path(spark, path)
    fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", partition_by=None) -> None:
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_new_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write ``df`` to a location that must not exist yet; an existing table is left untouched."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"a table already exists at {path}")
    write_table(df, path, fmt, "errorifexists", partition_by)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def export_snapshot(df: DataFrame, destination: str, fmt: str = "parquet") -> DataFrame:
    """Copy ``df`` to ``destination`` as a complete, self-contained table.

    The copy is written beside the destination under a staging name and moved
    into place only after the write job has committed, so a failed copy never
    leaves a partial snapshot at ``destination``. An existing destination is
    refused. Returns the snapshot as read back from the destination.
    """
    spark = df.sparkSession
    if path_exists(spark, destination):
        raise FileExistsError(f"snapshot destination {destination} already exists")
    staging = f"{destination.rstrip('/')}._staging-{uuid.uuid4().hex}"
    try:
        write_table(df, staging, fmt, "errorifexists")
        rename_path(spark, staging, destination)
    finally:
        if path_exists(spark, staging):
            delete_own_path(spark, staging)
    return read_table(spark, destination, fmt, df.schema)


def roundtrip(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Save ``df`` to a new location and read it back with the same schema."""
    write_new_table(df, path, fmt)
    return read_table(df.sparkSession, path, fmt, df.schema)


def work_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage. When it is
    unset (a local test session), a folder is created and registered so later
    calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        root = tempfile.mkdtemp(prefix="ledgerlight-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/ledgerlight/{label}-{uuid.uuid4().hex[:12]}"


def reliable_copy(df: DataFrame, label: str = "copy") -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where one computed result feeds several branches or iterations: the
    copy is computed once (an eager ``checkpoint()`` computes its input twice
    unless cached), survives the loss of executors, cuts the lineage, and
    gives the planner its real size for join decisions.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    write_table(df, path)
    return read_table(spark, path)
