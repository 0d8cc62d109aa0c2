"""Raw entities as JSON-lines files, one or several per entity, with a manifest of what each must hold.

The sender counts each shard's records before the files leave. The loader counts
the lines that arrived, apart from parsing them, and the records that the parser
made of them. A shard that is missing, cut short or damaged so fails a load
before anything is built from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlight import schemas
from ledgerlight.sources.tables import path_exists, read_table, write_new_table

MANIFEST = "entity string, shard string, records bigint"
#: Entities whose records come in several shards, named in this column.
SHARDED = ("review", "reviewer")


class IncompleteShards(ValueError):
    """Shards that are missing or don't hold the records that their manifest states."""


@dataclass(frozen=True)
class Shard:
    entity: str
    name: str
    records: int


def write_shards(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each entity to ``folder`` as JSON lines, by shard where it has any, then the manifest of record counts.

    Only fields with a value are written. NaN and infinite numbers are written
    as strings, which is what a reader with a declared schema takes for them.
    """
    counts = None
    for entity, df in tables.items():
        shard = F.col(schemas.SHARD_COLUMN) if entity in SHARDED else F.lit(f"{entity}.json")
        rows = df.withColumn("shard", shard)
        line = F.to_json(F.struct(*[c for c in df.columns if c != schemas.SHARD_COLUMN])).alias("value")
        rows.select("shard", line).write.partitionBy("shard").text(f"{folder}/{entity}")
        own = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("records")).select(F.lit(entity).alias("entity"), "shard", "records")
        counts = own if counts is None else counts.unionByName(own)
    write_new_table(counts, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> list[Shard]:
    """The shards that must be there; their number is that of files, so the list is short."""
    return [Shard(*r) for r in read_table(spark, f"{folder}/manifest").select("entity", "shard", "records").collect()]


def _path(folder: str, shard: Shard) -> str:
    return f"{folder}/{shard.entity}/shard={shard.name}"


def _read(spark: SparkSession, folder: str, entity: str, shards: list[Shard]) -> DataFrame:
    fields = [f for f in schemas.ENTITIES[entity].fields if f.name != schemas.SHARD_COLUMN]
    schema = StructType(fields).add("shard", "string").add("_corrupt", "string")
    reader = spark.read.schema(schema).options(basePath=f"{folder}/{entity}", columnNameOfCorruptRecord="_corrupt")
    return reader.json([_path(folder, s) for s in shards if s.entity == entity])


def read_shards(spark: SparkSession, folder: str, entity: str, shards: list[Shard]) -> DataFrame:
    """All records of an entity, read with its declared schema; ``src_file`` names the shard where there are several."""
    rows = _read(spark, folder, entity, shards).drop("_corrupt")
    return rows.withColumnRenamed("shard", schemas.SHARD_COLUMN) if entity in SHARDED else rows.drop("shard")


def check_shards(spark: SparkSession, folder: str, shards: list[Shard]) -> None:
    """Raise ``IncompleteShards`` unless every shard is there with as many lines and whole records as stated."""
    faults = [f"{s.entity}/{s.name} is missing" for s in shards if not path_exists(spark, _path(folder, s))]
    if faults:
        raise IncompleteShards("; ".join(faults))
    for entity in sorted({s.entity for s in shards}):
        own = {s.name: s.records for s in shards if s.entity == entity}
        files = spark.read.option("basePath", f"{folder}/{entity}").schema("value string, shard string").text([_path(folder, Shard(entity, n, 0)) for n in own])
        lines = {r[0]: r[1] for r in files.groupBy("shard").count().collect()}
        records = _read(spark, folder, entity, shards).select("shard", "_corrupt", F.struct("*").alias("all"))
        whole = {r[0]: r[1] for r in records.groupBy("shard").agg(F.count_if(F.col("_corrupt").isNull()), F.max(F.hash("all"))).collect()}
        for name, n in own.items():
            if (lines.get(name, 0), whole.get(name, 0)) != (n, n):
                faults.append(f"{entity}/{name} has {lines.get(name, 0)} lines with {whole.get(name, 0)} whole records instead of {n}")
    if faults:
        raise IncompleteShards("; ".join(faults))
