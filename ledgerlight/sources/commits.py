"""Tables written in numbered steps, where a step counts as a whole or not at all."""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlight.sources.tables import create_marker, list_children, path_exists, read_table, write_new_table, write_text

TABLES_AT_ONCE = 4


class StepLog:
    """Steps under ``root``, each holding one or more tables.

    A step's tables go to folders of a fresh attempt, and a marker naming the
    attempt is created last. Only marked attempts are read, so a step that was
    broken off leaves nothing behind that counts, and can simply be repeated.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def committed(self) -> dict[int, str]:
        """Attempt of each committed step; the first by name, should a step have been committed twice."""
        found: dict[int, str] = {}
        for name in list_children(self.spark, f"{self.root}/commits"):
            mark = re.fullmatch(r"(\d+)-(\w+)", name)
            if mark:
                found.setdefault(int(mark[1]), mark[2])
        return found

    def _path(self, name: str, step: int, attempt: str) -> str:
        return f"{self.root}/{name}/attempt={step:08d}-{attempt}"

    def _schema(self, name: str) -> StructType:
        """The columns of a table, which are the same in all steps; a step without rows may have no file that tells them."""
        if name not in self._schemas:
            text = self.spark.read.text(f"{self.root}/schemas/{name}.json", wholetext=True).first()[0]
            self._schemas[name] = StructType.fromJson(json.loads(text))
        return self._schemas[name]

    def write(self, step: int, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> None:
        attempt = f"a{uuid.uuid4().hex[:12]}"

        def save(name: str) -> None:
            if not path_exists(self.spark, f"{self.root}/schemas/{name}.json"):
                write_text(self.spark, f"{self.root}/schemas/{name}.json", tables[name].schema.json())
            write_new_table(tables[name], self._path(name, step, attempt), partition_by=(partition_by or {}).get(name))

        # Side by side, so that small tables don't leave the cluster idle one after the other.
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            list(pool.map(save, tables))
        create_marker(self.spark, f"{self.root}/commits/{step:08d}-{attempt}")

    def steps(self, name: str) -> list[int]:
        """Committed steps that hold a table ``name``."""
        stored = set(list_children(self.spark, f"{self.root}/{name}"))
        return [k for k, a in sorted(self.committed().items()) if f"attempt={k:08d}-{a}" in stored]

    def read(self, name: str, step: int | list[int] | None = None) -> DataFrame:
        """Table ``name`` of one step, or of several (by default all) with their number in the column ``step``."""
        paths = {k: self._path(name, k, a) for k, a in sorted(self.committed().items())}
        if isinstance(step, int):
            return read_table(self.spark, paths[step], schema=self._schema(name))
        chosen = [paths[k] for k in (self.steps(name) if step is None else step)]
        schema = StructType([*self._schema(name), StructField("attempt", StringType())])
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*chosen)
        return rows.withColumn("step", F.substring_index("attempt", "-", 1).cast("int")).drop("attempt")
