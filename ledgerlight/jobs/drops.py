"""Raw JSON file drops taken into the business, check-in and tip tables, with the wide table kept up to date.

The tables grow by one step for each drop and nothing in them is replaced. A
drop is known by its content, so one that comes again changes nothing,
whatever the order of its lines. After a drop only the wide rows of the
businesses that it names are built anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.jobs.common import load_raw, read
from ledgerlight.plans.wide import RawEntities, update_wide, wide_table
from ledgerlight.sources.commits import StepLog
from ledgerlight.sources.landing import FILE_SCHEMAS, classify_lines, typed_records, with_parsed
from ledgerlight.sources.tables import reliable_copy, run_folder

TABLES = {name.removesuffix(".json"): name for name in FILE_SCHEMAS}


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line with the ``reason`` for which it can't become a record, NULL if it can.

    Reasons are ``empty``, ``corrupt`` and ``mismatch`` as in
    :func:`~ledgerlight.sources.landing.line_status`, then ``unknown_file`` and
    ``no_business_id``.
    """
    business = with_parsed(F.col("line"), lambda v: F.try_variant_get(v, "$.business_id", "string"))
    known = F.coalesce(F.col("file_name").isin(*FILE_SCHEMAS), F.lit(False))
    reason = F.when(F.col("status") != "ok", F.col("status")).when(~known, "unknown_file").when(business.isNull(), "no_business_id")
    return classify_lines(lines).withColumn("reason", reason)


def fingerprint(lines: DataFrame) -> tuple[int, str, str]:
    """What tells one drop from another: its number of lines and two sums over their hashes, in no order."""
    total = lambda *columns: F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(20,0)")), F.lit(0)).cast("string")
    return tuple(lines.agg(F.count("*"), total("file_name", "line"), total("line", "file_name")).first())


class LandedTables:
    """The tables under ``root``; ``review`` and ``reviewer`` are read where they are."""

    def __init__(self, spark: SparkSession, root: str, raw: RawEntities) -> None:
        self.raw = raw
        self.records, self.wide = StepLog(spark, f"{root}/records"), StepLog(spark, f"{root}/wide")
        self.spark = spark

    def table(self, name: str) -> DataFrame:
        """``business``, ``checkin`` or ``tip`` with the records of all drops."""
        return self.records.read(name).drop("step")

    def quarantine(self) -> DataFrame:
        """Lines that became no record, with the number of their drop in ``step``."""
        return self.records.read("quarantine")

    def wide_table(self) -> DataFrame:
        return self.wide.read("wide", max(self.wide.committed()))

    def start(self) -> None:
        """Store the first records and their wide table, unless that was done before."""
        if 0 not in self.records.committed():
            self.records.write(0, {name: getattr(self.raw, name) for name in TABLES})
        if not self.wide.committed():
            self.wide.write(0, {"wide": wide_table(self._entities())})

    def take(self, lines: DataFrame) -> bool:
        """Add a drop's records to the tables; False if the same drop was taken before.

        A run that was stopped is finished by taking the drop again.
        """
        self.start()
        mark = fingerprint(lines)
        seen = self.records.steps("drop")
        new = not seen or mark not in {tuple(r) for r in self.records.read("drop", seen).drop("step").collect()}
        if new:
            judged = reliable_copy(judged_lines(lines), "judged-lines")
            good = judged.where("reason IS NULL")
            tables = {name: typed_records(good, file).drop("line_id") for name, file in TABLES.items()}
            tables["quarantine"] = judged.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason")
            tables["drop"] = self.spark.createDataFrame([mark], "lines bigint, sum_one string, sum_two string")
            self.records.write(max(self.records.committed()) + 1, tables)
        self._catch_up()
        return new

    def _entities(self) -> RawEntities:
        return RawEntities(self.table("business"), self.table("checkin"), self.raw.review, self.table("tip"), self.raw.reviewer)

    def _catch_up(self) -> None:
        """Build the wide rows anew of all businesses named since the stored wide table was made."""
        done, last = max(self.wide.committed()), max(self.records.committed())
        if done == last:
            return
        steps = list(range(done + 1, last + 1))
        named = [self.records.read(name, steps).select("business_id") for name in TABLES]
        ids = reliable_copy(named[0].union(named[1]).union(named[2]).distinct(), "named-businesses")
        self.wide.write(last, {"wide": update_wide(self.wide_table(), self._entities(), ids)})


def landing_wide_refresh(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """The wide table after the raw file drop in ``landing_lines`` was added to the tables of ``raw_dir``."""
    tables = LandedTables(spark, root or run_folder(spark, "landing_wide_refresh"), load_raw(spark, raw_dir))
    tables.take(read(spark, raw_dir, "landing_lines"))
    return tables.wide_table()
