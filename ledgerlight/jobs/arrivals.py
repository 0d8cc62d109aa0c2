"""What deliveries of business and reviewer records changed, and what was known when a review arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerlight.jobs.common import read
from ledgerlight.schemas import ARRIVAL, BUSINESS


def record_versions(base: DataFrame, delivered: DataFrame, key: str, values: list[Column]) -> DataFrame:
    """One ``version`` per key and arrival time; records of ``base`` came before all deliveries (``received_at`` NULL).

    Of several records that came together the greatest counts, compared value
    by value with NULL lowest and NaN highest.
    """
    before = F.lit(None).cast(ARRIVAL[-1].dataType).alias("received_at")
    version = F.struct(*values).alias("version")
    rows = base.select(key, before, version).unionByName(delivered.select(key, "received_at", version))
    return rows.groupBy(key, "received_at").agg(F.max("version").alias("version"))


def _leaves(schema: StructType, prefix: str = "") -> list[tuple[str, bool]]:
    """Dotted names of all fields that hold a value, and whether it is text."""
    found = []
    for f in schema.fields:
        if isinstance(f.dataType, StructType):
            found += _leaves(f.dataType, f"{prefix}{f.name}.")
        else:
            found.append((prefix + f.name, isinstance(f.dataType, StringType)))
    return found


def business_change_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every field that a delivery changed in a business record, with its old and new value.

    Text and numbers have columns of their own. A business that a delivery
    brings for the first time has no changes yet.
    """
    fields = [(name, text) for name, text in _leaves(BUSINESS) if name != "business_id"]
    values = [F.col(name).alias(f"v{i}") for i, (name, _) in enumerate(fields)]
    versions = record_versions(read(spark, raw_dir, "business"), read(spark, raw_dir, "business_batch"), "business_id", values)
    in_order = Window.partitionBy("business_id").orderBy(F.col("received_at").asc_nulls_first())
    pairs = versions.withColumn("before", F.lag("version").over(in_order)).where("before IS NOT NULL")

    def change(i: int, name: str, text: bool) -> Column:
        old, new = F.col(f"before.v{i}"), F.col(f"version.v{i}")
        as_text = lambda v: v if text else F.lit(None).cast("string")
        as_number = lambda v: F.lit(None).cast("double") if text else v.cast("double")
        return F.when(~old.eqNullSafe(new), F.struct(
            F.lit(name).alias("field"), as_text(old).alias("old_text"), as_text(new).alias("new_text"),
            as_number(old).alias("old_number"), as_number(new).alias("new_number"),
        ))

    changes = F.array_compact(F.array(*[change(i, *field) for i, field in enumerate(fields)]))
    return pairs.select("business_id", F.col("received_at").alias("changed_at"), F.inline(changes))


def _attach_known(events: DataFrame, versions: DataFrame, key: str, since: str, columns: dict[str, str]) -> DataFrame:
    """Attach to each event the newest version of its key that had arrived by then.

    Every version is valid until the next one of its key, so an event meets at
    most one, and a key with very many events can be split over tasks.
    """
    in_order = Window.partitionBy(key).orderBy(F.col("received_at").asc_nulls_first())
    valid = versions.select(
        F.col(key).alias("_key"), F.col("received_at").alias(since), F.lead("received_at").over(in_order).alias("_until"),
        *[F.col(f"version.{c}").alias(name) for c, name in columns.items()],
    )
    arrived = F.col(since).isNull() | (F.col(since) <= F.col("received_at"))
    current = F.col("_until").isNull() | (F.col("received_at") < F.col("_until"))
    return events.join(valid, (F.col(key) == F.col("_key")) & arrived & current, "left").drop("_key", "_until")


def reviews_as_received(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each delivered review with its business and reviewer as they were known when it arrived.

    Records that arrive later change nothing here, which makes the rows fit to
    learn from: none knows its own future.
    """
    business = {"name": "business_name", "city": "city", "state": "state", "stars": "business_stars", "is_open": "is_open", "categories": "categories"}
    reviewer = {"name": "user_name", "review_count": "user_review_count", "fans": "fans"}
    versions = lambda table, key, columns: record_versions(
        read(spark, raw_dir, table), read(spark, raw_dir, f"{table}_batch"), key, [F.col(c) for c in columns])
    reviews = read(spark, raw_dir, "review_batch").select("review_id", "received_at", "business_id", "user_id")
    known = _attach_known(reviews, versions("business", "business_id", business), "business_id", "business_since", business)
    known = _attach_known(known, versions("reviewer", "user_id", reviewer), "user_id", "user_since", reviewer)
    return known.select(
        *reviews.columns, *business.values(), "business_since", *reviewer.values(), "user_since",
    )
