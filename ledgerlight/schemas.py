"""Declared schemas of the raw entities.

Raw files are read with these instead of inferring a schema per file, which
saves a pass over the data and keeps every shard of an entity aligned by name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(spec: str) -> list[StructField]:
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(StructField(name, {"string": StringType(), "double": DoubleType(), "bigint": LongType()}[kind]))
    return out


ATTRIBUTE_NAMES = ["ByAppointmentOnly", "BusinessAcceptsCreditCards", "WiFi", "RestaurantsPriceRange2"]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

ATTRIBUTES = StructType([StructField(n, StringType()) for n in ATTRIBUTE_NAMES])
HOURS = StructType([StructField(n, StringType()) for n in DAY_NAMES])

BUSINESS = StructType(
    _fields(
        "business_id string, name string, address string, city string, state string, postal_code string,"
        " latitude double, longitude double, stars double, review_count bigint, is_open bigint"
    )
    + [StructField("attributes", ATTRIBUTES), StructField("categories", StringType()), StructField("hours", HOURS)]
)

CHECKIN = StructType(_fields("business_id string, date string"))

REVIEW_FIELDS = (
    "review_id string, user_id string, business_id string, stars double, useful bigint,"
    " funny bigint, cool bigint, text string, date string"
)
REVIEW = StructType(_fields(REVIEW_FIELDS + ", src_file string"))

# What each delivered record carries besides its own fields.
ARRIVAL = _fields("batch_no bigint") + [StructField("received_at", TimestampNTZType())]

REVIEW_BATCH = StructType(_fields(REVIEW_FIELDS) + ARRIVAL)

TIP = StructType(_fields("user_id string, business_id string, text string, date string, compliment_count bigint"))

REVIEWER = StructType(
    _fields(
        "user_id string, name string, review_count bigint, member_since string, useful bigint, funny bigint,"
        " cool bigint, elite string, friends string, fans bigint, average_stars double, src_file string"
    )
)

BUSINESS_BATCH = StructType(BUSINESS.fields + ARRIVAL)
REVIEWER_BATCH = StructType([f for f in REVIEWER.fields if f.name != "src_file"] + ARRIVAL)

LANDING_LINES = StructType(_fields("line_id bigint, file_name string, line_no bigint, line string"))

# Table name -> declared schema.
ENTITIES = {
    "business": BUSINESS,
    "checkin": CHECKIN,
    "review": REVIEW,
    "review_batch": REVIEW_BATCH,
    "business_batch": BUSINESS_BATCH,
    "reviewer_batch": REVIEWER_BATCH,
    "tip": TIP,
    "reviewer": REVIEWER,
    "landing_lines": LANDING_LINES,
}

# Column that names the source shard of a multi-file entity; not a record field.
SHARD_COLUMN = "src_file"
