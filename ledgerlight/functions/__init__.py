"""Column expressions shared by every operator.

Each helper returns a ``pyspark.sql.Column`` built only from Spark built-ins, so
the work stays inside whole-stage code generation and behaves the same whether
or not the session runs in ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything except ASCII letters and digits; deleted from identifiers and codes.
# The named class takes a quarter of the time of ``[^A-Za-z0-9]``.
NOT_ALNUM = r"\P{Alnum}"

# The one date-time layout the raw files use.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Separator of packed lists (categories, check-in times, elite years, friends).
LIST_SEPARATOR = ", "

# Upper end of an open validity interval.
FAR_FUTURE = "9999-12-31"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_id(c: str | Column, pattern: str = NOT_ALNUM) -> Column:
    """Delete every character matching ``pattern``; NULL stays NULL, case is kept."""
    return F.regexp_replace(col_of(c), pattern, "")


def parse_utc_timestamp(c: str | Column, layout: str = DATETIME_FORMAT) -> Column:
    """Parse text of exactly the given layout, read as UTC wall time; anything else is NULL.

    A layout is made of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss`` with signs and spaces between them.

    The shape check rejects date-only values, padding and other layouts; the
    strict parser then rejects impossible fields (month 13, Feb 30, hour 25).
    Appending ``Z`` pins the zone, so the instant does not depend on the session
    time zone and never falls into a daylight-saving gap.
    """
    s = col_of(c)
    parsed = F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(layout + "X"))
    shape = re.sub("[A-Za-z]", "[0-9]", re.sub("([^A-Za-z ])", r"\\\1", layout))
    return F.when(s.rlike(f"^{shape}$"), parsed)


def parse_utc_date(c: str | Column, layout: str = DATETIME_FORMAT) -> Column:
    """Calendar date of text of exactly the given layout, else NULL."""
    s = col_of(c)
    part = lambda name: F.substring(s, layout.index(name) + 1, len(name)).try_cast("int")
    return F.when(parse_utc_timestamp(s, layout).isNotNull(), F.make_date(part("yyyy"), part("MM"), part("dd")))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.date_format(F.to_utc_timestamp(col_of(ts), F.current_timezone()), "yyyy-MM-dd"))


def lenient_int(c: str | Column) -> Column:
    """32-bit integer, NULL when the value does not fit or does not parse."""
    return col_of(c).try_cast("int")


def parse_flag(c: str | Column) -> Column:
    """Boolean from text: ``true``/``false`` in any case, surrounding white space ignored.

    Anything else (``None``, ``yes``, NULL) is NULL.
    """
    t = F.lower(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def split_list(c: str | Column, sep: str = LIST_SEPARATOR) -> Column:
    """Packed list to array: NULL gives NULL, ``''`` gives ``['']``, empties kept."""
    return F.split(col_of(c), sep, -1)


def elite_years(c: str | Column) -> Column:
    """Years named by a packed elite list: four-digit items, and ``20,20`` for 2020."""
    items = split_list(c)
    years = F.transform(
        items,
        lambda x: F.when(x.rlike(r"^[0-9]{4}\z"), x.cast("int")).when(x == "20,20", F.lit(2020)),
    )
    return F.filter(years, lambda y: y.isNotNull())


def not_nan(c: str | Column) -> Column:
    """The value when it is not NaN, else NULL (for means that skip NaN)."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def text_length(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col_of(c))
