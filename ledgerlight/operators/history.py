"""Type-2 slowly changing dimension (SCD2) over plain DataFrames.

A history table is a data table plus ``start_date``, ``end_date`` and
``flag``. Each key has at most one open row (``flag`` true, ``end_date``
9999-12-31); intervals are half-open ``[start_date, end_date)``. Applying a
batch returns the complete new history as a DataFrame, to be written to a new
location: nothing is rewritten in place and nothing is ever deleted.

Change detection and merging take one shuffle: the batch rows and the open
history rows are unioned and partitioned by key (NULL equal to NULL), and a
window over each key decides, for every row, whether it is new, changed,
closed or set aside. Closed history rows never move through that shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions import FAR_FUTURE
from ledgerlight.sources.tables import reliable_copy

VALIDITY = ["start_date", "end_date", "flag"]
MODES = ("newer", "attributes")
FAR_DATE = dt.date.fromisoformat(FAR_FUTURE)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def scd2_init(df: DataFrame, as_of) -> DataFrame:
    """Open every row on ``as_of`` with an open-ended validity."""
    return df.withColumns(
        {"start_date": F.lit(_as_date(as_of)), "end_date": F.lit(FAR_DATE), "flag": F.lit(True)}
    )


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys (NULL equal to NULL) found on more than one row."""
    return df.groupBy(*key).count().where(F.col("count") > 1).select(*key)


def set_aside_keys(history: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Keys that a merge sets aside: those on several batch rows or on several open ones.

    They are few, so a short mark of each key is moved first, and then only the keys that share one.
    """
    rows = batch.select(*key, F.lit(True).alias("_new")).unionByName(history.where("flag").select(*key, F.lit(False).alias("_new")))
    mark = F.xxhash64("_new", *key)
    shared = reliable_copy(rows.groupBy(mark.alias("_mark")).count().where("count > 1").select("_mark"), "shared-marks")
    found = rows.join(shared, mark == F.col("_mark"), "left_semi")
    return found.groupBy("_new", *key).count().where("count > 1").select(*key).distinct()


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in VALIDITY]


def _differs(a: Column, b: Column, round_to: int | None = None) -> Column:
    if round_to is not None:
        a, b = F.round(a, round_to), F.round(b, round_to)
    return ~a.eqNullSafe(b)


def classify(
    history: DataFrame,
    batch: DataFrame,
    key: list[str],
    order_column: str = "latest_review_date",
    mode: str = "newer",
    tracked: list[str] | None = None,
    rounding: dict[str, int] | None = None,
    places: dict[str, Column] | None = None,
    ends_marked: bool = True,
) -> DataFrame:
    """Batch rows and open history rows, side by side per key, with their fate.

    Columns: the data columns, the validity columns (NULL on batch rows),
    ``_src`` ('b' batch, 'h' open history) and
    ``_set_aside`` (key repeated in the batch or among open rows),
    ``_had_open`` (key has exactly one open row),
    ``_change`` (batch row that is new or changed),
    ``_close`` (open row whose key has a changed batch row).

    ``places`` are columns made from the key, by which rows are dealt out
    instead, and which the result has too. Rows that lie together and have much
    in common then stay together, and take far less room as they move.
    Without ``ends_marked`` every history row is flagged, and only the latest of a key are open.
    """
    if mode not in MODES:
        raise ValueError(f"mode {mode!r} not supported; choose from {MODES}")
    cols, places = data_columns(history), places or {}
    compare = [order_column] if mode == "newer" else (tracked or [c for c in cols if c not in key])
    rounding = rounding or {}
    b = batch.select(*cols, *[F.lit(None).cast(t).alias(c) for c, t in history.select(*VALIDITY).dtypes],
                     F.lit("b").alias("_src"))
    h = history.where(F.col("flag")).select(*cols, *VALIDITY, F.lit("h").alias("_src"))
    w = Window.partitionBy(*places, *key)
    is_b, is_h = F.col("_src") == "b", F.col("_src") == "h"
    rows = b.unionByName(h)
    if places:
        rows = rows.withColumns(places).repartition(*places)
    if not ends_marked:
        rows = rows.withColumn("_latest", F.max("start_date").over(w)).where(is_b | (F.col("start_date") == F.col("_latest"))).drop("_latest")
    sided = rows.select(
        "*",
        F.count(F.when(is_b, 1)).over(w).alias("_n_b"),
        F.count(F.when(is_h, 1)).over(w).alias("_n_h"),
        F.max(F.when(is_h, F.struct(*[F.col(c).alias(c) for c in compare]))).over(w).alias("_stored"),
    )
    had_open = F.col("_n_h") == 1
    set_aside = (F.col("_n_b") > 1) | (F.col("_n_h") > 1)
    if mode == "newer":
        new_v, old_v = F.col(order_column), F.col("_stored").getField(order_column)
        changed = (new_v > old_v) | (old_v.isNull() & new_v.isNotNull())
    else:
        changed = reduce(
            lambda x, y: x | y,
            [_differs(F.col(c), F.col("_stored").getField(c), rounding.get(c)) for c in compare],
        )
    change = is_b & ~set_aside & (~had_open | F.coalesce(changed, F.lit(False)))
    flagged = sided.select(
        *cols, *places, *VALIDITY, "_src", set_aside.alias("_set_aside"), had_open.alias("_had_open"), change.alias("_change")
    )
    key_changed = F.max(F.when(F.col("_change") & F.col("_had_open"), 1)).over(w).isNotNull()
    return flagged.withColumn("_close", (F.col("_src") == "h") & ~F.col("_set_aside") & key_changed)


@dataclass
class Applied:
    """A new history, the keys set aside for repeating, and the batch rows applied."""

    history: DataFrame
    set_aside: DataFrame
    changes: DataFrame


def detect_changes(history: DataFrame, batch: DataFrame, key: list[str], **kwargs) -> tuple[DataFrame, DataFrame]:
    """Batch rows that are new or changed, and the keys set aside; data columns only."""
    c = classify(history, batch, key, **kwargs)
    cols = data_columns(history)
    changes = c.where(F.col("_change")).select(*cols)
    set_aside = c.where(F.col("_set_aside")).select(*key).distinct()
    return changes, set_aside


def check_as_of(history: DataFrame, as_of) -> None:
    """Reject an ``as_of`` earlier than the start of any open row (one small aggregate)."""
    latest = history.where(F.col("flag")).agg(F.max("start_date")).first()[0]
    if latest is not None and _as_date(as_of) < latest:
        raise ValueError(f"as_of {_as_date(as_of)} is earlier than an open row's start_date {latest}")


def _assemble(history: DataFrame, c: DataFrame, as_of, successors: bool) -> DataFrame:
    cols = data_columns(history)
    day = F.lit(_as_date(as_of))
    kept_closed = history.where(~F.col("flag")).select(*cols, *VALIDITY)
    is_h, close = F.col("_src") == "h", F.col("_close")
    opening = F.col("_change") if successors else F.col("_change") & ~F.col("_had_open")
    current = c.where(is_h | opening).select(
        *cols,
        F.when(is_h, F.col("start_date")).otherwise(day).alias("start_date"),
        F.when(close, day).when(is_h, F.col("end_date")).otherwise(F.lit(FAR_DATE)).alias("end_date"),
        (~close).alias("flag"),
    )
    return kept_closed.unionByName(current)


def merge_expire_insert(history: DataFrame, batch: DataFrame, key: list[str], as_of, **kwargs) -> Applied:
    """Close the open rows of changed keys and insert rows for new keys only (no successors)."""
    c = classify(history, batch, key, **kwargs)
    cols = data_columns(history)
    return Applied(
        _assemble(history, c, as_of, successors=False),
        c.where(F.col("_set_aside")).select(*key).distinct(),
        c.where(F.col("_change")).select(*cols),
    )


def scd2_apply(history: DataFrame, batch: DataFrame, key: list[str], as_of, validate_as_of: bool = True,
               **kwargs) -> Applied:
    """Close each changed key's open row and open its replacement; insert new keys.

    Keys absent from the batch stay open; set-aside keys are untouched.
    Applying the same batch again changes nothing.
    """
    if validate_as_of:
        check_as_of(history, as_of)
    c = classify(history, batch, key, **kwargs)
    cols = data_columns(history)
    return Applied(
        _assemble(history, c, as_of, successors=True),
        c.where(F.col("_set_aside")).select(*key).distinct(),
        c.where(F.col("_change")).select(*cols),
    )


def history_as_of(history: DataFrame, day) -> DataFrame:
    """Data columns of the rows valid on ``day`` (``start_date <= day < end_date``), whatever the flag."""
    d = F.lit(_as_date(day))
    return history.where((F.col("start_date") <= d) & (d < F.col("end_date"))).select(*data_columns(history))


def changes_between(history: DataFrame, key: list[str], start, end, order_column: str = "latest_review_date"):
    """Versions that began in ``(start, end]``: a new key (``inserted``) or a replacement (``updated``).

    A version replaces the row of the same key that ends on its start date;
    both are found in one window per key ordered by date, without a self-join.
    The history is gone through once, and only rows that start or end in that time move on.
    """
    lo, hi = F.lit(_as_date(start)), F.lit(_as_date(end))
    within = lambda c: (F.col(c) > lo) & (F.col(c) <= hi)
    event = lambda day, is_start: F.struct(F.col(day).alias("day"), F.lit(is_start).alias("_is_start"))
    rows = history.select(*key, "start_date", "end_date", order_column).where(within("start_date") | within("end_date"))
    events = rows.select(*key, order_column, F.inline(F.array(event("start_date", 1), event("end_date", 0))))
    w = Window.partitionBy(*key, "day")
    both = events.select(
        "*",
        F.count(F.when(F.col("_is_start") == 0, 1)).over(w).alias("_n_ended"),
        F.max(F.when(F.col("_is_start") == 0, F.struct(F.col(order_column).alias("v")))).over(w).alias("_prev"),
    )
    return both.where((F.col("_is_start") == 1) & within("day")).select(
        *key,
        F.col("day").alias("changed_on"),
        F.when(F.col("_n_ended") > 0, F.lit("updated")).otherwise(F.lit("inserted")).alias("change"),
        F.col(order_column),
        F.col("_prev").getField("v").alias(f"previous_{order_column}"),
    )


CHECKS = ["multiple_open", "overlap", "inverted", "open_not_far", "closed_far"]


def history_check(history: DataFrame, key: list[str]) -> DataFrame:
    """Five rows of violation counts: multiple_open, overlap, inverted, open_not_far, closed_far.

    ``overlap`` counts pairs of rows of one key whose non-empty half-open
    intervals intersect. Ordering a key's rows by start date, a row intersects
    every earlier row except those that ended on or before its start; the
    count of such ended rows comes from a running sum over a sweep of start
    and end events, so no pairs are ever materialised.
    """
    far = F.lit(FAR_DATE)
    simple = history.agg(
        F.count_if(F.col("end_date") < F.col("start_date")).alias("inverted"),
        F.count_if(F.col("flag") & (F.col("end_date") != far)).alias("open_not_far"),
        F.count_if(~F.col("flag") & (F.col("end_date") == far)).alias("closed_far"),
    )
    multiple = history.where(F.col("flag")).groupBy(*key).count().agg(
        F.count_if(F.col("count") > 1).alias("multiple_open")
    )
    spans = history.where(F.col("start_date") < F.col("end_date")).select(*key, "start_date", "end_date")
    by_start = Window.partitionBy(*key).orderBy("start_date", "end_date")
    ranked = spans.select(*key, F.col("start_date").alias("day"), (F.row_number().over(by_start) - 1).alias("_earlier"),
                          F.lit(1).alias("_kind"))
    ended = spans.select(*key, F.col("end_date").alias("day"), F.lit(None).cast("int").alias("_earlier"),
                         F.lit(0).alias("_kind"))
    sweep = Window.partitionBy(*key).orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = ranked.unionByName(ended).select(
        "_earlier", "_kind", F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(sweep).alias("_ended")
    )
    overlap = events.where(F.col("_kind") == 1).agg(
        F.coalesce(F.sum(F.col("_earlier") - F.col("_ended")), F.lit(0)).alias("overlap")
    )

    def rows_of(df: DataFrame, names: Iterable[str]) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations"))
                                for n in names])).alias("c")
        ).select("c.*")

    return rows_of(multiple, ["multiple_open"]).unionByName(rows_of(overlap, ["overlap"])).unionByName(
        rows_of(simple, ["inverted", "open_not_far", "closed_far"])
    )
