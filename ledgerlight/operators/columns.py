"""Row-wise operators: casts, normalising, filters, nested fields and packed lists.

All are lazy DataFrame -> DataFrame functions made of Spark built-ins; they
compose with ``df.transform`` and add no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions import (
    LIST_SEPARATOR,
    NOT_ALNUM,
    col_of,
    normalize_id,
    parse_flag,
    parse_utc_date,
    parse_utc_timestamp,
    split_list,
)

CAST_TARGETS = ("string", "int", "bigint", "double", "boolean", "date", "timestamp")


def cast_expr(c: str | Column, target: str, source_type: str = "string", strict: bool = False) -> Column:
    """Expression converting ``c`` to ``target``.

    Lenient (default): values that do not fit or do not parse become NULL, in
    and out of ANSI mode. Strict: a bad value raises. Text dates and times use
    the raw ``yyyy-MM-dd HH:mm:ss`` layout, read as UTC.
    """
    if target not in CAST_TARGETS:
        raise ValueError(f"type {target!r} not supported; choose from {list(CAST_TARGETS)}")
    x = col_of(c)
    parsers = {"timestamp": parse_utc_timestamp, "date": parse_utc_date, "boolean": parse_flag}
    if source_type == "string" and target in parsers:
        parsed = parsers[target](x)
        return parsed if not strict else F.when(x.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"not a {target}: "), x))
        )
    return x.cast(target) if strict else x.try_cast(target)


def cast_columns(df: DataFrame, targets: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Convert columns in place; an unknown type name raises ``ValueError``."""
    types = dict(df.dtypes)
    return df.withColumns({c: cast_expr(c, t, types[c], strict) for c, t in targets.items()})


def normalize_text(df: DataFrame, columns: Iterable[str], pattern: str = NOT_ALNUM) -> DataFrame:
    """Delete every character matching ``pattern`` in each column; NULL stays NULL."""
    return df.withColumns({c: normalize_id(c, pattern) for c in columns})


def non_negative(columns: Iterable[str], keep_null: bool = False) -> Column:
    terms = [(F.col(c) >= 0) | F.col(c).isNull() if keep_null else F.col(c) >= 0 for c in columns]
    return reduce(lambda a, b: a & b, terms)


def filter_non_negative(df: DataFrame, columns: Iterable[str], keep_null: bool = False) -> DataFrame:
    """Keep rows whose listed columns are all >= 0. NULL fails unless ``keep_null``; NaN passes."""
    return df.where(non_negative(columns, keep_null))


def extract_field(df: DataFrame, parent: str, field: str, name: str | None = None) -> DataFrame:
    """Lift one nested field to a top-level column; a NULL parent gives NULL."""
    return df.withColumn(name or field, F.col(parent).getField(field))


def flatten_struct(df: DataFrame, parent: str, fields: Iterable[str], suffix: str = "") -> DataFrame:
    """Replace a struct column by one column per listed field, named ``<field><suffix>``."""
    lifted = [F.col(parent).getField(f).alias(f"{f}{suffix}") for f in fields]
    keep = [F.col(c) for c in df.columns if c != parent]
    return df.select(*keep, *lifted)


def split_explode(
    df: DataFrame, column: str, sep: str = LIST_SEPARATOR, outer: bool = False, alias: str | None = None
) -> DataFrame:
    """One row per item of a packed list.

    A NULL list gives no row (a NULL item with ``outer``); ``''`` gives one
    empty item; only the exact separator splits.
    """
    gen = F.explode_outer if outer else F.explode
    target = alias or column
    out = df.withColumn(target, gen(split_list(column, sep)))
    if alias and alias != column:
        out = out.drop(column)
    return out


def cross_explode(df: DataFrame, columns: Iterable[str], sep: str = LIST_SEPARATOR) -> DataFrame:
    """Explode several packed lists in turn: one row per combination of their items."""
    for c in columns:
        df = split_explode(df, c, sep)
    return df


def conditional_update(df: DataFrame, predicate: Column, column: str, value) -> DataFrame:
    """Overwrite ``column`` with ``value`` where ``predicate`` is true; false or NULL keeps the row."""
    current = F.col(column)
    new = value if isinstance(value, Column) else F.lit(value)
    dtype = dict(df.dtypes)[column]
    return df.withColumn(column, F.when(predicate, new.cast(dtype)).otherwise(current))


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the given columns with the given values (types kept)."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()})


def bound_outliers(df: DataFrame, bounds: Mapping[str, tuple], action: str = "drop") -> DataFrame:
    """Handle values outside ``[lo, hi]``.

    ``drop`` keeps rows whose bounded columns all lie within bounds (NULL and
    NaN fail). ``clamp`` keeps every row, moving a value below or above its
    bounds to the nearest bound; NULL and NaN stay as they are.
    """
    if action == "drop":
        terms = [F.col(c).between(lo, hi) & ~F.isnan(F.col(c)) if dict(df.dtypes)[c] in ("double", "float")
                 else F.col(c).between(lo, hi) for c, (lo, hi) in bounds.items()]
        return df.where(reduce(lambda a, b: a & b, terms))
    if action == "clamp":
        types = dict(df.dtypes)

        def clamp(c: str, lo, hi) -> Column:
            x = F.col(c)
            return (
                F.when(x < lo, F.lit(lo).cast(types[c]))
                .when((x > hi) & ~F.isnan(x) if types[c] in ("double", "float") else x > hi, F.lit(hi).cast(types[c]))
                .otherwise(x)
            )

        return df.withColumns({c: clamp(c, lo, hi) for c, (lo, hi) in bounds.items()})
    raise ValueError(f"action {action!r} not supported; choose 'drop' or 'clamp'")


def order_by_key(df: DataFrame, key: str | list[str], tiebreak: Iterable[str] = ()) -> DataFrame:
    """Global ascending sort on ``key`` (NULLs first).

    Extra tie-break columns do not change the order by ``key`` but let the
    range partitioner split one very frequent key over several tasks instead of
    sending all of its rows to one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in [*keys, *tiebreak]])
