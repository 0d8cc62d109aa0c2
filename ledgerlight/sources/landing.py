"""Raw JSON file drops: classify every line and read typed records with declared schemas.

Lines are parsed once into Spark's VARIANT type with the strict JSON parser
(``try_parse_json``: no trailing commas, no cut-off text, no single quotes).
The JSON type of each declared field is then read with ``schema_of_variant``,
so a field of the wrong JSON type (a string where a number is declared, a
fraction where an integer is declared, an object where text is declared) is
told apart from a line that is not JSON at all. Names match case-sensitively
and undeclared fields are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from ledgerlight import schemas

# Which declared schema applies to each file of a drop.
FILE_SCHEMAS = {"business.json": schemas.BUSINESS, "checkin.json": schemas.CHECKIN, "tip.json": schemas.TIP}

STATUSES = ("ok", "mismatch", "corrupt", "empty")


def _json_type(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` (NULL when absent, ``VOID`` for JSON null)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _type_ok(t: Column, dtype) -> Column:
    """Whether a JSON value of type ``t`` may fill a field of Spark type ``dtype`` (absent and null always may)."""
    missing = t.isNull() | (t == "VOID")
    if isinstance(dtype, StringType):
        fits = t == "STRING"
    elif isinstance(dtype, LongType):
        fits = t == "BIGINT"
    elif isinstance(dtype, DoubleType):
        fits = (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")
    elif isinstance(dtype, StructType):
        fits = t.startswith("OBJECT")
    else:
        raise TypeError(f"no JSON rule for {dtype}")
    return missing | fits


def _field_checks(v: Column, schema: StructType, prefix: str = "$") -> list[Column]:
    checks = []
    for f in schema.fields:
        path = f"{prefix}.{f.name}"
        t = _json_type(v, path)
        checks.append(_type_ok(t, f.dataType))
        if isinstance(f.dataType, StructType):
            checks.extend(_field_checks(v, f.dataType, path))
    return checks


def with_parsed(line: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to the parsed line.

    As the variable of a lambda, the parsed value can't be replaced by its
    definition when the plan is optimised, so a line isn't parsed anew for
    every field that is looked at.
    """
    return F.transform(F.array(F.try_parse_json(line)), use)[0]


def line_status(file_name: Column, line: Column) -> Column:
    """``empty``, ``corrupt``, ``mismatch`` or ``ok`` for one line of a drop."""
    return with_parsed(line, lambda v: _status(file_name, line, v))


def _status(file_name: Column, line: Column, v: Column) -> Column:
    # The parser stops after the first value. Inside an array or object, anything that follows it is an error.
    alone = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), line, F.lit("}"))
    ).isNotNull()
    one_object = F.schema_of_variant(v).startswith("OBJECT") & line.rlike(r"(?s)^\s*\{.*\}\s*$") & alone
    mismatch = F.lit(False)
    for name, schema in FILE_SCHEMAS.items():
        all_ok = reduce(lambda a, b: a & b, _field_checks(v, schema))
        mismatch = F.when(file_name == name, ~all_ok).otherwise(mismatch)
    return (
        F.when(line.rlike(r"^\s*$"), F.lit("empty"))
        .when(v.isNull() | ~F.coalesce(one_object, F.lit(False)), F.lit("corrupt"))
        .when(mismatch, F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line of a drop with its status; repeated lines are classified separately."""
    return lines.withColumn("status", line_status(F.col("file_name"), F.col("line")))


def _typed_value(v: Column, path: str, dtype) -> Column:
    t = _json_type(v, path)
    ok = _type_ok(t, dtype) & t.isNotNull() & (t != "VOID")
    if isinstance(dtype, StructType):
        sub = [_typed_value(v, f"{path}.{f.name}", f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(ok, F.struct(*sub))
    return F.when(ok, F.try_variant_get(v, path, dtype.simpleString()))


def typed_records(classified: DataFrame, file_name: str) -> DataFrame:
    """Declared fields of the ``ok`` and ``mismatch`` lines of one file; wrong-typed fields are NULL."""
    schema = FILE_SCHEMAS[file_name]
    rows = classified.where((F.col("file_name") == file_name) & F.col("status").isin("ok", "mismatch"))
    fields = lambda v: F.struct(*[_typed_value(v, f"$.{f.name}", f.dataType).alias(f.name) for f in schema.fields])
    return rows.select("line_id", with_parsed(F.col("line"), fields).alias("record")).select("line_id", "record.*")


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that are not clean records, with file name, line number, status and raw text."""
    return classified.where(F.col("status") != "ok").select("line_id", "file_name", "line_no", "status", "line")
