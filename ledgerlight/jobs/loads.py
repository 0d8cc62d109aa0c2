"""Jobs that leave tables behind: cleaned entities with their audits and counts, wide tables and histories.

Each job writes its tables to a new folder, in steps that count only once they
are complete, and returns the main one as read back. The functions of
:mod:`ledgerlight.jobs.cleaning` and :mod:`ledgerlight.jobs.history` give the same
rows without writing anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.jobs import cleaning, history
from ledgerlight.jobs.common import CATCH_UP_DAY, HISTORY_START, load_raw, read, with_deliveries
from ledgerlight.operators import history as H
from ledgerlight.operators.audit import quality_audit
from ledgerlight.operators.columns import filter_non_negative, order_by_key
from ledgerlight.operators.joins import distinct_by_few
from ledgerlight.plans import entities as E
from ledgerlight.plans.wide import WIDE_KEY, RawEntities, WideParts, join_wide
from ledgerlight.sources.commits import StepLog
from ledgerlight.sources.landing import FILE_SCHEMAS, classify_lines, quarantine, typed_records
from ledgerlight.sources.shards import check_shards, read_manifest, read_shards, write_shards
from ledgerlight.sources.tables import export_snapshot, path_exists, run_folder


def _write(spark: SparkSession, job: str, tables: dict[str, DataFrame], root: str | None = None) -> StepLog:
    log = StepLog(spark, root or run_folder(spark, job))
    log.write(0, tables)
    return log


def clean_business(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write cleaned businesses (``business``) and their ``audit``."""
    tables = {"business": cleaning.clean_business(spark, raw_dir), "audit": cleaning.business_audit(spark, raw_dir)}
    return _write(spark, "clean_business", tables, root).read("business", 0)


def clean_review(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write cleaned reviews (``review``), their ``audit``, and the ``reviewer_counts`` of the cleaned ones."""
    tables = {"review": cleaning.clean_review(spark, raw_dir), "audit": cleaning.review_audit(spark, raw_dir)}
    log = _write(spark, "clean_review", tables, root)
    log.write(1, {"reviewer_counts": order_by_key(E.reviewer_counts(log.read("review", 0)), "business_id")})
    return log.read("review", 0)


def clean_tip(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write cleaned tips (``tip``), their ``audit``, and the ``tip_counts`` of the cleaned ones."""
    log = _write(spark, "clean_tip", {"tip": cleaning.clean_tip(spark, raw_dir), "audit": cleaning.tip_audit(spark, raw_dir)}, root)
    log.write(1, {"tip_counts": order_by_key(E.tip_counts(log.read("tip", 0)), "business_id")})
    return log.read("tip", 0)


def clean_user(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write cleaned users (``user``) and their ``audit``."""
    return _write(spark, "clean_user", {"user": cleaning.clean_user(spark, raw_dir), "audit": cleaning.user_audit(spark, raw_dir)}, root).read("user", 0)


def checkin_counts(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write the check-in counts."""
    return _write(spark, "checkin_counts", {"checkin_counts": cleaning.checkin_counts(spark, raw_dir)}, root).read("checkin_counts", 0)


def review_quarantine(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write the reviews that cleaning rejects, with all their columns and the reason."""
    rejected = {"quarantine": cleaning.review_quarantine_rows(read(spark, raw_dir, "review"))}
    return _write(spark, "review_quarantine", rejected, root).read("quarantine", 0).select("review_id", "src_file", "reason")


def landing_parse(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write the ``status`` of every line of a raw file drop, the lines set aside (``quarantine``) and the records of the others.

    Records lie in tables named like their files: ``business``, ``checkin`` and ``tip``.
    """
    log = _write(spark, "landing_parse", {"lines": classify_lines(read(spark, raw_dir, "landing_lines"))}, root)
    lines = log.read("lines", 0)
    good = lines.where("status = 'ok'")
    log.write(1, {name.removesuffix(".json"): typed_records(good, name) for name in FILE_SCHEMAS} | {"quarantine": quarantine(lines)})
    return lines.select("line_id", "file_name", "line_no", "status")


def load_wide_table(spark: SparkSession, raw: RawEntities, root: str) -> DataFrame:
    """Write every cleaned entity with its audit, then the counts made from them, then the ``wide`` table.

    Each raw table is cleaned once: counts and wide table read what was written.
    """
    before = {
        "business": (E.business_rows(raw.business), E.BUSINESS_AUDITED, True),
        "review": (E.review_rows(raw.review), E.REVIEW_AUDITED, True),
        "tip": (E.tip_rows(raw.tip), E.TIP_AUDITED, False),
        "user": (E.user_rows(raw.reviewer), E.USER_AUDITED, False),
    }
    tables = {"checkin_counts": E.checkin_counts(raw.checkin)}
    for name, (rows, audited, distinct) in before.items():
        kept = filter_non_negative(rows, audited)
        if name == "review":
            kept = distinct_by_few(kept, ["review_id", "text"])
        elif distinct:
            kept = kept.distinct()
        tables |= {name: kept, f"{name}_audit": quality_audit(rows, audited)}
    log = StepLog(spark, root)
    if 0 not in log.committed():
        log.write(0, tables)
    if 1 not in log.committed():
        log.write(1, {"reviewer_counts": E.reviewer_counts(log.read("review", 0)), "tip_counts": E.tip_counts(log.read("tip", 0))})
    if 2 not in log.committed():
        log.write(2, {"wide": join_wide(WideParts(
            tip_counts=log.read("tip_counts", 1),
            checkin_counts=log.read("checkin_counts", 0),
            reviewer_counts=log.read("reviewer_counts", 1),
            business_dimension=E.business_dimension(log.read("business", 0)),
            pair_summary=E.pair_summary(log.read("review", 0)),
            user_dimension=E.user_dimension(raw.reviewer),
        )).sortWithinPartitions("business_id", "user_id")})
    return log.read("wide", 2)


def wide_table(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """The wide table of the raw tables in ``raw_dir``, with everything that it is made from written too."""
    return load_wide_table(spark, load_raw(spark, raw_dir), root or run_folder(spark, "wide_table"))


def wide_table_from_shards(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The wide table of raw JSON files; shards that are missing or incomplete fail it before anything is cleaned."""
    shards = read_manifest(spark, folder)
    check_shards(spark, folder, shards)
    raw = RawEntities(*[read_shards(spark, folder, e, shards) for e in ("business", "checkin", "review", "tip", "reviewer")])
    return load_wide_table(spark, raw, root or run_folder(spark, "wide_table_from_shards"))


def wide_table_from_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the raw tables as JSON lines, one shard per ``src_file``, and build the wide table from the files alone."""
    folder = run_folder(spark, "json-files")
    write_shards({name: read(spark, raw_dir, name) for name in ("business", "checkin", "review", "tip", "reviewer")}, folder)
    return wide_table_from_shards(spark, folder)


# --- histories ----------------------------------------------------------------------------------


def scd2_init(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write the first history of the wide table."""
    return _write(spark, "scd2_init", {"history": history.base_history(spark, raw_dir)}, root).read("history", 0)


def _merged(spark: SparkSession, raw_dir: str, job: str, root: str | None, merge) -> StepLog:
    """Write the first history and the caught-up wide table (step 0), then what ``merge`` makes of them (step 1)."""
    log = _write(spark, job, {
        "first": history.base_history(spark, raw_dir).sortWithinPartitions("business_id", "user_id"),
        "batch": history.snapshot_with_all_deliveries(spark, raw_dir).sortWithinPartitions("business_id", "user_id"),
    }, root)
    log.write(1, merge(log.read("first", 0), log.read("batch", 0)))
    return log


def detect_changes(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write the new and changed rows (``changes``) and the keys that repeat (``set_aside``)."""
    merge = lambda first, batch: dict(zip(("changes", "set_aside"), H.detect_changes(first, batch, WIDE_KEY), strict=True))
    return _merged(spark, raw_dir, "detect_changes", root, merge).read("changes", 1)


def _applied(apply, as_of=CATCH_UP_DAY, **options):
    def merge(first: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
        # A business's rows share most columns, so they move together, in several parts if they are many.
        part = F.pmod(F.xxhash64("user_id"), F.lit(8))
        found = apply(first, batch, WIDE_KEY, as_of, places={"place": F.xxhash64("business_id", part)}, **options)
        return {"history": found.history, "set_aside": H.set_aside_keys(first, batch, WIDE_KEY)}

    return merge


def merge_expire_insert(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write the history with changed keys closed and new ones opened, and the keys that repeat."""
    return _merged(spark, raw_dir, "merge_expire_insert", root, _applied(H.merge_expire_insert)).read("history", 1)


def scd2_apply(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Write the history after the merge of all deliveries (``history``) and the keys that repeat (``set_aside``)."""
    return _merged(spark, raw_dir, "scd2_apply", root, _applied(H.scd2_apply)).read("history", 1)


def scd2_apply_attributes(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """As :func:`scd2_apply`, with any difference in a non-key column as a change."""
    options = {"mode": "attributes", "rounding": {"avg_stars_single_user": 6}}
    return _merged(spark, raw_dir, "scd2_apply_attributes", root, _applied(H.scd2_apply, **options)).read("history", 1)


# --- the whole job ------------------------------------------------------------------------------


def run(spark: SparkSession, raw: RawEntities, out_dir: str, as_of) -> DataFrame:
    """One run of the whole job: clean, build the wide table, then start the history or merge into it.

    Writes under ``out_dir``: cleaned entities, audits, counts and the wide table
    (``tables/``, see :func:`load_wide_table`), a new version of the ``history``
    with the keys ``set_aside``, and a copy of it in ``snapshot/v<N>``. A run that was
    stopped can be repeated: what it left behind does not count.
    """
    log = StepLog(spark, f"{out_dir}/versions")
    done = log.committed()
    if done:
        _copy_version(log, max(done), out_dir)
    n = max(done) + 1 if done else 0
    wide = load_wide_table(spark, raw, f"{out_dir}/tables/v{n}-{uuid.uuid4().hex[:12]}")
    if done:
        tables = _applied(H.scd2_apply, as_of=as_of)(log.read("history", max(done)), wide)
    else:
        tables = {"history": H.scd2_init(wide, as_of), "set_aside": wide.select(*WIDE_KEY).limit(0)}
    log.write(n, tables)
    _copy_version(log, n, out_dir)
    return log.read("history", n)


def _copy_version(log: StepLog, n: int, out_dir: str) -> None:
    """Copy a version of the history, unless its copy exists."""
    if not path_exists(log.spark, f"{out_dir}/snapshot/v{n}"):
        export_snapshot(log.read("history", n), f"{out_dir}/snapshot/v{n}")


def end_to_end_run(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Run 1 starts the history from the raw tables; run 2 has all delivered reviews among them and merges."""
    folder, raw = root or run_folder(spark, "end_to_end_run"), load_raw(spark, raw_dir)
    run(spark, raw, folder, HISTORY_START)
    return run(spark, with_deliveries(raw, read(spark, raw_dir, "review_batch")), folder, CATCH_UP_DAY)
