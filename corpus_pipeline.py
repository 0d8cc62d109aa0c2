"""Turn a table of documents into packed training sequences.

Documents that fail the quality rules go, with the boilerplate lines of the
others; of near-duplicate documents one stays; passages that stand in several
documents are cut out; secrets are redacted; what is left is packed. Each stage
is written as Parquet and read again by the next, so a run can be inspected and
no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import line_quality, packing, repeated_spans, secret_scan, shingle_join
from ledgerlight.llm.common import Stored, likely_in, surely_not_in


#: Bytes of a passage that may not stand anywhere else: about 35 words.
PASSAGE = 200


def _apart(docs: DataFrame) -> DataFrame:
    """What the stages read, with the rest of each row in one column, so that no other column can clash with theirs."""
    return docs.select("doc_id", "text", "source", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def _with_text(found: DataFrame, text, columns: list[str]) -> DataFrame:
    """The rows of ``_apart`` again, with a new text and its length."""
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return found.withColumn("_text", text).select(*[(new[c] if c in new else F.col("_row").getField(c)).alias(c) for c in columns])


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that their source repeats everywhere.

    Null and empty texts fail. Rows that share a doc_id are judged by the
    boilerplate of all of them.
    """
    kept = line_quality.judge_documents(_apart(docs)).where("kept")
    return _with_text(kept, line_quality.without_lines(F.col("text"), F.col("removed")), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id.

    Texts without words are alike to none and stay, as do rows without a doc_id.
    """
    others = shingle_join.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    # Most documents are certainly not among the others, and stay without being dealt out.
    checked = likely_in(docs, "doc_id", others).join(others, "doc_id", "left_anti").select(*docs.columns)
    return surely_not_in(docs, "doc_id", others).unionByName(checked)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that stand elsewhere too; those with nothing else go.

    Null and empty texts stay as they are.
    """
    spans = repeated_spans.repeated_spans(docs, span=PASSAGE).withColumnRenamed("spans", "_spans")
    found = _apart(likely_in(docs, "doc_id", spans)).join(spans, "doc_id", "left")
    rest = repeated_spans.without_spans(F.col("text"), repeated_spans.on_characters(F.col("text"), F.col("_spans"))).cast("string")
    left = found.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rest))
    cut = _with_text(left.where(F.col("_spans").isNull() | F.col("text").rlike(r"\S")), F.col("text"), docs.columns)
    return surely_not_in(docs, "doc_id", spans).unionByName(cut)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their secrets redacted; null and empty texts stay as they are."""
    return _with_text(secret_scan.redact(_apart(docs)), F.col("text"), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in as few training sequences as possible; null texts count as empty."""
    return packing.pack_documents(docs.select("doc_id", "text"), with_ids=False)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secrets", secrets),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the last stage's table as read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = None
    for name, stage in STAGES:
        table = Stored(stage(spark, docs, sf_dir), name)
        if before is not None:
            before.drop()
        before, docs = table, table.df
    return docs
