"""Each corpus operator applied to its whole table, with digests of what it returns.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import (
    language_id,
    license_scan,
    line_quality,
    neighbour_graph,
    packing,
    piece_codec,
    ranked_search,
    repeated_spans,
    secret_scan,
    shingle_join,
    token_alignment,
    url_rules,
    warc,
)
from ledgerlight.llm.common import Stored, likely_in
from ledgerlight.sources.tables import run_folder

URL_RULES = [
    url_rules.UrlRule("allow", "org", "/"),
    url_rules.UrlRule("block", "example.org", "/es/"),
    url_rules.UrlRule("block", "example.org", "/en/1"),
    url_rules.UrlRule("allow", "com", "/fr/"),
    url_rules.UrlRule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every tokenized document in sequences of 4096 tokens, as few as possible."""
    return packing.pack_documents(_table(spark, folder, "documents"), with_ids=False)


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-copies each embedding has, and the group that they form."""
    return neighbour_graph.near_copies(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line measures of every document, and whether it passes the quality rules."""
    return line_quality.judge_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce("removed_words", F.lit(0)).cast("long").alias("n_boilerplate_words"),
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Number of SentencePiece ids of every document, with digests of the ids and of the text that they decode to."""
    encoded = piece_codec.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), with_decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k.name) for k in secret_scan.KINDS],
        F.sha2(secret_scan.spans_text("base_spans").cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text("base_spans", "entropy_spans").alias("spans"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    spans = repeated_spans.repeated_spans(docs)
    # Only texts with spans are dealt out to meet them; the others need no more than a digest.
    whole = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.sha2(_bytes(), 256).alias("digest"))
    rest = likely_in(docs, "doc_id", spans).join(spans, "doc_id").withColumn("rest", repeated_spans.without_spans(F.col("text"), F.col("spans")))
    cut = rest.select("doc_id", F.octet_length("rest").alias("left"), F.size("spans").alias("n"), F.sha2("rest", 256).alias("cut_digest"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.coalesce("left", "n_bytes")).alias("n_removed"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("cut_digest", "digest").alias("kept_sha256"),
    )


def _bytes():
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and say what each capture holds.

    Size and digest of a response are those of the payload as read; a revisit
    states those of the payload that it stands for.
    """
    path = run_folder(spark, "archives")
    warc.write_captures(_table(spark, folder, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    read = F.col("response.record_type") == "response"
    return captures.select(
        warc.record_key(F.col("capture_id")).cast("long").alias("page_id"),
        F.when(read, F.col("response.payload_bytes")).otherwise(warc.metadata_field("payload-length").cast("long")).alias("payload_bytes"),
        F.when(read, F.col("response.payload_digest")).otherwise(F.substring_index("response.declared_digest", ":", -1)).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.expr("try_cast(nullif(regexp_extract(response.refers_to, '^urn:capture:(.*):response$', 1), '') as bigint)").alias("refers_to"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    network = language_id.fit_language_model(docs, ~held_out, required=False)
    found = language_id.predict_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    index = Stored(ranked_search.build_index(_table(spark, folder, "documents")), "index").df
    return ranked_search.search(index, _table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document fit together, with a digest of the groups."""
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    stored = Stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256")), "aligned")
    return token_alignment.link_strength(stored.df)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names; the score is the strength of the surest mention, from 0 to 1."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in columns]))), ",")
    surest = F.greatest(F.coalesce(F.array_max("licenses.strength"), F.lit(0)), F.when(F.size("phrases") > 0, 5).otherwise(0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "licenses").alias("labels"),
        (surest / 9).alias("score"),
    )
