"""Quality rules for documents: repetition inside a text, and lines that a host repeats across documents.

Menus, notices and other boilerplate show up as the same line in many
documents of one host. Such lines are removed, and a document with little left
is rejected. Everything is Spark SQL, so texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.common import Stored

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
#: White space other than single spaces, which most texts have little of; without and with line ends.
ODD_SPACE, ODD_SPACE_OR_END = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


@dataclass(frozen=True)
class LineLimits:
    """A line is boilerplate in a host if it stands in at least ``min_documents`` of its documents and in more than ``max_share`` of them.

    A document is depleted if fewer than ``min_words`` words, or no more than
    ``min_left`` of all its words, are left without boilerplate.
    """

    min_documents: int = 20
    max_share: float = 0.05
    min_words: int = 20
    min_left: float = 0.2


def _let(value: str, name: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def repeated_window_words(words: str, size: int = 8) -> str:
    """SQL for the number of words that lie in a window of ``size`` words found at least twice in the array ``words``.

    Hashes of all windows are compared through their set first, as most texts
    repeat none. Only for the others are they sorted with their places, so that
    equal windows become neighbours; the places then give the words covered.
    """
    hashes = _let(
        f"transform({words}, w -> xxhash64(w))", "h", f"transform(sequence(1, size(h) - {size - 1}), i -> xxhash64(slice(h, i, {size})))"
    )
    pairs = "array_sort(transform(v, (x, i) -> struct(x as h, i as i)))"
    repeated = _let(
        pairs,
        "s",
        "array_sort(transform(filter(transform(s, (x, i) -> struct(x.i as i, "
        "(i > 0 and s[greatest(i - 1, 0)].h = x.h) or (i < size(s) - 1 and s[least(i + 1, size(s) - 1)].h = x.h) as twice)), "
        "x -> x.twice), x -> x.i))",
    )
    covered = (
        f"aggregate({repeated}, named_struct('n', 0L, 'upto', 0), (a, i) -> named_struct("
        f"'n', a.n + i + {size} - greatest(i, a.upto), 'upto', i + {size}), a -> a.n)"
    )
    return f"if(size({words}) < {size}, 0L, {_let(hashes, 'v', f'if(size(array_distinct(v)) = size(v), 0L, {covered})')})"


def text_measures(text: str = "text") -> dict[str, Column]:
    """Word and line measures of a text; null and empty texts have zero of everything.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters that prose seldom uses), ``n_dup_lines`` (lines with a word
    equal to an earlier line) and ``n_repeat_words`` (words in repeated
    eight-word windows).
    """
    t = f"coalesce(`{text}`, '')"
    words = F.filter(F.split(F.regexp_replace(F.expr(t), ODD_SPACE_OR_END, " "), " "), lambda word: word != "")
    return {
        "_words": words,
        "_lines": F.filter(F.split(F.expr(t), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""),
        "n_symbols": F.length(F.regexp_replace(F.expr(t), r"[^#*$%&|<>]+", "")).cast("long"),
    }


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``text_measures`` and ``base_failed``; columns of these names are replaced."""
    split = docs.withColumns(text_measures(text))
    return split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.expr(repeated_window_words("_words")),
        }
    ).drop("_words", "_lines").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and white space, as in ``document_lines``."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(SPACES)), SPACE, " ")))


def document_lines(docs: DataFrame, key: str, host: str, text: str) -> DataFrame:
    """One row per document and distinct line with a word: ``key``, ``host``, ``line`` (hash), ``words`` in all its copies, ``body``.

    ``body`` tells documents apart by content: it is a hash of all their
    distinct lines, so that only copies of a document share it.
    """
    plain = F.transform(F.split(F.regexp_replace(text, ODD_SPACE, " "), "\n"), lambda x: F.btrim(x))
    words = lambda x: F.octet_length(x) - F.octet_length(F.replace(x, F.lit(" "), F.lit(""))) + 1
    counted = F.transform(
        F.filter(plain, lambda x: x != ""), lambda x: F.struct(F.xxhash64(F.lower(x)).alias("line"), words(x).alias("words"))
    )
    per_doc = docs.select(F.col(key).alias("key"), F.coalesce(F.col(host), F.lit("")).alias("host"), counted.alias("lines"))
    # In a step of its own, so that it is computed once a document and not once a line.
    whole = per_doc.withColumn("body", F.expr("xxhash64(sort_array(array_distinct(lines.line)))"))
    return whole.select("key", "host", "body", F.explode("lines").alias("l")).select(
        "key", "host", "body", "l.line", "l.words"
    )


def boilerplate_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """``host`` and ``line`` of all lines above the limits.

    Copies of one document count once, so a document isn't taken for
    boilerplate because it was copied often.
    """
    bodies = lines.select("host", "line", "body").distinct()
    counts = bodies.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    hosts = lines.select("host", "body").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("all_documents"))
    return (
        counts.where(F.col("documents") >= limits.min_documents)
        .join(hosts, "host")
        .where(F.col("documents") > limits.max_share * F.col("all_documents"))
        .select("host", "line")
    )


def removed_lines(
    docs: DataFrame, limits: LineLimits = LineLimits(), key: str = "doc_id", host: str = "source", text: str = "text"
) -> DataFrame:
    """``key``, ``removed`` (hashes of the document's boilerplate lines) and ``removed_words``, for documents that have any."""
    lines = Stored(document_lines(docs, key, host, text), "lines")
    found = lines.df.join(boilerplate_lines(lines.df, limits), ["host", "line"])
    per_doc = found.groupBy(F.col("key").alias(key)).agg(F.collect_set("line").alias("removed"), F.sum("words").alias("removed_words"))
    removed = Stored(per_doc, "removed")
    lines.drop()
    return removed.df


def judge_documents(
    docs: DataFrame, limits: LineLimits = LineLimits(), key: str = "doc_id", host: str = "source", text: str = "text"
) -> DataFrame:
    """Measure every document and decide ``kept``; ``removed`` names its boilerplate lines (see ``without_lines``).

    Null and empty texts have zero of everything and fail. Keys must be
    unique. A null host is a host of its own. Added columns replace those of
    the same name.
    """
    found = removed_lines(docs, limits, key, host, text)
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    depleted = F.col("removed_words").isNotNull() & (
        (left < limits.min_words) | (left <= limits.min_left * F.col("n_words"))
    )
    return (
        measure(docs.drop("removed", "removed_words"), text)
        .join(found, key, "left")
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
    )


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose hash is in ``removed``; unchanged where that is null."""
    stays = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(removed, line_hash(x)))
    return F.when(removed.isNull(), text).otherwise(F.array_join(stays, "\n"))
