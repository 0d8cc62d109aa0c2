"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.sources.tables import delete_own_path, read_table, run_folder, write_table

#: For ``words``: letters A-Z in lower case, and a space for each ASCII byte that is neither letter nor digit.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters of a UTF-8 text, with only A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


#: Text is handled in slices of about this many bytes, so that the numeric arrays made for a slice stay small.
SLICE_BYTES = 2_000_000


class Stored:
    """A table written once to the shared checkpoint folder, to be read by several later steps.

    It survives lost executors and cuts the lineage. ``drop`` removes the files
    once nothing reads them any more. Spark keeps the shuffle files of finished
    jobs until the driver collects its garbage, so that is asked for here: else
    those of all steps would fill the executors' disks.
    """

    def __init__(self, df: DataFrame, label: str) -> None:
        self.spark = df.sparkSession
        self.path = run_folder(self.spark, label)
        write_table(df, self.path)
        self.df = read_table(self.spark, self.path, schema=df.schema)
        self.spark.sparkContext._jvm.System.gc()

    def drop(self) -> None:
        delete_own_path(self.spark, self.path)


#: Bits of the map in ``likely_in``, which so takes up to 8 MB whatever the number of keys.
MAP_BITS = 1 << 26


def _marked(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``df`` with ``_marked``: false only where ``key`` certainly isn't in the column of that name of ``wanted``."""
    place = F.pmod(F.xxhash64(key), F.lit(MAP_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = wanted.select(bucket.alias("_bucket"), bit.alias("_bit")).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring(F.col("_marks"), (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.withColumns({"_bucket": bucket, "_bit": bit}).join(F.broadcast(marks), "_bucket", "left")
    hit = byte.bitwiseAND(F.pow(F.lit(2), F.col("_bit") % 8).cast("int")) != 0
    return marked.select(*df.columns, F.coalesce(hit, F.lit(False)).alias("_marked"))


def likely_in(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in the column of that name of ``wanted``, and a few others, without a shuffle.

    For joins that follow: long rows without a partner needn't be dealt out.
    """
    return _marked(df, key, wanted).where("_marked").drop("_marked")


def surely_not_in(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows that ``likely_in`` leaves out."""
    return _marked(df, key, wanted).where("NOT _marked").drop("_marked")


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``size`` bytes each, a longer text being a run of its own.

    Yields first row, last row (exclusive), the UTF-8 bytes of these rows and
    each row's offsets into them. Null texts are empty.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last, whole[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """64-bit polynomial hashes of any spans of a byte array, from sums over its prefixes.

    Equal byte spans have equal hashes wherever they stand, in any array.
    """

    _tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> None:
        codes, self._inverse, powers = self._powers(base, len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[: len(data)], out=sums[1:])
        self._sums = sums

    @classmethod
    def _powers(cls, base: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the 256 byte values, and powers of the odd ``base`` and of its inverse, modulo 2**64."""
        known = cls._tables.get(base)
        if known is None or len(known[2]) < length + 1:
            size = max(length + 1, SLICE_BYTES)

            def powers(b: int) -> np.ndarray:
                steps = np.full(size, b, np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)

            codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
            known = (codes, powers(pow(base, -1, 1 << 64)), powers(base))
            if size <= 4 * SLICE_BYTES:
                cls._tables[base] = known
        return known

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))
