"""Tell the language of texts with a small convolutional network over their bytes.

Filters of several widths slide over a window of bytes; each filter's highest
response goes into a softmax over the languages. The network is trained in
numpy on a bounded sample of labelled texts; prediction covers every window of
every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.common import text_slices

#: Bytes in a window, widths of the filters and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Labelled texts that the network is fitted on at most, and windows taken from each.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 3000, 3


@dataclass
class ByteNetwork:
    """``taps[width][place]`` has each byte's part in the filters' responses, ``dense`` and ``bias`` the output layer."""

    languages: list[str]
    taps: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def windows(self, data: np.ndarray) -> np.ndarray:
        """Log probabilities of each row of bytes (padded with zeros at its end)."""
        n, size = data.shape
        pairs = data[:, :-1].astype(np.uint16) << 8 | data[:, 1:]
        pooled = []
        for width in WIDTHS:
            tables = self._tables()[width]
            places = size - width + 1
            response = tables[0].take(pairs[:, :places].ravel(), axis=0)
            if width == 3:
                response += tables[1].take(data[:, 2 : 2 + places].ravel(), axis=0)
            elif width == 4:
                response += tables[1].take(pairs[:, 2 : 2 + places].ravel(), axis=0)
            pooled.append(response.reshape(n, places, FILTERS).max(axis=1))
        return log_softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.dense + self.bias)

    def _tables(self) -> dict[int, tuple[np.ndarray, ...]]:
        """The taps added up for every pair of bytes, so that a response takes one or two lookups."""
        if not hasattr(self, "_pairs"):
            add = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(-1, FILTERS)
            t = self.taps
            self._pairs = {2: (add(*t[2]),), 3: (add(*t[3][:2]), t[3][2]), 4: (add(*t[4][:2]), add(*t[4][2:]))}
        return self._pairs


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def to_windows(data: bytes) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``, the last padded with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def train_network(texts: list[str], labels: list[str], epochs: int = 8, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
    """Fit a network to labelled windows with Adam; the same input gives the same network."""
    random = np.random.default_rng(7)
    languages = sorted(set(labels)) or ["und"]
    x = np.concatenate([np.zeros((0, WINDOW), np.uint8), *[to_windows(t.encode())[:1] for t in texts]])
    y = np.array([languages.index(label) for label in labels], np.int64)
    params = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at : at + batch]
            data, n = x[rows], len(rows)
            pooled, best = [], []
            for taps, width in zip(params, WIDTHS, strict=False):
                places = WINDOW - width + 1
                response = sum(taps[k][data[:, k : k + places]] for k in range(width))
                best.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, best[-1][:, None, :], axis=1)[:, 0])
            hidden = np.concatenate(pooled, axis=1)
            active = np.maximum(hidden, 0)
            error = np.exp(log_softmax(active @ params[-2] + params[-1]))
            error[np.arange(n), y[rows]] -= 1
            error /= n
            back = (error @ params[-2].T) * (hidden > 0)
            gradients = []
            for i, (taps, width) in enumerate(zip(params, WIDTHS, strict=False)):
                gradient = np.zeros_like(taps)
                for k in range(width):
                    byte = np.take_along_axis(data, best[i] + k, axis=1)
                    np.add.at(gradient[k], (byte, np.arange(FILTERS)[None, :]), back[:, i * FILTERS : (i + 1) * FILTERS])
                gradients.append(gradient)
            gradients += [active.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, dict(zip(WIDTHS, params, strict=False)), params[-2], params[-1])


def labelled_windows(docs: DataFrame, usable: Column, key: str, text: str, label: str, sample_texts: int) -> list[tuple[str, str]]:
    """Up to ``SAMPLE_WINDOWS`` pieces of up to ``sample_texts`` labelled texts with a letter, picked by hash of the key."""
    has_text = usable & F.col(label).isNotNull() & F.col(text).isNotNull()
    docs = docs.where(has_text).select(key, text, label)
    picked = docs.select(F.col(key).alias("key")).orderBy(F.xxhash64("key"), "key").limit(sample_texts)
    place = lambda i: F.floor((F.length(text) - 1) * i / SAMPLE_WINDOWS).cast("int") + 1
    pieces = F.array_distinct(F.array(*[F.substring(F.col(text), place(i), F.lit(WINDOW)) for i in range(SAMPLE_WINDOWS)]))
    rows = docs.join(F.broadcast(picked), F.col(key) == F.col("key")).select(F.explode(pieces).alias("piece"), F.col(label).alias("label"))
    return sorted((r.piece, r.label) for r in rows.where(F.col("piece").rlike(r"\p{L}")).collect())


def fit_language_model(
    docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", label: str = "lang", sample_texts: int = SAMPLE_TEXTS,
    required: bool = True,
) -> ByteNetwork:
    """Train on the labelled documents where ``usable`` is true.

    Without any there is nothing to learn: ``ValueError``, or, where labels
    aren't ``required``, a network that calls every text ``und``.
    """
    sample = labelled_windows(docs, usable, key, text, label, sample_texts)
    if required and not sample:
        raise ValueError("no labelled text to learn languages from")
    return train_network([t for t, _ in sample], [label for _, label in sample])


def predict_language(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Every row's other columns with ``lang_pred`` and ``score``, which replace columns of these names.

    The score is the predicted language's share when the log probabilities of
    all windows of the text are averaged. The text itself isn't sent back. Null texts and texts without a letter are ``und`` with score 0.
    An empty table gives no rows.
    """
    rest = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    shape = docs.select(*rest, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    model = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = model.value
        for batch in batches:
            names, scores = [], []
            for first, last, data, offsets in text_slices(batch, "_letters"):
                sizes = np.maximum(1, -(-np.diff(offsets) // WINDOW))
                starts = np.concatenate([[0], np.cumsum(sizes)])
                padded = np.zeros(int(starts[-1]) * WINDOW, np.uint8)
                for i in range(last - first):
                    padded[starts[i] * WINDOW : starts[i] * WINDOW + offsets[i + 1] - offsets[i]] = data[offsets[i] : offsets[i + 1]]
                windows = padded.reshape(-1, WINDOW)
                parts = [net.windows(windows[i : i + 128]) for i in range(0, len(windows), 128)]
                total = np.add.reduceat(np.concatenate(parts), starts[:-1], axis=0) / sizes[:, None]
                share = np.exp(log_softmax(total))
                empty = np.diff(offsets) == 0
                names += ["und" if e else net.languages[i] for e, i in zip(empty, share.argmax(axis=1), strict=True)]
                scores.append(np.where(empty, 0.0, share.max(axis=1)))
            kept = [batch.column(c) for c in rest]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], [*rest, "lang_pred", "score"]
            )

    letters = F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).otherwise("")
    return docs.select(*rest, letters.alias("_letters")).mapInArrow(predict, shape)
