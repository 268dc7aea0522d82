"""Text quality by compression: good and bad text each train a Zstandard
dictionary, and a text is scored by which of the two compresses it better.

Every text is cut into chunks that are compressed one by one, so that a long
text is measured against the dictionaries and not against itself.  The
normalised size difference, together with how far the text compresses at all
(repeated filler compresses far below prose), is calibrated to a probability
by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkeda.llm.words import slices
from sparkeda.operators.regression import logistic_sums, newton

CHUNK = 2048
_LEVEL = 1


@dataclass
class QualityModel:
    """Two trained dictionaries and the calibration of their sizes."""

    good: bytes
    bad: bytes
    weights: np.ndarray
    _tools: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return {"good": self.good, "bad": self.bad, "weights": self.weights, "_tools": []}

    def _compressors(self) -> list:
        if not self._tools:
            for raw in (self.good, self.bad):
                words = zstandard.ZstdCompressionDict(raw)
                self._tools.append(
                    zstandard.ZstdCompressor(
                        level=_LEVEL, dict_data=words, write_content_size=False, write_dict_id=False
                    )
                )
        return self._tools

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """One row a text: intercept, size difference, compression and its
        square, and the difference damped in short texts."""
        good, bad = self._compressors()
        sizes = []
        for text in texts:
            raw = (text or "").encode()
            chunks = [raw[i : i + CHUNK] for i in range(0, len(raw), CHUNK)] or [b""]
            sizes.append((sum(len(good.compress(c)) for c in chunks), sum(len(bad.compress(c)) for c in chunks), len(raw)))
        with_good, with_bad, plain = np.array(sizes, dtype=float).reshape(-1, 3).T
        difference = (with_good - with_bad) / (with_good + with_bad)
        ratio = np.log((np.minimum(with_good, with_bad) + 16) / (plain + 32))
        damped = difference * np.minimum(1, plain / 400)
        return np.column_stack([np.ones(len(plain)), 10 * difference, ratio, ratio**2, 10 * damped])

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary over chunks of every text; too little text to train on is
    used as it is."""
    chunks = [raw[i : i + CHUNK] for raw in map(str.encode, texts) for i in range(0, len(raw), CHUNK)]
    try:
        return zstandard.train_dictionary(size, chunks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:size] or b"\n" * 8


def _calibrate(x: np.ndarray, y: np.ndarray, shares: tuple[float, float]) -> np.ndarray:
    """Logistic regression in which each label weighs its share of all labels."""
    counts = np.array([np.sum(y == 0), np.sum(y == 1)])
    weights = (len(y) * np.array(shares) / counts)[y.astype(int)]
    return newton(logistic_sums(x, y, weights, np.full(x.shape[1], 1e-2)), x.shape[1])[0]


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    per_label: int = 3000, max_chars: int = 50_000, dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Fit on at most ``per_label`` labelled texts of each label (1 good, 0 bad).

    The sample is the labelled keys with the smallest hashes, so a rerun fits
    the same model; its keys are few by that bound, and are sent to the scan of
    ``docs``.  Texts above ``max_chars`` are left out of the sample, which bounds
    what reaches the driver; they are scored like any other.  Half of the sample
    trains the dictionaries, the other half the calibration, in which each label
    weighs its share of all labels, so that scores mean the same however many there
    are.  Rows without a key, label or text are ignored, and of a repeated key one row
    is used.  Without texts of both labels there is nothing to tell apart, and the
    model scores every text 0.5.
    """
    order = F.xxhash64("_key")
    marks = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).where(F.col("_key").isNotNull())
    shares = {row._label: row["count"] for row in marks.where(F.col("_label").isin(0, 1)).groupBy("_label").count().collect()}
    picked = [marks.where(F.col("_label") == value).distinct().orderBy(order, "_key").limit(per_label) for value in (0, 1)]
    sample = (
        docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
        .where(F.length("_text") <= max_chars)
        .join(F.broadcast(picked[0].unionByName(picked[1])), "_key")
        .dropDuplicates(["_key"])
    )
    rows = sorted((row._label, row._key, row._text) for row in sample.toLocalIterator())
    texts = {value: [t for mark, _, t in rows if mark == value] for value in (0, 1)}
    if not texts[0] or not texts[1]:
        return QualityModel(b"\n" * 8, b"\n" * 8, np.zeros(5))
    model = QualityModel(_dictionary(texts[1][::2], dictionary_bytes), _dictionary(texts[0][::2], dictionary_bytes), np.zeros(5))
    good, bad = texts[1][1::2] or texts[1], texts[0][1::2] or texts[0]
    total = sum(shares.values())
    labels = np.repeat([1.0, 0.0], [len(good), len(bad)])
    model.weights = _calibrate(model.features(good + bad), labels, (shares[0] / total, shares[1] / total))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add ``name``, the probability from 0 to 1 that a text is good.

    Null and empty texts get the score of an empty text.  All other columns
    pass unchanged; a column already called ``name`` is replaced.
    """
    docs = docs.drop(name)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType(), False)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            values = pa.array(model.scores(batch.column(text).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, schema)
