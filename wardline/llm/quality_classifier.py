"""A quality classifier by compression.

Two Zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad. Text compresses better with the dictionary of its own kind, so the difference
of the two compressed sizes, as a share of the text's own size, tells the kinds apart. A logistic
curve fitted on labelled texts that are in neither dictionary turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import fold, read_table, sample_per_class, text_slices, texts_as_bytes

# The classifier is fitted on the driver, on at most this many labelled texts of each class,
# each of at most this many bytes. Half of them fill the dictionaries, half fit the curve.
SAMPLE_PER_CLASS = 2000
MAX_SAMPLE_BYTES = 32 << 10
DICTIONARY_BYTES = 112 << 10
LEVEL = 3
# Texts are compressed in pieces, so that what a text says about itself counts less than the dictionary.
PIECE_BYTES = 512
THRESHOLD = 0.7


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def build_dictionary(texts: list[bytes]) -> bytes:
    """A compression dictionary for texts like these; with too few to train one, their last bytes."""
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b"        "


@dataclass
class QualityModel:
    """Two dictionaries and the logistic curve over the size difference they make."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """For each text how much smaller the good dictionary makes it, as a share of its size."""
        sizes = []
        for content in (self.good, self.bad):
            compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content),
                                                write_content_size=False, write_dict_id=False).compress
            sizes.append(np.array([sum(len(compress(p)) for p in _pieces(t)) for t in texts], float))
        return (sizes[1] - sizes[0]) / np.maximum(1, [len(t) for t in texts])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * self.differences(texts), -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a little shrinkage."""
    scale = x.std() or 1.0
    rows = np.stack([x / scale, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    shrink = np.diag([1e-2, 1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (weight * (p - y)) + shrink @ w
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + shrink
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit the classifier on documents (doc_id, text) and their labels (doc_id, quality 0 or 1).

    Null labels and documents labelled both ways are left out. The score follows the share of
    good texts among all labelled ones. With labels of one class only every text scores as
    that class, and with none 0.5.
    """
    clear = (labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
             .filter("quality = _most").drop("_most"))
    sizes = {r["quality"]: r["n"] for r in clear.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    chosen = F.broadcast(sample_per_class(clear, "quality", sample))  # at most ``sample`` ids of each class
    texts = (docs.filter(F.octet_length("text") <= MAX_SAMPLE_BYTES).join(chosen, "doc_id")
             .select("quality", F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id", "text").alias("key"))
             .distinct().orderBy("key").collect())
    by_class = {q: [bytes(r["text"]) for r in texts if r["quality"] == q] for q in (0, 1)}
    if not by_class[0] or not by_class[1]:
        return QualityModel(b"", b"", 0.0, 30.0 * (bool(by_class[1]) - bool(by_class[0])))
    model = QualityModel(*(build_dictionary(by_class[q][::2]) for q in (1, 0)))
    rest = {q: by_class[q][1::2] or by_class[q] for q in (0, 1)}
    x = np.concatenate([model.differences(rest[q]) for q in (0, 1)])
    y = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    weight = np.where(y == 1, sizes[1] / len(rest[1]), sizes[0] / len(rest[0]))
    model.slope, model.offset = fit_curve(x, y, weight * len(y) / weight.sum())
    return model


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """Score every whole text from 0 (bad) to 1 (good).

    Returns one row per row of ``docs``: ``doc``, a struct of the columns ``keep``, and score.
    A null or empty text has no size difference and gets the score that belongs to none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = shared.value.scores(texts_as_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(scores)], ["doc", "score"])

    frame = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(score, f"doc {frame.schema['doc'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document of a folder, learned from three quarters of the labels.

    Labels of documents whose fold is 2 are held out.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    learned = fold("doc_id", 4) != 2
    model = learn_quality(docs.filter(learned), read_table(spark, folder, "labels").filter(learned))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc.doc_id", (fold("doc.doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
