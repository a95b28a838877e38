"""Quality scores: a kernel machine over statistics of each text.

A text is reduced to a few figures (shares of character classes, word lengths,
repetition). Random Fourier features turn a linear model into an approximation
of one with a Gaussian kernel. Every task adds up its share of the normal
equations, so ridge regression uses all labelled rows in one pass; isotonic
regression on binned outputs then turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.common import documents, fold, stored, text_slices
from terrapulse.sources.landed import read_table

FEATURES = 256  # random Fourier features
WIDTH = 3.0  # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1e-3  # per labelled row
BINS = 1000  # of raw scores in the calibration
THRESHOLD = 0.3
TEXT_BYTES = 16_000_000
CLASSES = ("upper", "lower", "digit", "space", "line", "comma_or_stop", "sign", "beyond_ascii")


def _class_of(code: int) -> int:
    char = chr(code)
    if code >= 128:
        return 7
    tests = (char.isupper(), char.islower(), char.isdigit(), char in " \t\r", char == "\n", char in ",.")
    return tests.index(True) if any(tests) else 6


CLASS_OF = np.array([_class_of(code) for code in range(256)])
SIZE = len(CLASSES) + 6


def statistics(text: str | None) -> np.ndarray:
    """Figures of one text; all zero for a null or empty one."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return np.zeros(SIZE)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.bincount(CLASS_OF, weights=counts, minlength=len(CLASSES)) / len(data)
    words = data.split()
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    twice = sum(map(bytes.__eq__, words, words[1:]))
    return np.concatenate([shares, [np.log1p(len(data)), np.log1p(n), lengths.mean(), lengths.std(),
                                    len(set(words)) / n ** 0.9, twice / n]])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every row's text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", TEXT_BYTES):
            rows = np.stack([statistics(t.as_py()) for t in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))],
                                             names=["doc_id", "figures"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, figures array<double>")


@dataclass
class Model:
    """Fitted parameters; ``grid`` and ``level`` hold the calibration curve."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    grid: np.ndarray
    level: np.ndarray

    def features(self, figures: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        directions = random.normal(size=(SIZE, FEATURES)) / WIDTH
        shift = random.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((figures - self.center) / self.scale, -5, 5)
        waves = np.cos(standard @ directions + shift) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(figures), 1))])

    def raw(self, figures: np.ndarray) -> np.ndarray:
        return self.features(figures) @ self.weights

    def score(self, figures: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(figures), self.grid, self.level)


def isotonic(grid: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising share of hits over ascending bins: middle and share of each pooled block."""
    blocks: list[list[float]] = []
    for x, hit, count in zip(grid, hits, counts, strict=True):
        blocks.append([x * count, hit, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    middle, hit, count = np.array(blocks).T
    return middle / count, hit / count


def _figures(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("figures").flatten().to_numpy().reshape(-1, SIZE)


def train(figures: DataFrame, labels: DataFrame) -> Model:
    """Fit on all labelled rows. ``figures`` should be stored, as it is read thrice.

    ``labels`` has doc_id and quality (0 or 1; rows with null in either don't
    count). Without any labelled row every text scores 0.5.
    """
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    rows = figures.join(labels, "doc_id")
    columns = [F.element_at("figures", i + 1) for i in range(SIZE)]
    summary = rows.agg(F.count("*"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not summary[0]:
        return Model(np.zeros(SIZE), np.ones(SIZE), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    center, scale = np.array(summary[1:SIZE + 1]), np.array(summary[SIZE + 1:])
    model = Model(center, np.where(scale > 1e-9, scale, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves = model.features(_figures(batch))
            total += waves.T @ np.column_stack([waves, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(FEATURES + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
            names=["row", "sums"])

    def added(table: pa.Table) -> pa.Table:
        sums = np.stack(table.column("sums").to_numpy()).sum(axis=0)
        return pa.table({"row": table.column("row")[:1], "sums": pa.array([sums], pa.list_(pa.float64()))})

    schema = "row int, sums array<double>"
    parts = rows.select("figures", "label").mapInArrow(partial, schema).groupBy("row").applyInArrow(added, schema)
    system = np.array([row.sums for row in sorted(parts.collect())])  # FEATURES rows
    penalty = np.eye(FEATURES + 1) * RIDGE * summary[0]
    penalty[-1, -1] = 0
    model.weights = np.linalg.lstsq(system[:, :-1] + penalty, system[:, -1], rcond=None)[0]

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(model.raw(_figures(batch)), -1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(raw * BINS / 3).astype(int)), batch.column("label")],
                                             names=["bin", "label"])

    bins = (rows.select("figures", "label").mapInArrow(raw_scores, "bin long, label double")
            .groupBy("bin").agg(F.sum("label"), F.count("*")).orderBy("bin").collect())  # BINS rows at most
    place, hits, counts = np.array(bins, float).T
    model.grid, model.level = isotonic(place * 3 / BINS, hits, counts)
    return model


def _scored(rows: DataFrame, model: Model, finish: Callable, schema) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from finish(batch, model)

    return rows.mapInArrow(run, schema)


def score(figures: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of statistics."""
    def finish(batch: pa.RecordBatch, model: Model) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_figures(batch)))],
                                         names=["doc_id", "score"])

    return _scored(figures, model, finish, "doc_id long, score double")


def drop_poor(docs: DataFrame, model: Model) -> DataFrame:
    """Rows whose text scores at least the threshold, with all their columns."""
    def finish(batch: pa.RecordBatch, model: Model) -> Iterator[pa.RecordBatch]:
        for part in text_slices(iter([batch]), "text", TEXT_BYTES):
            figures = np.stack([statistics(t.as_py()) for t in part.column("text")])
            yield part.filter(pa.array(model.score(figures) >= THRESHOLD))

    return _scored(docs, model, finish, docs.schema)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels outside the held-out fifth of documents."""
    return read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    Documents held out had no part in training. An empty text is scored like any.
    """
    figures = stored(text_statistics(documents(spark, tables_dir)), "text-statistics")
    scored = score(figures, train(figures, training_labels(spark, tables_dir)))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
