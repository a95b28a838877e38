"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams.

Features are the words of a text, its word pairs and its skip-grams (pairs with
one word between), each hashed to a slot; a slot counts once, however often it
occurs. Every slot has its own learning rate, and the L1 penalty leaves most
weights at exactly zero. What remains is a short list that every task receives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.common import documents, fold, stored, text_slices
from terrapulse.sources.landed import read_table

SLOTS_LOG2 = 20
TRAINING_ROWS = 20_000  # most labelled documents that a model is fitted on
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 1.0
THRESHOLD = 0.3
TEXT_BYTES = 16_000_000
# ASCII capitals become small, other ASCII signs spaces.
FOLDED = bytes(32 if c < 128 and not chr(c).isalnum() else ord(chr(c).lower()) if c < 128 else c
               for c in range(256))
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def slots(text: str | None) -> np.ndarray:
    """Slots of all features of a text, repeats included; none without words."""
    from xxhash import xxh3_64_intdigest
    words = (text or "").encode("utf-8", "replace").translate(FOLDED).split()
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    after = codes * MIXERS[0]
    grams = np.concatenate([codes, codes[:-1] * MIXERS[1] + after[1:], codes[:-2] * MIXERS[2] + after[2:]])
    return (grams * MIXERS[0] >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)


class Model:
    """FTRL-proximal state: sums ``z`` and ``n`` of every slot, the last being the bias."""

    def __init__(self, z: np.ndarray | None = None, n: np.ndarray | None = None):
        size = (1 << SLOTS_LOG2) + 1
        self.z, self.n = (np.zeros(size) if a is None else a.copy() for a in (z, n))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        """Weights of slots; the last of them must be the bias, which is not penalized."""
        z, n = self.z[at], self.n[at]
        penalty = np.full(len(z), L1)
        penalty[-1] = 0
        return np.where(np.abs(z) <= penalty, 0.0,
                        (np.sign(z) * penalty - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, own: np.ndarray, label: float) -> None:
        at = np.append(own, len(self.z) - 1)
        w, n = self.weights(at), self.n[at]
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        rate = (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / ALPHA
        self.z[at] += gradient - rate * w
        self.n[at] += gradient ** 2


class Scorer:
    """Toxicity score of texts, from 0 to 1, by a fitted model's non-zero weights."""

    def __init__(self, model: list[tuple[int, float]]):
        self.weights = np.zeros(1 << SLOTS_LOG2)
        self.bias = 0.0
        for slot, weight in model:
            if slot < 0:
                self.bias = weight
            else:
                self.weights[slot] = weight

    def __call__(self, texts: pa.Array) -> np.ndarray:
        sums = np.empty(len(texts))
        for i, text in enumerate(texts):
            found = slots(text.as_py())
            found = np.unique(found[self.weights[found] != 0])
            sums[i] = self.bias + self.weights[found].sum()
        return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def train(docs: DataFrame, labels: DataFrame) -> list[tuple[int, float]]:
    """Fit on labelled documents; returns (slot, weight) pairs, the bias as slot -1.

    ``labels`` has doc_id and toxic (0 or 1; rows with null in either don't
    count). At most TRAINING_ROWS of them are used, picked by a hash of doc_id.
    Without any labelled document every text scores 0.5.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(TRAINING_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", TEXT_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column("labelled"), batch.column("toxic"),
                 pa.array([np.unique(slots(t.as_py())).astype("<u4").tobytes() for t in batch.column("text")],
                          pa.binary())], names=["doc_id", "toxic", "slots"])

    # One task at a time reads the bounded sample, in an order that doesn't depend on the
    # input's. Texts may be long, so features stay on disk, and the model passes from
    # epoch to epoch as a row ahead of them.
    features = stored(rows.mapInArrow(featured, "doc_id long, toxic double, slots binary"), "toxicity-features").select(
        F.lit(None).cast("binary").alias("z"), F.lit(None).cast("binary").alias("n"), "*")

    def epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model()
        for batch in batches:
            for z, n, own, label in zip(*(batch.column(c) for c in ("z", "n", "slots", "toxic")), strict=True):
                if z.is_valid:
                    model = Model(np.frombuffer(z.as_buffer()), np.frombuffer(n.as_buffer()))
                else:
                    model.learn(np.frombuffer(own.as_buffer(), "<u4"), label.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (model.z, model.n)], names=["z", "n"])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for z, n in zip(batch.column("z"), batch.column("n"), strict=True):
                weights = Model(np.frombuffer(z.as_buffer()), np.frombuffer(n.as_buffer())).weights(slice(None))
                kept = np.flatnonzero(weights[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(kept, -1)), pa.array(weights[np.append(kept, -1)])], names=["slot", "weight"])

    ahead = features.limit(0)
    for _ in range(EPOCHS):
        in_order = ahead.unionByName(features, allowMissingColumns=True).coalesce(1).sortWithinPartitions(
            F.col("z").isNull(), F.hash("doc_id"), "doc_id", "slots")
        ahead = stored(in_order.mapInArrow(epoch, "z binary, n binary"), "toxicity-model")
    return [tuple(row) for row in ahead.mapInArrow(finished, "slot long, weight double").collect()]


def _scored(docs: DataFrame, model: list[tuple[int, float]], finish: Callable, schema) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in text_slices(batches, "text", TEXT_BYTES):
            yield finish(batch, scorer(batch.column("text")))

    return docs.mapInArrow(run, schema)


def score(docs: DataFrame, model: list[tuple[int, float]]) -> DataFrame:
    """doc_id and score of every row; a null or empty text gets the bias alone."""
    return _scored(docs.select(F.col("doc_id").cast("long"), "text"), model,
                   lambda batch, scores: pa.RecordBatch.from_arrays(
                       [batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"]),
                   "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: list[tuple[int, float]]) -> DataFrame:
    """Rows that score below the threshold, with all their columns."""
    return _scored(docs, model, lambda batch, scores: batch.filter(pa.array(scores < THRESHOLD)), docs.schema)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels outside the held-out quarter of documents."""
    return read_table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    Documents held out had no part in training.
    """
    docs = documents(spark, tables_dir)
    scored = score(docs, train(docs, training_labels(spark, tables_dir)))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
