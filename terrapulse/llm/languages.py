"""Language of texts by Bloom filters that hold a bit for each language.

A language is known by the short byte sequences (n-grams) that are common in its
words and not far more common in another language. All languages share one
bit-sliced filter: a slot holds a bit for each of them, so two lookups tell for an
n-gram all languages that contain it. A text belongs to the language that contains
most of its n-grams, after the hits to expect by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.common import documents, fold, text_slices

SIZES = (3, 4, 5)  # bytes in an n-gram, the space at either end of a word included
SLOTS_LOG2 = 20
SAMPLE_ROWS = 5_000  # about so many labelled documents of each language are learned from
LEAST_SHARE = 2e-5  # of a language's n-grams of one size; so at most 50,000 of each size are kept
WEAKEST = 0.25  # least ratio to the share in the language where the n-gram is most common
UNKNOWN = "und"
TEXT_BYTES = 8_000_000
WORD_BYTES = 1_000_000
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of all texts, the words of the texts by number, and where each text ends.

    Words are runs of letters in lower case. Empty words occur and hold no n-gram.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+", " ")
    parts = pc.split_pattern(letters, " ")
    coded = parts.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), parts.offsets.to_numpy()[1:] - parts.offsets[0].as_py()


def grams(distinct: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams as numbers and the word that each is from, for some words at a time."""
    sizes = pc.binary_length(distinct).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // WORD_BYTES
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for first, end in zip(starts, [*starts[1:], len(block)], strict=True):
        joined = f" {' '.join(distinct.slice(first, end - first).to_pylist())} ".encode()
        text = np.frombuffer(joined, np.uint8)
        spaces = np.cumsum(text == 32)
        codes = np.zeros(len(text), np.uint64)
        for size in range(1, max(SIZES) + 1):
            codes = codes[:len(text) - size + 1] << np.uint64(8) | text[size - 1:]
            if size in SIZES:
                # Only the ends of an n-gram may be spaces.
                inside = spaces[size - 2:len(text) - 1] == spaces[:len(codes)]
                yield codes[inside], first + spaces[:len(codes)][inside] - 1


@dataclass
class Filter:
    """Languages, their bits by slot, and the share of other n-grams each seems to contain."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, languages: list[str], codes: np.ndarray, language: np.ndarray) -> Filter:
        """Filter in which ``languages[language[i]]`` contains n-gram ``codes[i]``."""
        slots = np.zeros((1 << SLOTS_LOG2, -(-len(languages) // 8)), np.uint8)
        for places in _places(codes):
            np.bitwise_or.at(slots, (places, language // 8), (1 << language % 8).astype(np.uint8))
        filled = np.array([(slots[:, n // 8] >> n % 8 & 1).mean() for n in range(len(languages))])
        return cls(languages, slots, filled ** len(MIXERS))

    def containing(self, codes: np.ndarray) -> np.ndarray:
        """Bits of the languages that contain each n-gram."""
        first, second = _places(codes)
        return self.slots[first] & self.slots[second]

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Share of each text's n-grams that each language contains, chance hits taken off."""
        distinct, numbers, ends = words(texts)
        hits = np.zeros((len(self.languages) + 1, len(distinct)))  # the last row counts n-grams
        for codes, word in grams(distinct):
            bits = self.containing(codes)
            hits[-1] += np.bincount(word, minlength=len(distinct))
            for n in range(len(self.languages)):
                found = (bits[:, n // 8] >> n % 8 & 1).astype(bool)
                hits[n] += np.bincount(word[found], minlength=len(distinct))
        totals = np.array([np.diff(np.concatenate([[0], np.cumsum(row[numbers])])[np.concatenate([[0], ends])])
                           for row in hits])
        share = totals[:-1] / np.maximum(totals[-1], 1)
        return np.maximum((share.T - self.chance) / (1 - self.chance), 0)


def _places(codes: np.ndarray) -> list[np.ndarray]:
    return [((codes ^ codes >> np.uint64(29)) * m >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64) for m in MIXERS]


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Filter:
    """Learn the languages of texts from columns doc_id, text and lang.

    Learns from about ``sample_rows`` documents of each language, chosen by a hash of
    their doc_id, or from all if there are fewer. Rows without a text, language or
    doc_id are passed over. Without any row left no language is known.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null and doc_id is not null")
    counts = labelled.groupBy("lang").count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.lit(1_000_003.0) * sample_rows / F.col("count")
    # One row for each language, far less than the filter that every task receives.
    sample = labelled.join(F.broadcast(counts), "lang").where(chosen).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", TEXT_BYTES):
            for lang in pc.unique(batch.column("lang")):
                distinct, numbers, _ = words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                times = np.bincount(numbers, minlength=len(distinct))
                for codes, word in grams(distinct):
                    unique, place = np.unique(codes, return_inverse=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(unique), pa.string()), pa.array(unique.astype(np.int64)),
                         pa.array(np.bincount(place, weights=times[word], minlength=len(unique)).astype(np.int64))],
                        names=["lang", "gram", "n"])

    size = F.length(F.hex("gram"))
    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang", size.alias("size")).agg(F.sum("n").alias("total"))
    shares = (counted.withColumn("size", size).join(F.broadcast(totals), ["lang", "size"])
              .select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= LEAST_SHARE))
    best = shares.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("lang", "share")).alias("in"))
    kept = (best.select("gram", "most", F.inline("in")).where(F.col("share") >= WEAKEST * F.col("most"))
            .select("lang", "gram").toArrow())
    languages = sorted(pc.unique(kept.column("lang")).to_pylist())
    number = pc.index_in(kept.column("lang"), pa.array(languages, pa.string())).to_numpy()
    return Filter.of(languages, kept.column("gram").to_numpy().astype(np.uint64), number)


def predict(docs: DataFrame, known: Filter) -> DataFrame:
    """Language of every text: doc_id, lang_pred and score.

    ``score`` is the lead over the next language, from 0 (none) to 1 (no other
    language contains any of the text's n-grams). Texts that are null or have no
    letter are ``und`` with score 0, as are all if no language is known. Of equal
    languages the first in the alphabet counts. Repeated rows are kept, other
    columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in text_slices(batches, "text", TEXT_BYTES):
            texts = batch.column("text")
            written = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            ranked, best = np.zeros((len(texts), 2)), np.full(len(texts), len(names) - 1)
            if known.languages:
                shares = known.shares(texts)
                best = np.where(written, shares.argmax(axis=1), best)
                ranked = np.sort(np.pad(shares, ((0, 0), (1, 0))), axis=1)[:, -2:]
            lead = np.where(written, 1 - ranked[:, 0] / np.where(ranked[:, 1] > 0, ranked[:, 1], 1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()),
                 pa.array(np.where(ranked[:, 1] > 0, lead, 0.0))], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    Documents whose crc32 of the id leaves 2 when divided by 4 are held out.
    """
    docs = documents(spark, tables_dir)
    held_out = fold("doc_id", 4) == 2
    known = train(docs.where(~held_out))
    return predict(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
